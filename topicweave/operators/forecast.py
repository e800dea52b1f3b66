"""Forecast a day's hourly event counts from the preceding days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    floor,
    greatest,
    lit,
    regr_avgx,
    regr_slope,
    regr_sxx,
    regr_syy,
    try_divide,
    unix_seconds,
    var_samp,
    weekday,
    when,
)

from topicweave.functions.times import HOUR
from topicweave.storage.versions import materialize


def forecast_last_day(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Forecast hourly event counts per key for the last UTC day, training only on earlier days.

    Returns `hour_start`, `n_actual`, `baseline` and `predicted`. The baseline is the mean count for
    that hour of day. The forecast scales it by the ratio of expected to mean daily volume.
    """
    event_hours = events.select(
        key, floor(unix_seconds(time_col) / HOUR.total_seconds()).alias("hour")
    )
    counts = materialize(
        event_hours.groupBy(key, "hour")
        .count()
        .selectExpr(
            key, "floor(hour / 24) AS day", "pmod(hour, 24) AS hour", "count AS n"
        ),
        "hourly-counts",
    )
    first_day, target_day = counts.agg(F.min("day"), F.max("day")).fillna(0).first()

    keys = counts.select(key).distinct()
    hour_spine = keys.selectExpr(key, str(target_day), "explode(sequence(0, 23))", "0")
    day_spine = keys.selectExpr(
        key, f"explode(sequence({first_day}, {target_day}))", "0", "0"
    )
    counts = counts.union(hour_spine).union(day_spine)

    n_training_days = max(target_day - first_day, 1)
    by_hour = counts.groupBy(key, "hour").agg(
        expr(f"sum(IF(day = {target_day}, n, 0)) AS n_actual"),
        expr(f"sum(IF(day < {target_day}, n, 0)) / {n_training_days} AS baseline"),
    )
    factors = _estimate_day_factors(
        counts.filter(col("day") < target_day), key, target_day
    )
    return by_hour.join(factors, key, "left").selectExpr(
        key,
        f"timestamp_seconds(({target_day} * 24 + hour) * 3600) AS hour_start",
        "n_actual",
        "baseline",
        "baseline * coalesce(factor, 1) AS predicted",
    )


def _estimate_day_factors(
    training_counts: DataFrame, key: str, target_day: int
) -> DataFrame:
    """Estimate `factor`, the ratio of the target day's total to the mean daily total.

    The estimate is the mean over days of the same type (weekday or weekend), extrapolated along
    their linear trend. Each effect is shrunk towards zero according to its variance, so traffic
    with no weekly seasonality or trend is forecast as the baseline.
    """
    daily_totals = training_counts.groupBy(key, "day").agg(F.sum("n").alias("total"))
    same_type_total = when(
        _is_weekend(col("day")) == _is_weekend(lit(target_day)), col("total")
    )
    fit_stats = daily_totals.groupBy(key).agg(
        avg("total").alias("mean"),
        (avg(same_type_total) - avg("total")).alias("lift"),
        try_divide(var_samp(same_type_total), count(same_type_total)).alias(
            "lift_variance"
        ),
        regr_slope(same_type_total, "day").alias("slope"),
        regr_sxx(same_type_total, "day").alias("sxx"),
        regr_syy(same_type_total, "day").alias("syy"),
        count(same_type_total).alias("n_like"),
        (target_day - regr_avgx(same_type_total, "day")).alias("days_ahead"),
    )
    slope_variance = expr("try_divide(syy - slope * slope * sxx, (n_like - 2) * sxx)")
    expected_total = (
        col("mean")
        + _apply_shrinkage(col("lift"), col("lift_variance"))
        + _apply_shrinkage(col("slope"), slope_variance) * col("days_ahead")
    )
    return fit_stats.select(
        key, try_divide(greatest(expected_total, lit(0.0)), "mean").alias("factor")
    )


def _apply_shrinkage(effect: Column, variance: Column) -> Column:
    """Shrink an effect towards zero. Effects within two standard errors of zero become zero."""
    weight = greatest(1 - try_divide(4 * variance, effect * effect), lit(0.0))
    return coalesce(effect * weight, lit(0.0))


def _is_weekend(day: Column) -> Column:
    return weekday(date_from_unix_date(day.cast("int"))) >= 5
