"""Combine two streams with different schemas into one, so that they share micro-batches."""

from pyspark.sql import DataFrame


def union_join_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union both sides, packing each row into a `left_row` or `right_row` struct column."""
    return left_df.selectExpr("struct(*) AS left_row").unionByName(
        right_df.selectExpr("struct(*) AS right_row"), allowMissingColumns=True
    )


def unpack_left_rows(combined_df: DataFrame) -> DataFrame:
    """Return the left-side rows with their original columns."""
    return combined_df.filter("left_row IS NOT NULL").select("left_row.*")


def unpack_right_rows(combined_df: DataFrame) -> DataFrame:
    """Return the right-side rows with their original columns."""
    return combined_df.filter("right_row IS NOT NULL").select("right_row.*")
