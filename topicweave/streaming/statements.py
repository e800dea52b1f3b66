"""Run user-supplied SQL or conditions on streams.

The query is first planned against empty placeholder tables. If the plan is a single inner equi-join
of two streams, with any filters and projections, it runs as a `StreamJoin`, which splits hot keys.
Any other query runs as a regular streaming query, subject to Structured Streaming's restrictions.
"""

from collections.abc import Callable, Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from topicweave.sinks.tables import BatchTable
from topicweave.streaming.joins import StreamJoin
from topicweave.streaming.outputs import for_each_batch, make_store_and_show_handler

Tables = Mapping[str, DataFrame]
QueryFn = Callable[[Tables], DataFrame]

_ROW_WISE_OPERATORS = ("ProjectExec", "FilterExec", "GenerateExec")
_EQUI_JOIN_OPERATORS = (
    "BroadcastHashJoinExec",
    "ShuffledHashJoinExec",
    "SortMergeJoinExec",
)
_SCAN_OPERATOR = "FileSourceScanExec"
_STREAM_NAME_OPTION = "standsFor"


def run_statement(
    statement: str, views: Tables, folder: str, *, show: bool = False
) -> DataFrame:
    """Register streams as temp views, run a SQL statement on them, and return the result so far."""
    spark = next(iter(views.values())).sparkSession
    for name, stream in views.items():
        stream.createOrReplaceTempView(name)
    escaped_sql = statement.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")

    def build_query(tables: Tables) -> DataFrame:
        shadowing_ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in tables
        )
        return spark.sql(
            f"WITH {shadowing_ctes} SELECT * FROM (\n{escaped_sql}\n)", **tables
        )

    stream = spark.sql(statement)
    if join := as_stream_join(build_query, views):
        return join.store(folder, show=show)
    return _write_stream_result(stream, folder, show)


def run_query(query_fn: QueryFn, streams: Tables, folder: str) -> DataFrame:
    """Run a query over named streams, and return the result so far."""
    if join := as_stream_join(query_fn, streams):
        return join.store(folder)
    return _write_stream_result(query_fn(streams), folder, show=False)


def as_stream_join(query_fn: QueryFn, streams: Tables) -> StreamJoin | None:
    """Return the query as a `StreamJoin` if it is an inner equi-join of two streams, else None."""
    placeholders = {
        name: stream.sparkSession.read.schema(stream.schema)
        .option(_STREAM_NAME_OPTION, name)
        .parquet()
        for name, stream in streams.items()
    }
    planned_df = query_fn(placeholders)
    if planned_df.isStreaming:
        return None
    plan = planned_df._jdf.queryExecution().sparkPlan()
    root, *scans = (
        node
        for node in _walk_plan(plan)
        if _node_class_name(node) not in _ROW_WISE_OPERATORS
    )
    if (
        _node_class_name(root) not in _EQUI_JOIN_OPERATORS
        or root.joinType().sql() not in ("INNER", "CROSS")
        or list(map(_node_class_name, scans)) != [_SCAN_OPERATOR, _SCAN_OPERATOR]
        or plan.subqueriesAll().nonEmpty()
    ):
        return None
    left_name, right_name = map(_stream_name, scans)
    if None in (left_name, right_name) or left_name == right_name:
        return None

    def apply_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return query_fn(placeholders | {left_name: left_df, right_name: right_df})

    return StreamJoin(
        streams[left_name],
        streams[right_name],
        apply_join,
        _find_join_keys(root, scans),
    )


def _write_stream_result(stream: DataFrame, folder: str, show: bool) -> DataFrame:
    """Write a stream to a table, in complete mode for aggregations and append mode otherwise."""
    nodes = _walk_plan(stream._jdf.queryExecution().analyzed())
    has_aggregation = any(
        _node_class_name(node) in ("Aggregate", "Distinct") and node.isStreaming()
        for node in nodes
    )
    table = BatchTable(stream.sparkSession, f"{folder}/rows", stream.schema)
    handler = make_store_and_show_handler(table, folder) if show else table.write
    for_each_batch(stream, folder, handler, "complete" if has_aggregation else "append")
    return table.read(since=max(table.paths(), default=0) if has_aggregation else 0)


def _find_join_keys(
    join: JavaObject, scans: list[JavaObject]
) -> tuple[str, str] | None:
    """Return the first (left, right) pair of join keys that directly reference stream columns."""
    left_columns, right_columns = (
        {str(attr): attr.name() for attr in _seq_to_list(scan.output())}
        for scan in scans
    )
    key_pairs = zip(
        map(str, _seq_to_list(join.leftKeys())),
        map(str, _seq_to_list(join.rightKeys())),
    )
    return next(
        (
            (left_columns[a], right_columns[b])
            for a, b in key_pairs
            if a in left_columns and b in right_columns
        ),
        None,
    )


def _stream_name(scan: JavaObject) -> str | None:
    name = scan.relation().options().get(_STREAM_NAME_OPTION)
    return name.get() if name.isDefined() else None


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    for child in _seq_to_list(plan.children()):
        yield from _walk_plan(child)


def _seq_to_list(scala_seq: JavaObject) -> list[JavaObject]:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _node_class_name(node: JavaObject) -> str:
    return node.getClass().getSimpleName()
