"""A sink for `emit_records` that prints each record's `line` on the executor processing it."""

from topicweave.operators.callbacks import runs_on_executors


@runs_on_executors
def print_line(record: dict) -> None:
    """Print the record's `line`. Spark redirects the output to the executor's stderr."""
    print(record["line"], flush=True)
