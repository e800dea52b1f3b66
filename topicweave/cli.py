"""Run a job from the command line. Each job's keyword-only arguments become its CLI options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from types import ModuleType

import pandas as pd

from topicweave import plans
from topicweave.operators.callbacks import RecordSink
from topicweave.operators.conform import SchemaFile
from topicweave.operators.ranges import OffsetRange
from topicweave.plans.catalog import find_jobs
from topicweave.session import build_session
from topicweave.sinks.lines import print_line
from topicweave.sources.topics import CONSUMER_SETTING
from topicweave.streaming.outputs import show_rows


def setting(text: str) -> tuple[str, str]:
    """Parse `name=value`."""
    name, value = text.split("=", 1)
    return name, value


def duration(text: str) -> timedelta:
    """Parse a duration with a unit, such as `90s`, `4h` or `3 days`."""
    if not text[-1:].isalpha():
        raise ValueError(text)
    return pd.Timedelta(text).to_pytimedelta()


def offset_range(text: str) -> OffsetRange:
    """Parse `topic:partition:from:until`."""
    topic, *partition_and_offsets = text.split(":")
    return OffsetRange(topic, *map(int, partition_and_offsets))


def line_output(text: str) -> RecordSink | None:
    """Parse the sink type: `text` for files in the work directory, or `print` for stdout."""
    if text not in ("text", "print"):
        raise ValueError(text)
    return print_line if text == "print" else None


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


_SETTINGS_ARG_KWARGS = {
    "nargs": "+",
    "type": setting,
    "action": _StoreMapping,
    "metavar": "NAME=VALUE",
}

# `add_argument` kwargs by type annotation. Parameters of other types can only be set from Python.
_ARG_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    SchemaFile: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    bool | None: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": duration},
    Sequence[str]: {"nargs": "+"},
    Sequence[OffsetRange]: {"nargs": "+", "type": offset_range},
    Mapping[str, str]: _SETTINGS_ARG_KWARGS,
    Mapping[str, str] | None: _SETTINGS_ARG_KWARGS,
    RecordSink
    | None: {"type": line_output, "metavar": "{text,print}", "help": "default: text"},
}


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    """Run the job selected by `argv` from `package`, and show or write its result."""
    options = vars(build_parser(package).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("write_to")
    spark_conf = dict(options.pop("conf"))
    if consumer_conf := dict(options.pop("consumer")):
        spark_conf[CONSUMER_SETTING] = json.dumps(consumer_conf)
    result_df = job(build_session(f"topicweave {job.__name__}", spark_conf), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        show_rows(result_df)


def build_parser(package: ModuleType = plans) -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job in `package`."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--write-to", help="new folder for the result; else its head is shown"
    )
    repeatable_kwargs = {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser.add_argument("--conf", help="Spark setting", **repeatable_kwargs)
    common_parser.add_argument(
        "--consumer", help="Kafka consumer property", **repeatable_kwargs
    )

    parser = argparse.ArgumentParser(prog=package.__name__, description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(find_jobs(package).items()):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=docstring
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if (type_kwargs := _ARG_KWARGS_BY_TYPE.get(parameter.annotation)) is None:
            continue
        if parameter.default is parameter.empty:
            base_kwargs = {"required": True}
        else:
            base_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument(
            f"--{name.replace('_', '-')}", **(base_kwargs | type_kwargs)
        )
