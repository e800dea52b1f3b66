"""Conform a DataFrame to the schema declared in an Avro schema file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# A file path or a package resource, which may be inside a zip archive.
SchemaFile = str | Traversable

# Maps each Avro primitive to its Spark type and the narrower types that upcast to it losslessly.
_AVRO_TYPES = {
    "boolean": (BooleanType(), ()),
    "int": (IntegerType(), (ByteType(), ShortType())),
    "long": (LongType(), (ByteType(), ShortType(), IntegerType())),
    "float": (FloatType(), (ByteType(), ShortType())),
    "double": (DoubleType(), (ByteType(), ShortType(), IntegerType(), FloatType())),
    "bytes": (BinaryType(), ()),
    "string": (StringType(), ()),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared schema is unsupported or a DataFrame is incompatible with it."""


@dataclass(frozen=True)
class DeclaredField:
    """One field of a declared schema."""

    name: str
    avro_type: str
    required: bool

    @property
    def spark_type(self) -> DataType:
        return _AVRO_TYPES[self.avro_type][0]


@dataclass(frozen=True)
class DeclaredSchema:
    """A flat Avro record schema with primitive fields, each required or nullable."""

    text: str
    fields: tuple[DeclaredField, ...]

    @classmethod
    def load(cls, file: SchemaFile) -> "DeclaredSchema":
        """Read an Avro schema file."""
        text = (Path(file) if isinstance(file, str) else file).read_text(
            encoding="utf-8"
        )
        return cls(text, tuple(map(_parse_field, json.loads(text)["fields"])))

    @property
    def struct(self) -> StructType:
        return StructType(
            [
                StructField(field.name, field.spark_type, not field.required)
                for field in self.fields
            ]
        )


def match_columns(
    df: DataFrame, schema: DeclaredSchema, sources: Mapping[str, str] | None = None
) -> dict[DeclaredField, str]:
    """Resolve the source column for each field without triggering a Spark job.

    `sources` maps field names to columns explicitly. Other fields are matched by name, ignoring case
    and underscores. Raises `SchemaMismatchError` for a missing, ambiguous or incompatible column.
    """
    column_types = {column.name: column.dataType for column in df.schema}
    column_mapping = {}
    for field in schema.fields:
        if sources and field.name in sources:
            candidates = [name for name in df.columns if name == sources[field.name]]
        else:
            candidates = [
                name
                for name in df.columns
                if _normalise_column_name(name) == _normalise_column_name(field.name)
            ]
        if not candidates:
            raise SchemaMismatchError(
                f"no source column for field '{field.name}' in {df.columns}"
            )
        if len(candidates) > 1:
            raise SchemaMismatchError(
                f"ambiguous source columns for field '{field.name}': {candidates}"
            )
        target_type, narrower_types = _AVRO_TYPES[field.avro_type]
        if column_types[candidates[0]] not in (target_type, *narrower_types):
            raise SchemaMismatchError(
                f"field '{field.name}' of type {field.avro_type} cannot hold column"
                f" '{candidates[0]}' of type {column_types[candidates[0]].simpleString()}"
            )
        column_mapping[field] = candidates[0]
    return column_mapping


def conform_to_schema(
    df: DataFrame, schema: DeclaredSchema, sources: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, reorder and cast columns to match the schema, dropping any others.

    A null in a required field fails the job with an error naming the field. Supports streaming.
    """
    columns = []
    for field, source_col in match_columns(df, schema, sources).items():
        value = col(source_col).cast(field.spark_type)
        if field.required:
            null_error = raise_error(f"null in required field '{field.name}'")
            # The placeholder is never reached. It makes Spark infer the column as non-nullable.
            placeholder = lit("" if field.avro_type == "bytes" else 0).cast(
                field.spark_type
            )
            value = coalesce(value, null_error, placeholder)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def split_invalid_rows(
    df: DataFrame, schema: DeclaredSchema, sources: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (valid, invalid) rows. Invalid rows have null required fields, listed in `null_fields`."""
    column_mapping = match_columns(df, schema, sources)
    null_checks = {
        field.name: isnull(source_col)
        for field, source_col in column_mapping.items()
        if field.required
    }
    is_invalid = lit(False)
    for is_null in null_checks.values():
        is_invalid |= is_null
    null_fields = array(
        *(when(is_null, name) for name, is_null in null_checks.items())
    ).cast("array<string>")
    invalid_rows = df.filter(is_invalid).withColumn(
        "null_fields", array_compact(null_fields)
    )
    return df.filter(~is_invalid), invalid_rows


def build_conformance_report(
    df: DataFrame, schema: DeclaredSchema, copies: str
) -> DataFrame:
    """Report each field's source column and null count in a single pass.

    `copies` names the weight column: the number of identical rows that each row represents.
    """
    entries = []
    column_mapping = match_columns(df.drop(copies), schema)
    for field_no, (field, source_col) in enumerate(column_mapping.items(), start=1):
        n_null = zeroifnull(F.sum(when(isnull(source_col), col(copies))))
        entry = F.struct(
            lit(field_no).alias("field_no"),
            lit(field.name).alias("field_name"),
            lit(field.avro_type).alias("field_type"),
            lit(source_col).alias("source_column"),
            zeroifnull(F.sum(copies)).alias("n_rows"),
            n_null.alias("n_null"),
            ((n_null == 0) | lit(not field.required)).alias("is_exportable"),
        )
        entries.append(entry)
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def _parse_field(declaration: dict) -> DeclaredField:
    name = declaration["name"]
    declared_type = declaration["type"]
    branches = declared_type if isinstance(declared_type, list) else [declared_type]
    non_null_types = [branch for branch in branches if branch != "null"]
    if (
        len(non_null_types) != 1
        or not isinstance(non_null_types[0], str)
        or non_null_types[0] not in _AVRO_TYPES
    ):
        raise SchemaMismatchError(
            f"field '{name}' must be one primitive or its union with null"
        )
    return DeclaredField(name, non_null_types[0], required="null" not in branches)


def _normalise_column_name(name: str) -> str:
    return name.replace("_", "").lower()
