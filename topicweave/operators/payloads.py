"""Strictly parse and validate JSON payloads against a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    is_variant_null,
    isnull,
    json_array_length,
    lit,
    schema_of_variant,
    struct,
    try_validate_utf8,
    when,
)

from topicweave.operators.conform import (
    DeclaredField,
    DeclaredSchema,
    SchemaMismatchError,
)

# JSON value types accepted for each Avro type, as regexes over Spark's type names.
_NUMERIC_TYPE_PATTERN = "BIGINT|DECIMAL.*|DOUBLE"
_JSON_TYPES = {
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "long": "BIGINT",
    "float": _NUMERIC_TYPE_PATTERN,
    "double": _NUMERIC_TYPE_PATTERN,
    "string": "STRING",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_payload(
    df: DataFrame, payload_col: str, schema: DeclaredSchema
) -> DataFrame:
    """Parse the bytes in `payload_col`, adding a `verdict` and, when it is 'ok', a typed `record`.

    A payload is 'ok' if it is valid UTF-8 and exactly one standard JSON object matching the declared
    types; optional fields may be null or absent. Undeclared fields are ignored, and duplicate fields
    take the last value. Null payloads are 'missing' and all others 'invalid'. Supports streaming.
    """
    if unsupported_fields := [
        field.name for field in schema.fields if field.avro_type not in _JSON_TYPES
    ]:
        raise SchemaMismatchError(
            f"JSON has no values for the type of field '{unsupported_fields[0]}'"
        )
    text = try_validate_utf8(col(payload_col).cast("string"))
    fields_ddl = ", ".join(f"`{field.name}` VARIANT" for field in schema.fields)
    # Spark's parsers ignore trailing content after the first value. Wrap the payload in both an
    # object and a single-element array, since trailing content cannot be well-formed in both.
    object_json = concat(lit('{"object":'), text, lit("}"))
    array_json = concat(lit("["), text, lit("]"))
    parsed = from_json(
        object_json,
        f"object STRUCT<{fields_ddl}>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    is_valid = expr("_parsed.object IS NOT NULL AND _parsed.corrupt IS NULL")
    is_valid &= json_array_length(array_json) == 1
    typed_values = []
    for field in schema.fields:
        raw_value = col("_parsed.object")[field.name]
        typed_values.append(_cast_to_field_type(raw_value, field).alias(field.name))
        is_absent = raw_value.isNull() | is_variant_null(raw_value)
        is_valid &= typed_values[-1].isNotNull() | (is_absent & lit(not field.required))

    verdict = (
        when(isnull(payload_col), "missing").when(is_valid, "ok").otherwise("invalid")
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("verdict", verdict)
        .withColumn("record", when(col("verdict") == "ok", struct(*typed_values)))
        .drop("_parsed")
    )


def _cast_to_field_type(value: Column, field: DeclaredField) -> Column:
    type_matches = schema_of_variant(value).rlike(f"^({_JSON_TYPES[field.avro_type]})$")
    return when(type_matches, value.try_cast(field.spark_type))
