"""Column expressions for decoding payloads, normalising text and formatting records."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collate,
    concat,
    expr,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_replace,
    trim,
    when,
)

_PLACEHOLDER = re.compile(r"<(\w+)>")


def decode_utf8(column: str) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD and preserving nulls."""
    return expr(f"make_valid_utf8(string(`{column}`))")


def render_template(template: str, **overrides: Column) -> Column:
    """Fill each `<name>` placeholder from `overrides`, falling back to the column of that name.

    Values are not escaped. Nulls are rendered as `null`, so the result is never null.
    """
    parts = []
    for index, token in enumerate(_PLACEHOLDER.split(template)):
        if index % 2:
            value = overrides[token] if token in overrides else col(token)
            parts.append(coalesce(value.cast("string"), lit("null")))
        elif token:
            parts.append(lit(token))
    return concat(*parts)


def classify_payload(column: str) -> Column:
    """Classify a payload as 'ok' (usable as a name), 'missing', 'malformed' or 'blank'."""
    text = col(column).cast("string")
    return (
        when(text.isNull(), "missing")
        .when(~is_valid_utf8(text), "malformed")
        .when(btrim(text, lit(" \t\r\n")) == "", "blank")
        .otherwise("ok")
    )


def normalise_text(column: str) -> Column:
    """Normalise text to Unicode NFC, lowercase it, and collapse and trim whitespace."""
    text = col(column)
    # Spark has no NFC function, but bundles ICU for collations. Calling ICU by reflection keeps the
    # work in the JVM. Under the UNICODE collation, `lower` ignores the system locale.
    nfc_text = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    nfc_text = when(octet_length(text) > length(text), nfc_text).otherwise(text)
    lowercase_text = collate(lower(collate(nfc_text, "UNICODE")), "UTF8_BINARY")
    return trim(regexp_replace(lowercase_text, "[ \t\r\n\u00a0]+", " ")).cast("string")
