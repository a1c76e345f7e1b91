"""Strict parsing of JSON documents that may be empty, truncated or have trailing content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, json_array_length, lit, when

from ledgerflow.schemas import STRING, columns

ISO_LOCAL_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_ISO_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(json_col: str, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings; null unless given exactly one JSON object.

    Spark's parser ignores anything after the first value, so the text is wrapped in two ways. Only
    a single complete value parses both as a one-element array and before a sentinel field.
    """
    envelope_schema = columns(
        body=columns(**dict.fromkeys(field_names, STRING)), end=STRING
    )
    wrapped = concat(lit('{"body":'), json_col, lit(',"end":"reached"}'))
    parsed = from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    is_single_value = json_array_length(concat(lit("["), json_col, lit("]"))) == 1
    return when(is_single_value & (parsed["end"] == "reached"), parsed["body"])


def parse_iso_local_time(text: Column) -> Column:
    """Parse an ISO timestamp with no time zone, up to microsecond precision; otherwise null."""
    return when(text.rlike(_ISO_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))
