"""Column expressions for parsing and validating raw CSV lines before a schema is applied."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructType

# Column types from narrowest to widest; each accepts every value of the preceding types.
WIDENING_ORDER = ("int", "bigint", "double", "string")

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = (
    r"^(?:NaN|[+-]?(?:Infinity|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?))\z"
)

# Per-type patterns for common values that need no range check.
_SIMPLE_VALUE_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]++(?:\.[0-9]*+)?+(?:E[0-9]++)?+",
    "string": r'[^",]++',
}

# Both patterns match whole digit sequences. The first matches those that cannot widen a type:
# small values, or parts of a name, fraction or exponent. The second's matches always need 64 bits.
_TYPE_NEUTRAL_DIGITS = r"(?<![0-9])1?[0-9]{1,9}+(?![0-9])|(?<=[A-Za-z.])[0-9]++"
_BIGINT_DIGITS = r"(?<![0-9])(?:[3-9][0-9]{9}|[1-9][0-9]{10,17}+)(?![0-9])"


def is_blank(line_col: str) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return trim(line_col) == ""


def split_fields(line_col: str) -> Column:
    """Split a line into all its fields on unquoted commas, preserving the quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(col(line_col).contains('"'), quote_aware_fields).otherwise(
        split(line_col, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def parse_header(line_col: str) -> Column:
    """Parse a header line into unquoted column names, lowercasing ASCII letters only."""
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    return transform(
        split_fields(line_col), lambda name: translate(unquote(name), upper, lower)
    )


def parse_field(value: Column, column_type: DataType) -> Column:
    """Parse a field as ``column_type``, returning null if it is not valid for that type."""
    patterns = {"int": _INTEGER, "bigint": _INTEGER, "double": _NUMBER}
    pattern = patterns.get(column_type.simpleString())
    return when(value.rlike(pattern), value.try_cast(column_type)) if pattern else value


def infer_type_index(value: Column) -> Column:
    """Return the ``WIDENING_ORDER`` index of the value's narrowest type, or null if it is empty."""
    return (
        when(value == "", None)
        .when(~_can_cast(value, "double"), WIDENING_ORDER.index("string"))
        .when(~_can_cast(value, "bigint"), WIDENING_ORDER.index("double"))
        .when(~_can_cast(value, "int"), WIDENING_ORDER.index("bigint"))
        .otherwise(WIDENING_ORDER.index("int"))
    )


def matches_schema_fast(line_col: str, schema: StructType) -> Column:
    """Check the schema with a fast regex that accepts nearly all valid lines and no invalid one."""
    value_patterns = [
        _SIMPLE_VALUE_PATTERNS[field.dataType.simpleString()] for field in schema
    ]
    line_pattern = ",".join(
        f'(?:{pattern}|"(?:{pattern})?+")?+' for pattern in value_patterns
    )
    return col(line_col).rlike(rf"^{line_pattern}\z")


def normalize_numbers(line_col: str) -> Column:
    """Replace the numbers in a line with canonical values of the same type.

    This reduces millions of lines to a few patterns. Numbers near a type's limit are unchanged.
    """
    normalized = regexp_replace(line_col, _TYPE_NEUTRAL_DIGITS, "0")
    return regexp_replace(normalized, _BIGINT_DIGITS, str(2**32))


def _can_cast(value: Column, column_type: str) -> Column:
    """Return whether a non-empty value can be cast to ``column_type`` (int, bigint or double)."""
    if column_type == "double":
        return value.rlike(_NUMBER)
    # Range-check as a wide decimal to avoid the per-row exception that a failed cast throws.
    limit = {"int": 2**31, "bigint": 2**63}[column_type]
    in_range = (
        value.try_cast("decimal(38,0)").between(-limit, limit - 1).eqNullSafe(True)
    )
    return value.rlike(_INTEGER) & ((octet_length(value) < len(str(limit))) | in_range)
