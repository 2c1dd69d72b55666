"""Strict JSON object parsing that preserves each field's JSON type.

With a typed schema, `from_json` does not report which field has the wrong type, and with an all-string
schema it cannot distinguish `"12"` from `12`. Where the type matters, ambiguous string values are
prefixed with a marker before parsing. Each field is then returned as a *token*, a string whose first
character identifies its JSON type. Unlike VARIANT, tokens allow duplicate keys under any session config.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
)

# Extra field in each parsed object. Null if the input was a strict JSON object matching the schema.
CORRUPT_RECORD_COLUMN = "_fault"

_STRING_MARKER = "|"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# In valid JSON none of these can follow a closing quote, so a match is always an opening quote.
_AMBIGUOUS_STRING_START = r':\s*+"(?=[-\d{\[\\|]|true"|false")'

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_PATTERN = (
    rf'(?s)\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)


def parse_json_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON object's top-level fields into a struct, given a mapping of field names to SQL types.

    Duplicate keys take the last value. Unlisted fields and any text after the object are ignored.
    """
    schema = ", ".join(
        f"`{name}` {sql_type}"
        for name, sql_type in {**field_types, CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_tokens(text: Column, field_names: Sequence[str]) -> Column:
    """Parse each field as a token using `parse_json_object`. Missing and null fields yield null."""
    marked_json = regexp_replace(text, _AMBIGUOUS_STRING_START, f"$0{_STRING_MARKER}")
    return parse_json_object(marked_json, dict.fromkeys(field_names, "string"))


def is_valid_object(parsed: Column) -> Column:
    """Return whether a `parse_json_object` result came from a strict JSON object matching the schema."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in a JSON string to preserve their original formatting, such as `1.50`."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def string_token(text: Column) -> Column:
    """Encode `text` as a JSON string token."""
    return concat(lit(_STRING_MARKER), text)


def is_container(field: Column) -> Column:
    """Return whether a token is an array or an object."""
    return field.startswith("{") | field.startswith("[")


def is_number(field: Column) -> Column:
    """Return whether a token is a number. Values that overflow a double are parsed as a quoted Infinity."""
    return lit('-0123456789"').contains(substring(field, 1, 1)) & (field != "")


def is_string(field: Column) -> Column:
    """Return whether a token is a string."""
    return ~(is_container(field) | is_number(field) | field.isin("true", "false"))


def text_of(field: Column) -> Column:
    """Return a scalar token's value as text, or an empty string for an array or object."""
    content = substr(field, lit(2))
    return (
        when(field.startswith(_STRING_MARKER), content)
        .when(is_container(field), "")
        .otherwise(field)
    )


def number_of(field: Column) -> Column:
    """Cast a number token to a double. Other tokens, including quoted numbers, yield null."""
    return when(is_number(field), btrim(field, lit('"')).try_cast("double"))
