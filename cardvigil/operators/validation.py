"""Validates raw transaction messages and splits them into valid transactions and dead letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from cardvigil.functions.columns import (
    any_of,
    cached_expression,
    let_bind,
    with_pushdown_barrier,
)
from cardvigil.functions.instants import parse_timestamp
from cardvigil.functions.json_fields import (
    CORRUPT_RECORD_COLUMN,
    is_container,
    number_of,
    parse_json_object,
    parse_json_tokens,
    text_of,
    is_valid_object,
)
from cardvigil.schemas import (
    APPROVED,
    CURRENCIES,
    DECLINED,
    NUMERIC_FIELDS,
    ORIGIN_COLUMNS,
    LOG_POSITION_COLUMNS,
    TRANSACTION_FIELDS,
)

# Rejection reasons, in the order in which they are checked. Dead-letter consumers match on these
# exact French strings. Those that end in a colon are followed by the field name or the value.
UNREADABLE = "JSON illisible"
MISSING_FIELD = "champ requis manquant: "
MISSING_KEY = "cle Kafka absente (attendu card_id)"
WRONG_KEY = "cle Kafka != card_id"
AMOUNT_NOT_A_NUMBER = "amount: type invalide"
AMOUNT_NOT_POSITIVE = "amount <= 0"
UNKNOWN_CURRENCY = "currency inconnue: "
UNKNOWN_STATUS = "status inconnu: "
POSITION_NOT_NUMBERS = "lat/lon: type invalide"
LAT_OUT_OF_RANGE = "lat hors bornes"
LON_OUT_OF_RANGE = "lon hors bornes"
BAD_TIMESTAMP = "timestamp non ISO-8601"

_FIELD_TYPES = {
    name: "double" if name in NUMERIC_FIELDS else "string"
    for name in TRANSACTION_FIELDS
}
_TEXT_FIELDS = [name for name in TRANSACTION_FIELDS if name not in NUMERIC_FIELDS]

# Matches -0 in a text field, the only integer literal that the JSON parser does not preserve verbatim.
_MINUS_ZERO_AS_TEXT = rf'("(?:{"|".join(_TEXT_FIELDS)})"\s*+:\s*+)-0(?=\s*+[,}}])'


def validate_transactions(messages: DataFrame) -> DataFrame:
    """Validate each message, setting `reason` to its first failed check or null. Never raises on bad data.

    The result also has the typed transaction fields, which are meaningful only on valid rows, and
    `raw`, the original payload of invalid rows. Supports both batch and streaming DataFrames.

    Most messages match the schema and are parsed once. Only the rest are parsed a second
    time, to determine the JSON type of each field.
    """
    parsed = messages.withColumn(
        "record", parse_json_object(col("msg_value"), _FIELD_TYPES)
    )
    return validate_records(parsed.withColumn("record", _reparse_ambiguous_record()))


def parse_record(tokens: Column) -> Column:
    """Parse JSON tokens into a typed struct whose `CORRUPT_RECORD_COLUMN` reports malformed JSON or a missing field."""

    def build_record(bound_tokens: Column) -> Column:
        parse_error = when(~is_valid_object(bound_tokens), UNREADABLE)
        for name in TRANSACTION_FIELDS:
            parse_error = parse_error.when(
                bound_tokens[name].isNull(), MISSING_FIELD + name
            )
        fields = (
            (number_of if name in NUMERIC_FIELDS else text_of)(
                bound_tokens[name]
            ).alias(name)
            for name in _FIELD_TYPES
        )
        return struct(*fields, parse_error.alias(CORRUPT_RECORD_COLUMN))

    return let_bind(tokens, build_record)


def validate_records(messages: DataFrame) -> DataFrame:
    """Run the `validate_transactions` checks on messages whose `record` is already parsed and possibly repaired."""
    timestamped = messages.withColumn("instant", _event_time())
    validated = with_pushdown_barrier(
        timestamped,
        **_field_columns(),
        event_ts=col("instant"),
        reason=_first_failure_reason(),
    )
    return validated.withColumn("raw", when(is_rejected(), col("msg_value"))).drop(
        "msg_value", "record", "instant"
    )


def is_rejected() -> Column:
    """Return whether a validated message failed a check."""
    return isnotnull("reason")


def valid_transactions(validated: DataFrame) -> DataFrame:
    """Return valid messages as typed transactions. Duplicates and late rows are kept."""
    return validated.filter(~is_rejected()).select(
        *TRANSACTION_FIELDS, "event_ts", "record_ts", *LOG_POSITION_COLUMNS
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return rejected messages with their original key and payload so that they can be replayed."""
    return validated.filter(is_rejected()).select(
        *ORIGIN_COLUMNS, "msg_key", "reason", "raw"
    )


@cached_expression
def _reparse_ambiguous_record() -> Column:
    fields = _field_columns()
    maybe_normalized = (
        is_container(fields[name]) | (fields[name] == "0") for name in _TEXT_FIELDS
    )
    needs_reparse = any_of(
        [
            ~is_valid_object(col("record")),
            *map(isnull, fields.values()),
            *maybe_normalized,
        ]
    )
    tokens = parse_json_tokens(
        regexp_replace("msg_value", _MINUS_ZERO_AS_TEXT, '$1"-0"'), TRANSACTION_FIELDS
    )
    return when(needs_reparse, parse_record(tokens)).otherwise(col("record"))


@cached_expression
def _field_columns() -> dict[str, Column]:
    return {name: col(f"record.{name}") for name in TRANSACTION_FIELDS}


@cached_expression
def _event_time() -> Column:
    return parse_timestamp(col("record.timestamp"))


@cached_expression
def _first_failure_reason() -> Column:
    key = col("msg_key")
    parse_error = col("record")[CORRUPT_RECORD_COLUMN]
    card_id, currency, status = (
        _field_columns()[name] for name in ("card_id", "currency", "status")
    )
    amount, lat, lon = (_field_columns()[name] for name in ("amount", "lat", "lon"))
    failure_checks = [
        (key.isNull(), MISSING_KEY),
        (key != card_id, WRONG_KEY),
        (amount.isNull(), AMOUNT_NOT_A_NUMBER),
        (amount <= 0, AMOUNT_NOT_POSITIVE),
        (~currency.isin(*CURRENCIES), concat(lit(UNKNOWN_CURRENCY), currency)),
        (~status.isin(APPROVED, DECLINED), concat(lit(UNKNOWN_STATUS), status)),
        (lat.isNull() | lon.isNull(), POSITION_NOT_NUMBERS),
        (F.abs(lat) > 90, LAT_OUT_OF_RANGE),
        (F.abs(lon) > 180, LON_OUT_OF_RANGE),
        (isnull("instant"), BAD_TIMESTAMP),
    ]
    reason = when(parse_error.isNotNull(), parse_error)
    for condition, error_message in failure_checks:
        reason = reason.when(condition, error_message)
    return reason
