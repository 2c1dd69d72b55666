"""Builds the current merchant directory and its version history from the changelog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    isnull,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from cardvigil.functions.columns import (
    any_of,
    cached_expression,
    let_bind,
    sorted_aggregate,
    with_pushdown_barrier,
)
from cardvigil.functions.json_fields import (
    CORRUPT_RECORD_COLUMN,
    is_container,
    is_string,
    quote_numbers,
    parse_json_object,
    parse_json_tokens,
    text_of,
    is_valid_object,
)
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import Max, Min, OrderedGroups, Sum
from cardvigil.schemas import (
    ARRIVAL_ORDER,
    MERCHANT_DETAILS,
    MERCHANT_FIELDS,
    MESSAGE_COLUMNS,
    LOG_POSITION_COLUMNS,
)

OK = "ok"
DELETED = "deleted"
MALFORMED = "malformed"


def decode_merchants(changelog: DataFrame, strict: bool = False) -> DataFrame:
    """Decode each message into the merchant fields and a `state`: ok, deleted or malformed.

    A null value is a tombstone. A value is malformed if it is not a JSON object or if a merchant field
    holds an array or an object; with `strict`, that fails the job. Unknown fields are ignored.
    """
    record = col("record")
    error_message = format_string(
        "malformed merchant record in partition %s at offset %s", *LOG_POSITION_COLUMNS
    )
    on_malformed = raise_error(error_message) if strict else MALFORMED
    state = (
        when(is_valid_object(record), OK)
        .when(isnull("msg_value"), DELETED)
        .otherwise(on_malformed)
    )
    parsed = changelog.withColumn(
        "record",
        parse_json_object(col("msg_value"), dict.fromkeys(MERCHANT_FIELDS, "string")),
    )
    return with_pushdown_barrier(
        parsed.withColumn("record", _reparse_ambiguous_record()),
        state=state,
        **_field_columns()
    ).drop("record")


def malformed_records(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that could not be decoded."""
    return decoded.filter(col("state") == MALFORMED).select(*MESSAGE_COLUMNS)


def get_latest_changes(decoded: DataFrame) -> DataFrame:
    """Return each merchant's latest decodable message, including tombstones. The message key is the merchant ID."""
    latest_change = max_by(
        struct("state", *MERCHANT_DETAILS, *LOG_POSITION_COLUMNS),
        struct(*ARRIVAL_ORDER),
    )
    return sorted_aggregate(
        _filter_decodable(decoded), ["merchant_id"], latest_change.alias("last")
    ).select("merchant_id", "last.*")


def latest_merchants(decoded: DataFrame) -> DataFrame:
    """Return the current directory: one row per merchant whose latest decodable message is not a tombstone."""
    return get_latest_changes(decoded).filter(col("state") == OK).drop("state")


def merchant_versions(decoded: DataFrame) -> DataFrame:
    """Build the directory's SCD Type 2 history as numbered versions with `valid_from` and `valid_to`.

    A message that matches the current entry does not create a version. Producer clocks can move
    backwards, so a message takes effect at the running maximum of `record_ts` for its merchant.
    """
    changelog = materialize(
        _filter_decodable(decoded).select(
            "merchant_id",
            "state",
            *MERCHANT_DETAILS,
            "record_ts",
            *LOG_POSITION_COLUMNS
        )
    )
    merchant_groups = OrderedGroups.of(changelog, ["merchant_id"])
    entry = struct("state", *MERCHANT_DETAILS)
    preceding_aggs = {
        "latest_time": Max(col("record_ts")),
        "previous": Max(struct(*ARRIVAL_ORDER, entry.alias("entry"))),
    }
    changes = (
        merchant_groups.accumulate(changelog, preceding_aggs)
        .filter(~entry.eqNullSafe(col("previous.entry")))
        .withColumn("valid_from", greatest("latest_time", "record_ts"))
        .drop(*preceding_aggs)
    )
    is_new_version = col("state") == OK
    versioned = merchant_groups.accumulate(
        changes,
        {"opened": Sum(is_new_version.cast("int"))},
        {"valid_to": Min(col("valid_from"))},
    )
    version = (coalesce("opened", lit(0)) + 1).cast("int").alias("version")
    return versioned.filter(is_new_version).select(
        "merchant_id", version, *MERCHANT_DETAILS, "valid_from", "valid_to"
    )


def _filter_decodable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("state") != MALFORMED).withColumn(
        "merchant_id", col("msg_key")
    )


@cached_expression
def _reparse_ambiguous_record() -> Column:
    """Return `record`, reparsed from its JSON tokens if any field may have held a non-string value."""

    def build_record(field_tokens: Column) -> Column:
        corrupt_marker = when(
            any_of(is_container(field_tokens[name]) for name in MERCHANT_FIELDS),
            MALFORMED,
        )
        return struct(
            *(text_of(field_tokens[name]).alias(name) for name in MERCHANT_FIELDS),
            corrupt_marker.alias(CORRUPT_RECORD_COLUMN)
        )

    record = col("record")
    tokens = parse_json_tokens(quote_numbers(col("msg_value")), MERCHANT_FIELDS)
    is_ambiguous = is_valid_object(record) & any_of(
        ~is_string(record[name]) for name in MERCHANT_FIELDS
    )
    return when(is_ambiguous, let_bind(tokens, build_record)).otherwise(record)


@cached_expression
def _field_columns() -> dict[str, Column]:
    return {
        name: when(is_valid_object(col("record")), col("record")[name])
        for name in MERCHANT_FIELDS
    }
