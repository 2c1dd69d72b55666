"""Data quality reports, faulty terminal detection and dead-letter repair for the raw feed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    replace,
    struct,
    translate,
    trim,
    when,
)

from cardvigil.functions.columns import let_bind, union_all
from cardvigil.functions.instants import HOUR, window_start
from cardvigil.functions.json_fields import (
    is_string,
    parse_json_tokens,
    string_token,
    text_of,
)
from cardvigil.operators.id_memory import id_groups, with_recent_repeats
from cardvigil.operators.lateness import WindowCloseOffsets, is_closed, with_stream_time
from cardvigil.operators.validation import (
    UNREADABLE,
    validate_records,
    is_rejected,
    parse_record,
    validate_transactions,
)
from cardvigil.primitives.execution import materialize
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import NUMERIC_FIELDS, ORIGIN_COLUMNS, TRANSACTION_FIELDS

_MESSAGE_OUTCOMES = ("dead_letters", "repeats", "late", "counted", "pending")
_QUOTED_NUMBER = r"\A-?[0-9]+(?:[.,][0-9]+)?\z"


def dead_letter_reasons(validated: DataFrame) -> DataFrame:
    """Count rejected messages and their distinct keys per UTC hour and reason, with their share of the hour's feed."""
    reason_counts = materialize(
        validated.groupBy(
            window_start("record_ts", HOUR).alias("hour_start"), "reason"
        ).agg(
            count("*").alias("rejected"),
            count_distinct(when(is_rejected(), col("msg_key"))).alias("distinct_keys"),
        )
    )
    hourly_totals = reason_counts.groupBy("hour_start").agg(
        F.sum("rejected").alias("messages")
    )
    share = col("rejected") / col("messages")
    return (
        reason_counts.filter(is_rejected())
        .join(hourly_totals, "hour_start")
        .select(*reason_counts.columns, share.alias("share"))
    )


def detect_faulty_terminals(
    messages: DataFrame, min_messages: int = 20, rate_factor: float = 2.0
) -> DataFrame:
    """Compute the reject rate and most frequent reason per merchant, over parseable messages with a merchant ID.

    A merchant is `faulty` if it has at least `min_messages` and exceeds `rate_factor` times the overall rate.
    """
    validated = validate_transactions(messages.withColumn("text", col("msg_value")))
    merchant_id = col("merchant_id")
    token = parse_json_tokens(col("text"), ["merchant_id"])["merchant_id"]
    has_merchant_id = when(
        is_string(merchant_id) & (merchant_id != ""), True
    ).otherwise(let_bind(token, is_string))
    top_reason = F.min(when(is_rejected(), struct(-col("count"), "reason")))["reason"]
    merchant_stats = materialize(
        validated.filter(~col("reason").eqNullSafe(UNREADABLE) & has_merchant_id)
        .groupBy("merchant_id", "reason")
        .count()
        .groupBy("merchant_id")
        .agg(
            F.sum("count").alias("messages"),
            F.sum(when(is_rejected(), col("count")).otherwise(0)).alias("rejected"),
            top_reason.alias("top_reason"),
        )
    )
    reject_rate = col("rejected") / col("messages")
    overall_rate = merchant_stats.select(F.sum("rejected") / F.sum("messages")).scalar()
    is_faulty = (col("messages") >= min_messages) & (
        reject_rate > rate_factor * overall_rate
    )
    return merchant_stats.select(
        "merchant_id",
        "messages",
        "rejected",
        reject_rate.alias("reject_rate"),
        "top_reason",
        is_faulty.alias("faulty"),
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Repair benign formatting errors in `dead_letters` and revalidate them.

    Codes are trimmed and upper-cased, quoted numbers become numbers even with a decimal comma, and
    a missing key falls back to the card ID. The result is that of `validate_transactions`, plus
    `old_reason`. Its `msg_key` is the repaired key and `old_key` is the original.
    """
    renamed = dead_letters.withColumnsRenamed(
        {"reason": "old_reason", "msg_key": "old_key", "raw": "msg_value"}
    )
    record = parse_record(
        let_bind(
            parse_json_tokens(col("msg_value"), TRANSACTION_FIELDS), _repair_tokens
        )
    )
    card_id = when(col("old_reason") != UNREADABLE, col("record.card_id"))
    repaired_key = coalesce(nullif("old_key", lit("")), card_id, "old_key")
    return validate_records(
        renamed.withColumn("record", record).withColumn("msg_key", repaired_key)
    )


def reconcile_feed(validated: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count messages per partition by their outcome under the streaming velocity rule.

    A message is a dead letter, a duplicate, late, counted in a closed window, or pending in a window
    still open at the partition's final `stream_time`. The counts sum to `messages`.
    """
    messages = materialize(
        validated.select(*ORIGIN_COLUMNS, "tx_id", is_rejected().alias("rejected"))
    )
    message_count = messages.count()
    accepted = messages.filter(~col("rejected")).drop("rejected")
    with_duplicate_flag = with_recent_repeats(
        with_stream_time(accepted, row_count=message_count),
        id_groups(accepted, message_count),
        rules.id_memory,
    )
    deduplicated = with_duplicate_flag.filter(~col("repeat"))

    stream_times = deduplicated.groupBy("log_partition").agg(
        F.max("record_ts").alias("stream_time")
    )
    is_window_closed = is_closed(rules.velocity_window, rules.grace, col("stream_time"))
    window_outcomes = (
        WindowCloseOffsets.of(deduplicated, rules.velocity_window, rules.grace)
        .with_lateness(deduplicated)
        .groupBy("log_partition", "window_start", "late")
        .count()
        .join(stream_times, "log_partition")
        .withColumn(
            "fate",
            when(col("late"), "late")
            .when(is_window_closed, "counted")
            .otherwise("pending"),
        )
    )
    dropped_outcomes = (
        df.select("log_partition", lit(outcome).alias("fate"), lit(1).alias("count"))
        for outcome, df in (
            ("dead_letters", messages.filter("rejected")),
            ("repeats", with_duplicate_flag.filter("repeat")),
        )
    )
    return (
        union_all([window_outcomes, *dropped_outcomes])
        .groupBy("log_partition")
        .agg(
            F.sum("count").alias("messages"),
            *(
                F.sum(when(col("fate") == outcome, col("count")).otherwise(0)).alias(
                    outcome
                )
                for outcome in _MESSAGE_OUTCOMES
            ),
            F.max("stream_time").alias("stream_time"),
        )
    )


def partition_balance(payments: DataFrame) -> DataFrame:
    """Report each log partition's load, busiest card and number of `split_cards` that also appear in another partition.

    The log guarantees order only within a partition, so the arrival order of a split card is only a convention.
    """
    busiest_card = F.min(struct(-col("count"), "card_id"))["card_id"]
    return (
        payments.groupBy("log_partition", "card_id")
        .count()
        .withColumn("partitions", count("*").over(Window.partitionBy("card_id")))
        .groupBy("log_partition")
        .agg(
            F.sum("count").alias("payments"),
            count("*").alias("cards"),
            count_if(col("partitions") > 1).alias("split_cards"),
            busiest_card.alias("busiest_card"),
            (F.max("count") / F.sum("count")).alias("busiest_share"),
        )
    )


def _repair_tokens(tokens: Column) -> Column:
    repaired = tokens
    for name in NUMERIC_FIELDS:
        text = text_of(tokens[name])
        number_token = replace(text, lit(","), lit("."))
        repaired = repaired.withField(
            name, when(text.rlike(_QUOTED_NUMBER), number_token).otherwise(tokens[name])
        )
    for name in ("currency", "status"):
        code = translate(trim(text_of(tokens[name])), ascii_lowercase, ascii_uppercase)
        repaired = repaired.withField(
            name,
            when(is_string(tokens[name]), string_token(code)).otherwise(tokens[name]),
        )
    return repaired
