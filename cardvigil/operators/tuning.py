"""Parameter sweeps for the rules and backtesting against reported fraud."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cardvigil.functions.columns import any_of, create_literal_df, union_all
from cardvigil.functions.instants import MINUTE, to_micros
from cardvigil.operators.alerts import RuleEvaluator
from cardvigil.operators.amounts import is_big_ticket
from cardvigil.operators.id_memory import REMEMBERED_ID, id_groups, with_recent_repeats
from cardvigil.operators.lateness import window_overruns, with_stream_time
from cardvigil.operators.merchants import is_suspect
from cardvigil.operators.reports import reported_payments
from cardvigil.operators.travel import is_impossible_travel
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.skew import HotKeys, salted_join
from cardvigil.rules import (
    ALERT_TYPES,
    BIG_TICKET,
    DEFAULT_RULES,
    IMPOSSIBLE_TRAVEL,
    MERCHANT_OUTAGE,
    VELOCITY_ATTACK,
    Rules,
)
from cardvigil.schemas import ORIGIN_COLUMNS, TRANSACTION_KEY

# Candidate thresholds. Units, in order: transaction count, kilometres, multiple of the mean, and percent.
THRESHOLDS = {
    VELOCITY_ATTACK: (3, 4, 5, 6, 8),
    IMPOSSIBLE_TRAVEL: (250, 500, 1000, 2000, 5000),
    BIG_TICKET: (3, 5, 10, 20, 50),
    MERCHANT_OUTAGE: (20, 30, 40, 50, 65),
}
GRACE_MINUTES = (0, 1, 2, 5, 10, 30, 60, 180)
DEDUP_TTL_MINUTES = (1, 5, 10, 30, 60, 120, 1440)
ANY_TYPE = "any"


def threshold_sweep(
    evaluator: RuleEvaluator, thresholds: Mapping[str, Sequence[int]] = THRESHOLDS
) -> DataFrame:
    """Count alerts and distinct alerted subjects per rule and threshold, computing each rule's input only once."""
    rules = evaluator.rules
    predicates: dict[str, Callable[[int], Column]] = {
        VELOCITY_ATTACK: lambda count: col("count") >= count,
        IMPOSSIBLE_TRAVEL: lambda km: is_impossible_travel(
            replace(rules, travel_km=km)
        ),
        BIG_TICKET: lambda factor: is_big_ticket(replace(rules, amount_factor=factor)),
        MERCHANT_OUTAGE: lambda percent: is_suspect(
            replace(rules, outage_share=percent / 100)
        ),
    }

    def evaluate_thresholds(
        df: DataFrame, subject_column: str, *alert_types: str
    ) -> DataFrame:
        evaluations = (
            struct(
                lit(alert_type).alias("type"),
                lit(threshold).alias("threshold"),
                predicates[alert_type](threshold).alias("fired"),
            )
            for alert_type in alert_types
            for threshold in thresholds[alert_type]
        )
        return (
            df.filter(
                any_of(
                    predicates[alert_type](min(thresholds[alert_type]))
                    for alert_type in alert_types
                )
            )
            .select(col(subject_column).alias("subject"), inline(array(*evaluations)))
            .filter("fired")
        )

    settings = [
        (alert_type, threshold)
        for alert_type in ALERT_TYPES
        for threshold in thresholds[alert_type]
    ]
    dfs = (
        create_literal_df(
            evaluator.payments.sparkSession, settings, "type string, threshold int"
        ),
        evaluate_thresholds(evaluator.velocity_counts, "card_id", VELOCITY_ATTACK),
        evaluate_thresholds(
            evaluator.card_history, "card_id", IMPOSSIBLE_TRAVEL, BIG_TICKET
        ),
        evaluate_thresholds(evaluator.merchant_windows, "merchant_id", MERCHANT_OUTAGE),
    )
    return (
        union_all(dfs)
        .groupBy("type", "threshold")
        .agg(
            F.count("subject").alias("alerts"),
            count_distinct("subject").alias("subjects"),
        )
    )


def grace_period_sweep(
    payments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    grace_minutes: Sequence[int] = GRACE_MINUTES,
) -> DataFrame:
    """Count the payments that would be dropped as late, and the cards affected, per window size and grace period."""
    dropped = (
        window_overruns(payments, rules.window_sizes)
        .select(
            "window_minutes",
            "card_id",
            "overrun",
            explode(lit(list(grace_minutes))).alias("grace_minutes"),
        )
        .filter(
            col("overrun") >= col("grace_minutes").cast("bigint") * to_micros(MINUTE)
        )
    )
    settings = [
        (size // MINUTE, grace)
        for size in rules.window_sizes
        for grace in grace_minutes
    ]
    param_grid = create_literal_df(
        payments.sparkSession, settings, "window_minutes int, grace_minutes int"
    )
    return (
        union_all([param_grid, dropped])
        .groupBy("window_minutes", "grace_minutes")
        .agg(
            F.count("card_id").alias("dropped"),
            count_distinct("card_id").alias("cards"),
        )
        .withColumn(
            "dropped_share",
            try_divide("dropped", payments.select(F.count("*")).scalar()),
        )
    )


def id_memory_sweep(
    payments: DataFrame, ttl_minutes: Sequence[int] = DEDUP_TTL_MINUTES
) -> DataFrame:
    """Count the duplicates within a log partition that the streaming jobs would miss at each deduplication TTL.

    Duplicated ids run through the streaming deduplication rule once per TTL, prefixed with the TTL to isolate each run.
    """
    ids = payments.select(*REMEMBERED_ID, "log_offset", "record_ts")
    duplicated_ids = materialize(
        ids.groupBy(*REMEMBERED_ID).count().filter(col("count") > 1)
    )
    original_count, duplicate_count = duplicated_ids.agg(
        F.count("*"), zeroifnull(F.sum(col("count") - 1))
    ).first()
    trials = (
        materialize(
            HotKeys.of(ids, REMEMBERED_ID).join(
                with_stream_time(ids), duplicated_ids, "semi"
            )
        )
        .withColumn("memory_minutes", explode(lit(list(ttl_minutes))))
        .withColumn("tx_id", concat_ws(":", "memory_minutes", "tx_id"))
    )
    flagged = with_recent_repeats(
        trials,
        id_groups(trials),
        col("memory_minutes").cast("bigint") * to_micros(MINUTE),
    )
    param_grid = create_literal_df(
        payments.sparkSession,
        [(minutes,) for minutes in ttl_minutes],
        "memory_minutes int",
    )
    missed_duplicates = count_if(~col("repeat")) - original_count
    return (
        union_all([param_grid, flagged])
        .groupBy("memory_minutes")
        .agg(
            lit(duplicate_count).cast("bigint").alias("repeats"),
            missed_duplicates.alias("beyond_memory"),
        )
        .withColumn("beyond_share", try_divide("beyond_memory", "repeats"))
    )


def rule_backtest(evaluator: RuleEvaluator, reports: DataFrame) -> DataFrame:
    """Compute precision and recall against reported fraud, per alert type and overall.

    An alert is `confirmed` if it covers a disputed payment, and that transaction counts as `caught`.
    """
    disputed = reported_payments(
        evaluator.payments, reports, "merchant_id", *ORIGIN_COLUMNS
    )
    alerts, covered_payments = evaluator.alerts_and_covers(disputed)
    alerts = alerts.select("alert_id", "type")
    outcomes = union_all([alerts, salted_join(covered_payments, alerts, ["alert_id"])])
    alert_types_df = create_literal_df(
        reports.sparkSession,
        [(alert_type,) for alert_type in ALERT_TYPES],
        "type string",
    )
    return (
        union_all([alert_types_df, outcomes])
        .withColumn("type", explode(array("type", lit(ANY_TYPE))))
        .groupBy("type")
        .agg(
            count_if(isnotnull("alert_id") & isnull("tx_id")).alias("alerts"),
            count_distinct(when(isnotnull("tx_id"), col("alert_id"))).alias(
                "confirmed"
            ),
            count_distinct(*TRANSACTION_KEY).alias("caught"),
        )
        .withColumn(
            "reported", disputed.select(count_distinct(*TRANSACTION_KEY)).scalar()
        )
        .withColumn("alert_precision", try_divide("confirmed", "alerts"))
        .withColumn("fraud_recall", try_divide("caught", "reported"))
    )
