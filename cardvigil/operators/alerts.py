"""Alerts from all four rules in a common schema, and their mapping to the underlying payments."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    stack,
    struct,
)

from cardvigil.functions.columns import ColumnOrName, union_all
from cardvigil.functions.instants import (
    SECOND,
    timestamp_literal,
    add_interval,
    window_index,
)
from cardvigil.functions.numbers import round_half_up
from cardvigil.operators.amounts import amount_ratio, is_big_ticket
from cardvigil.operators.cards import (
    CARD_RULE_FIELDS,
    history_measures,
    with_card_history,
)
from cardvigil.operators.deduplication import first_deliveries
from cardvigil.operators.lateness import TimeBasis, WindowCloseOffsets, LogSummary
from cardvigil.operators.merchants import (
    merchant_health,
    merchant_outages,
    merchant_windows,
)
from cardvigil.operators.travel import is_impossible_travel, leg_km
from cardvigil.operators.velocity import velocity_alerts, velocity_counts
from cardvigil.primitives.execution import materialize
from cardvigil.rules import (
    BIG_TICKET,
    DEFAULT_RULES,
    IMPOSSIBLE_TRAVEL,
    MERCHANT_OUTAGE,
    VELOCITY_ATTACK,
    Rules,
)
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS, TRANSACTION_KEY

ALERT_COLUMNS = ("alert_id", "type", "subject_id", "alert_ts", "measure", "covered")


class RuleEvaluator:
    """Evaluates the rules over a complete payment history. `clock` is the time basis for both window rules."""

    def __init__(
        self,
        payments: DataFrame,
        rules: Rules = DEFAULT_RULES,
        clock: TimeBasis | str = TimeBasis.RECORD,
    ):
        self.payments = payments
        self.rules = rules
        self.clock = TimeBasis(clock)
        self._times = dict.fromkeys(("record_ts", self.clock.time))

    @cached_property
    def card_history(self) -> DataFrame:
        """Payments enriched with card history, for the travel and amount rules."""
        return with_card_history(self.payments, row_count=self._outline.log_rows)

    @cached_property
    def velocity_counts(self) -> DataFrame:
        """Deduplicated payment counts per card and window, excluding late records."""
        return velocity_counts(self._velocity_closings.on_time(self._first_deliveries))

    @cached_property
    def merchant_windows(self) -> DataFrame:
        """Payment totals per merchant and window, excluding late records."""
        return merchant_windows(self._merchant_closings.on_time(self.payments))

    def card_alerts(self) -> DataFrame:
        """Return alerts from the three card-level rules."""
        return self._card_alerts().select(*ALERT_COLUMNS)

    def alerts(self) -> DataFrame:
        """Return alerts from all four rules. A payment can trigger several alerts, which are not merged."""
        return self._alerts().select(*ALERT_COLUMNS)

    def window_alerts(self, as_of: datetime) -> DataFrame:
        """Return velocity and outage alerts by `window_start`; `is_final` means the grace period ended by `as_of`."""
        velocity_attacks = velocity_alerts(self.velocity_counts, self.rules)
        outages = merchant_outages(
            merchant_health(self.merchant_windows, None, self.rules)
        )
        combined = window_alerts(
            velocity_attacks, "card_id", "count", "count", window_start="window_start"
        ).union(
            window_alerts(
                outages,
                "merchant_id",
                "declined_rate",
                "volume",
                window_start="window_start",
            )
        )
        is_final = add_interval("alert_ts", self.rules.grace) <= timestamp_literal(
            as_of
        )
        return combined.select(
            "type",
            "subject_id",
            "window_start",
            "measure",
            "covered",
            is_final.alias("is_final"),
        )

    def alerts_and_covers(
        self, deliveries: DataFrame, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the alerts and an alert-to-transaction mapping for `deliveries`, both materialized.

        Alerts include an `amount`: the payment amount, or the mean amount for an outage window.
        `deliveries` must contain every delivery of the selected transactions. Each mapping row has the
        transaction key, `columns` and the `alert_id` of a candidate alert, which may not have fired.
        Window alerts cover the payments counted in their window; other alerts cover a single payment.
        """
        alerts = self._alerts()
        coverage = self._covers(deliveries, columns)
        # Materialize as one table so that both outputs share the computation of window close offsets.
        combined = materialize(union_all([alerts, coverage]))
        is_alert = isnotnull("type")
        return combined.filter(is_alert).select(alerts.columns), combined.filter(
            ~is_alert
        ).select(coverage.columns)

    def _alerts(self) -> DataFrame:
        outages = merchant_outages(
            merchant_health(self.merchant_windows, None, self.rules)
        )
        mean = col("total_amount") / col("volume")
        return self._card_alerts().union(
            window_alerts(
                outages, "merchant_id", "declined_rate", "volume", amount=mean
            )
        )

    def _covers(self, deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
        deduplicated = first_deliveries(deliveries, *self._times, *columns)
        velocity_candidates = self._velocity_closings.on_time(deduplicated).withColumn(
            "type", lit(VELOCITY_ATTACK)
        )
        outage_candidates = self._merchant_closings.on_time(deliveries).withColumn(
            "type", lit(MERCHANT_OUTAGE)
        )
        payment_candidates = deliveries.withColumn(
            "type", explode(lit([IMPOSSIBLE_TRAVEL, BIG_TICKET]))
        )
        output_columns = (*TRANSACTION_KEY, *columns)
        return (
            velocity_candidates.select(_window_alert_id("card_id"), *output_columns)
            .union(
                outage_candidates.select(
                    _window_alert_id("merchant_id"), *output_columns
                )
            )
            .union(payment_candidates.select(_payment_alert_id(), *output_columns))
            .distinct()
        )

    def _card_alerts(self) -> DataFrame:
        velocity_attacks = window_alerts(
            velocity_alerts(self.velocity_counts, self.rules),
            "card_id",
            "count",
            "count",
        )
        payment_alerts = format_payment_alerts(
            explode_rule_violations(self.card_history, self.rules),
            "measure",
            amount="amount",
        )
        return union_all([velocity_attacks, payment_alerts])

    @cached_property
    def _outline(self) -> LogSummary:
        return LogSummary.of(self.payments, self.rules, self.clock)

    @cached_property
    def _first_deliveries(self) -> DataFrame:
        return first_deliveries(self.payments, *self._times)

    @cached_property
    def _velocity_closings(self) -> WindowCloseOffsets:
        window_size = self.rules.velocity_window
        grace = self.rules.grace
        return WindowCloseOffsets.of(
            self._first_deliveries, window_size, grace, self._outline.size, self.clock
        )

    @cached_property
    def _merchant_closings(self) -> WindowCloseOffsets:
        window_size = self.rules.merchant_window
        grace = self.rules.grace
        return WindowCloseOffsets.of(
            self._outline.rows, window_size, grace, self._outline.size, self.clock
        )


def get_flagged_payments(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter validated `with_card_history` rows to per-payment rule violations, keeping only the columns alerts need."""
    flagged = history.filter(is_impossible_travel(rules) | is_big_ticket(rules))
    return flagged.select(*ORIGIN_COLUMNS, *CARD_RULE_FIELDS, *history_measures())


def explode_rule_violations(
    history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode `with_card_history` rows into one row per violated per-payment rule, with `type` and `measure`."""
    violates_travel = is_impossible_travel(rules)
    violates_amount = is_big_ticket(rules)
    rule_results = stack(
        lit(2),
        lit(IMPOSSIBLE_TRAVEL),
        violates_travel,
        leg_km(),
        lit(BIG_TICKET),
        violates_amount,
        amount_ratio(),
    )
    payment_columns = (*ORIGIN_COLUMNS, *TRANSACTION_KEY, "amount")
    return (
        history.filter(violates_travel | violates_amount)
        .select(*payment_columns, rule_results.alias("type", "broken", "measure"))
        .filter("broken")
        .select("type", *payment_columns, round_half_up("measure", 1).alias("measure"))
    )


def window_alerts(
    alerts: DataFrame,
    subject_col: str,
    measure_col: str,
    count_col: str,
    **extra_columns: ColumnOrName
) -> DataFrame:
    """Convert window rule alerts to the common alert schema, using `window_end` as the alert timestamp."""
    common_columns = (
        _window_alert_id(subject_col),
        "type",
        subject_col,
        "window_end",
        col(measure_col).cast("double"),
        count_col,
    )
    return alerts.select(*common_columns, *extra_columns.values()).toDF(
        *ALERT_COLUMNS, *extra_columns
    )


def format_payment_alerts(
    alerts: DataFrame, measure_col: str, **extra_columns: ColumnOrName
) -> DataFrame:
    """Convert per-payment alerts to the common alert schema, using `record_ts` as the alert timestamp."""
    common_columns = (
        _payment_alert_id(),
        "type",
        "card_id",
        "record_ts",
        measure_col,
        lit(1).cast("bigint"),
    )
    return alerts.select(*common_columns, *extra_columns.values()).toDF(
        *ALERT_COLUMNS, *extra_columns
    )


def count_alerts_by_type(alerts: DataFrame) -> DataFrame:
    """Count alerts by type. Types with no alerts are omitted."""
    return alerts.groupBy("type").count()


def counts_as_map(counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_alerts_by_type` into a single row with a type-to-count map."""
    return counts.agg(
        map_from_entries(sort_array(collect_list(struct("type", "count")))).alias(
            "counts"
        )
    )


def _window_alert_id(subject_col: str) -> Column:
    return concat_ws(
        "|", "type", subject_col, window_index("window_start", SECOND)
    ).alias("alert_id")


def _payment_alert_id() -> Column:
    return concat_ws("|", "type", "card_id", *LOG_POSITION_COLUMNS).alias("alert_id")
