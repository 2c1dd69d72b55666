"""Run the full monitoring pipeline as a batch job over complete logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardvigil.jobs.outputs import ALERT_COUNTS, count_written_alerts, open_namespace
from cardvigil.operators.alerts import RuleEvaluator, get_flagged_payments
from cardvigil.operators.amounts import big_ticket_alerts
from cardvigil.operators.directory import decode_merchants, latest_merchants
from cardvigil.operators.merchants import merchant_health
from cardvigil.operators.messages import (
    AMOUNT_ALERTS,
    DEAD_LETTERS,
    MERCHANT_STATISTICS,
    OUTPUT_DAY,
    OUTPUTS,
    TRAVEL_ALERTS,
    VELOCITY_ALERTS,
    Output,
)
from cardvigil.operators.travel import impossible_travel_alerts
from cardvigil.operators.validation import (
    dead_letters,
    is_rejected,
    validate_transactions,
)
from cardvigil.operators.velocity import velocity_alerts
from cardvigil.primitives.execution import materialize
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.sources.store import Store, Transaction

_UNUSED_FIELDS = ("merchant_name", "category", "currency")


def run_monitor(
    feed_df: DataFrame,
    changelog_df: DataFrame,
    target: str,
    namespace: str,
    rules: Rules = DEFAULT_RULES,
) -> Store:
    """Run the batch monitor, overwriting the namespace's five outputs and alert counters.

    The output matches the streaming job's, except that the input is complete: every window is final,
    and duplicate transactions are detected no matter how late they arrive.
    """
    store = open_namespace(feed_df.sparkSession, target, namespace)
    with store.transaction() as txn:
        write_outputs(feed_df, changelog_df, txn, rules)
    return store


def write_outputs(
    feed_df: DataFrame,
    changelog_df: DataFrame,
    txn: Transaction,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write the `run_monitor` outputs within the caller's transaction. The feed is parsed only once."""

    def write_output(output: Output, df: DataFrame) -> None:
        txn.replace(output.name, output.encode(df), by=col(OUTPUT_DAY))

    validated_df = materialize(validate_transactions(feed_df).drop(*_UNUSED_FIELDS))
    write_output(DEAD_LETTERS, dead_letters(validated_df))

    evaluator = RuleEvaluator(validated_df.filter(~is_rejected()), rules)
    write_output(VELOCITY_ALERTS, velocity_alerts(evaluator.velocity_counts, rules))
    merchants_df = latest_merchants(decode_merchants(changelog_df))
    write_output(
        MERCHANT_STATISTICS,
        merchant_health(evaluator.merchant_windows, merchants_df, rules),
    )
    flagged_df = materialize(get_flagged_payments(evaluator.card_history, rules))
    write_output(
        TRAVEL_ALERTS, impossible_travel_alerts(flagged_df, rules, time="timestamp")
    )
    write_output(AMOUNT_ALERTS, big_ticket_alerts(flagged_df, rules, time="timestamp"))

    txn.replace(ALERT_COUNTS, count_written_alerts(txn, OUTPUTS))
