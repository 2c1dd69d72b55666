"""Bootstraps the streaming card rules from stored history to avoid a cold start."""

from pyspark.sql import DataFrame

from cardvigil.operators.alerts import explode_rule_violations
from cardvigil.operators.cards import CARD_RULE_FIELDS, snapshot_to_totals
from cardvigil.operators.validation import validate_transactions
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import ORIGIN_COLUMNS, LOG_POSITION_COLUMNS, TRANSACTION_KEY
from cardvigil.sources.store import Store, Transaction
from cardvigil.streaming.feed import FeedBatch
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.rules import INITIAL_CARDS, card_history, card_totals
from cardvigil.streaming.steps import Step

CARD_ALERTS = "card_alerts"


def load_card_snapshot(snapshot: DataFrame, store_path: str) -> bool:
    """Seed the store of the monitor or of `card_alerts_job` with a `card_snapshot`.

    Call this before every start. After the first call it is a no-op and returns False.
    """
    store = Store(snapshot.sparkSession, store_path)
    if store.version:
        return False
    with store.transaction() as txn:
        txn.replace(INITIAL_CARDS, snapshot_to_totals(snapshot))
    return True


def card_alerts_job(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> StreamJob:
    """Build a job that appends the feed's travel and amount alerts to one table with a `type` column."""

    def process_step(step: Step, txn: Transaction) -> None:
        alerts = explode_rule_violations(
            card_history(FeedBatch(step, txn, rules)), rules
        )
        txn.append(
            CARD_ALERTS,
            alerts.select("type", *LOG_POSITION_COLUMNS, *TRANSACTION_KEY, "measure"),
        )

    validated_df = validate_transactions(feed).select(
        *ORIGIN_COLUMNS, "reason", *CARD_RULE_FIELDS
    )
    return StreamJob.with_totals(validated_df, process_step, card_totals(feed))
