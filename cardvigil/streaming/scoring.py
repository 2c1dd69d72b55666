"""Scores payments with a saved fraud model as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame

from cardvigil.models.behaviour import BEHAVIOUR_FIELDS, habit_measures
from cardvigil.models.fraud import score_payments
from cardvigil.models.scorecard import Scorecard
from cardvigil.sources.store import Transaction
from cardvigil.streaming.job import StreamJob
from cardvigil.streaming.steps import Step
from cardvigil.streaming.totals import RunningTotalsSpec

SCORES = "scores"


def scoring_job(payments: DataFrame, model_folder: str, since: datetime) -> StreamJob:
    """Build a job that appends a score for each payment from `since` on. Older payments only update history.

    The per-card behavioural aggregates are integer sums, so the scores match batch scoring exactly,
    regardless of micro-batch boundaries.
    """
    model = Scorecard.load(payments.sparkSession, model_folder)

    def process_step(step: Step, txn: Transaction) -> None:
        txn.append(SCORES, score_payments(step.rows, model, since, step.earlier))

    totals_spec = RunningTotalsSpec(payments.select("card_id"), habit_measures())
    return StreamJob.with_totals(
        payments.select(*BEHAVIOUR_FIELDS), process_step, totals_spec
    )
