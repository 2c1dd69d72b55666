"""Runs streaming jobs over stored tables until they have caught up."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardvigil.plans.targets import create_scratch_target
from cardvigil.sources.landing import LandingFolder
from cardvigil.sources.store import Store
from cardvigil.streaming.job import StreamJob


class PlannedCrash(Exception):
    """Stops a recovery drill at the worst moment."""


def run_to_completion(job: StreamJob, target: str | None = None) -> Store:
    """Let the job take all that its streams hold, and open what it committed."""
    spark = job.stream.sparkSession
    target = target or create_scratch_target(spark)
    job.start(target, progress=create_scratch_target(spark)).awaitTermination()
    return Store(spark, target)


def run_in_deliveries(
    make_job: Callable[..., StreamJob],
    *inputs: Sequence[DataFrame],
    target: str | None = None,
    crash_in: int | None = None,
) -> Store:
    """Deliver each input stretch by stretch, and after each delivery restart the job from what it stored.

    Args:
        make_job: Builds the job from one stream per input.
        inputs: The consecutive stretches of each input.
        target: Folder of the store; a scratch folder by default.
        crash_in: Makes the run a recovery drill. In this delivery, counted from 1, the job dies after
            it has committed its output and before Spark has recorded that. After the last delivery
            it is started once more, without new input.
    """
    spark = inputs[0][0].sparkSession
    target = target or create_scratch_target(spark)
    progress = create_scratch_target(spark)
    folders = [
        LandingFolder(spark, create_scratch_target(spark), stretches[0].schema)
        for stretches in inputs
    ]
    job = make_job(*(folder.stream() for folder in folders))
    deliver_and_restart(partial(job.start, target, progress), folders, inputs, crash_in)
    return Store(spark, target)


def deliver_and_restart(
    start: Callable[..., StreamingQuery],
    folders: Sequence[LandingFolder],
    inputs: Sequence[Sequence[DataFrame]],
    crash_in: int | None = None,
) -> None:
    """The loop of `run_in_deliveries`, for any function that starts a job and takes its `after_commit`."""
    for number, delivery in enumerate(zip_longest(*inputs), start=1):
        for folder, rows in zip(folders, delivery):
            if rows is not None:
                folder.deliver(rows)
        if number == crash_in:
            _run_until_crash(start)
        else:
            start().awaitTermination()
    if crash_in is not None:
        start().awaitTermination()


def _run_until_crash(start: Callable[..., StreamingQuery]) -> None:
    def crash(store: Store) -> None:
        raise PlannedCrash(f"recovery drill after commit {store.version}")

    try:
        start(after_commit=crash).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
