"""Recommended Spark settings for this library. They only affect performance, not results."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps have statistics that let a scan skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets AQE avoid a sort by using a shuffled hash join when every partition of one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One micro-batch of the monitor generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each start of a streaming query gets a new class loader and recompiles everything.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording Python call sites triples the JVM round trips needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `SETTINGS` and `overrides`. An existing session only picks up runtime configs."""
    return (
        SparkSession.builder.appName("cardvigil")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
