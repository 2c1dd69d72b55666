"""Output locations for jobs run by the built-in queries."""

from pyspark.sql import SparkSession

from cardvigil.sources.folders import scratch_folder

NAMESPACE = "adhoc"


def create_scratch_target(spark: SparkSession) -> str:
    """Return the path of an empty directory in shared scratch storage, retained until the application ends."""
    return scratch_folder(spark, "target").path
