"""Landing folders: streaming sources that producers write Parquet files into."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.types import StructType

from cardvigil import schemas
from cardvigil.sources.folders import Location, write_parquet
from cardvigil.sources.tables import read_table

_DELIVERY_MARKERS_DIR = "_announcements"


class LandingFolder:
    """A folder that receives a log in consecutive chunks.

    A micro-batch reads all new files together, so rows within a delivery do not need to be sorted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType = schemas.MESSAGE_SCHEMA,
    ):
        self.path = str(path)
        self._spark, self._schema = spark, schema
        self._folder = Location(spark.sparkContext, path)
        self._folder.make_folder()

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future deliveries."""
        return read_table(self._spark, self.path, self._schema, streaming=True)

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Add rows atomically by writing them to a folder that readers ignore, then renaming it."""
        staging_dir = self._folder.unique_child("_incoming")
        write_parquet(df, staging_dir)
        staging_dir.rename_to(
            self._folder / name if name else self._folder.unique_child("delivery")
        )

    def announce(self, offsets: Mapping[int, int]) -> None:
        """Publish each partition's end offset before its data is delivered, as a broker does."""
        markers_dir = self._folder / _DELIVERY_MARKERS_DIR
        staging_dir = self._folder.unique_child("_incoming")
        markers_dir.make_folder()
        (staging_dir / "offsets.json").write_text(json.dumps(sorted(offsets.items())))
        staging_dir.rename_to(markers_dir / f"{len(markers_dir.children()):010d}")


def announced_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    """Return the latest end offsets announced in a landing folder, or an empty dict if there are none."""
    source = Location(spark.sparkContext, path)
    markers_dir = source / _DELIVERY_MARKERS_DIR
    markers = (
        markers_dir.children() if source.is_folder() and markers_dir.exists() else []
    )
    return (
        dict(json.loads((markers[-1] / "offsets.json").read_text())) if markers else {}
    )


def compute_split_offsets(log_df: DataFrame, num_chunks: int) -> list[int]:
    """Return the offsets that split a stored log into `num_chunks` chunks of roughly equal size."""
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = log_df.agg(percentile_approx("log_offset", quantiles, 100)).first()[
        0
    ]
    return (upper_bounds or [0] * num_chunks)[:-1]


def split_log(log_df: DataFrame, split_offsets: Sequence[int]) -> list[DataFrame]:
    """Split a log into chunks ending at each of the ascending `split_offsets` (inclusive), plus the remainder."""
    chunks = []
    for offset in split_offsets:
        chunks.append(log_df.filter(col("log_offset") <= offset))
        log_df = log_df.filter(col("log_offset") > offset)
    return [*chunks, log_df]


def end_offsets(log_df: DataFrame) -> dict[int, int]:
    """Return the last offset of each partition of a stored log."""
    return dict(log_df.groupBy("log_partition").agg(F.max("log_offset")).collect())
