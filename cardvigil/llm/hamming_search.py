"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into `m` 16-bit segments, each with its own hash table. Two codes that differ in
`d` bits differ in at most `d // m` bits in some segment. A search therefore increases its radius one
table at a time, verifies the candidates, and stops once all unseen codes must be farther than the kth nearest.

The corpus is hash-partitioned into shards by id, regardless of code value, and the queries into blocks.
Each task searches one shard for one query block, and the per-shard top-k results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    isnotnull,
    length,
    lit,
    lpad,
    nanvl,
    pmod,
    row_number,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from cardvigil.functions.columns import ColumnOrName, as_column
from cardvigil.llm.batches import indices_within_runs, get_bytes_and_offsets
from cardvigil.primitives.execution import materialize_and_count, get_shuffle_task_count

_SEGMENT_BITS = 16
_SEGMENT_VALUES = 2**_SEGMENT_BITS


def binary_quantize(vector: ColumnOrName) -> Column:
    """Encode each component as a bit: 1 if positive, else 0 (including null and NaN). Null or empty input gives null."""
    vector = as_column(vector)

    def encode_hex_byte(offset: Column) -> Column:
        bits = (
            when(nanvl(get(vector, offset + i), lit(0.0)) > 0, 128 >> i).otherwise(0)
            for i in range(8)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = sequence(lit(0), F.size(vector) - 1, lit(8))
    return when(
        F.size(vector) > 0, unhex(array_join(transform(offsets, encode_hex_byte), ""))
    )


class MultiIndex:
    """A `k`-nearest-neighbour index over rows of 16-bit segments. Ties go to the lower row index."""

    def __init__(self, codes: np.ndarray, k: int) -> None:
        # Only the first k rows with a given code can be among the k nearest, so drop any further duplicates.
        _, inverse, counts = np.unique(
            codes, axis=0, return_inverse=True, return_counts=True
        )
        self._rows = np.sort(
            np.argsort(inverse.ravel(), kind="stable")[indices_within_runs(counts) < k]
        )
        self._codes, self._k = codes[self._rows], k
        self._tables = [self._table(segment) for segment in self._codes.T]
        popcounts = np.bitwise_count(np.arange(_SEGMENT_VALUES))
        self._flips = [
            np.flatnonzero(popcounts == radius) for radius in range(_SEGMENT_BITS + 1)
        ]
        self._last_search = np.zeros(len(self._rows), np.int64)
        self._searches = 0

    def nearest(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and Hamming distances of the nearest neighbours, nearest first."""
        self._searches += 1
        size = len(self._rows)
        top_k = np.empty(0, np.int64)
        for search_radius in range(len(self._tables) * _SEGMENT_BITS + 1):
            segment_radius, segment = divmod(search_radius, len(self._tables))
            order, starts, lengths = self._tables[segment]
            probes = self._flips[segment_radius] ^ int(query[segment])
            candidates = order[
                np.repeat(starts[probes], lengths[probes])
                + indices_within_runs(lengths[probes])
            ]
            candidates = candidates[self._last_search[candidates] != self._searches]
            self._last_search[candidates] = self._searches
            distances = np.bitwise_count(self._codes[candidates] ^ query).sum(
                axis=1, dtype=np.int64
            )
            top_k = np.sort(np.concatenate([top_k, distances * size + candidates]))[
                : self._k
            ]
            if len(top_k) == min(self._k, size) and top_k[-1] // size <= search_radius:
                break
        return self._rows[top_k % size], top_k // size

    @staticmethod
    def _table(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.bincount(segment, minlength=_SEGMENT_VALUES)
        return np.argsort(segment, kind="stable"), np.cumsum(lengths) - lengths, lengths


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_rows: int = 500_000,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the `k` nearest `neighbour_id`s for each `query_id`, with Hamming `distance` and 1-based `rank`.

    Both inputs need an `id` and a binary `code`; other columns are ignored. Ties go to the smaller id,
    and a query that is in the corpus matches itself. Rows with a null id or a null or empty code are
    dropped, and only codes of the same length are compared. Rows are deduplicated by id, keeping the
    smallest code. `shard_rows` and `block_rows` limit the data per task and do not affect the result.
    """
    (queries, query_count), (corpus, corpus_count) = (
        materialize_and_count(_deduplicate_valid_codes(df)) for df in (queries, corpus)
    )
    num_shards = max(1, math.ceil(corpus_count / shard_rows))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(query_count / block_rows), math.ceil(parallelism / num_shards)
    )

    def search_shard(query_block: pa.Table, corpus_shard: pa.Table) -> pa.Table:
        corpus_shard = corpus_shard.sort_by("id")
        matches = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(corpus_shard):
            index = MultiIndex(_split_into_segments(corpus_shard["code"]), k)
            for query_idx, query in enumerate(
                _split_into_segments(query_block["code"])
            ):
                row_indices, distances = index.nearest(query)
                matches.append(
                    [np.full(len(row_indices), query_idx), row_indices, distances]
                )
        query_indices, row_indices, distances = np.concatenate(matches, axis=1)
        ids = {
            "query_id": query_block["id"].take(query_indices),
            "neighbour_id": corpus_shard["id"].take(row_indices),
        }
        return pa.table(ids | {"distance": distances.astype(np.int32)})

    group_keys = ["shard", "block", "width"]
    num_partitions = 4 * min(
        num_shards * num_blocks, get_shuffle_task_count(corpus.sparkSession)
    )
    query_blocks = _shard_and_replicate(
        queries, ("block", num_blocks), ("shard", num_shards)
    ).repartition(num_partitions, *group_keys)
    corpus_shards = _shard_and_replicate(
        corpus, ("shard", num_shards), ("block", num_blocks)
    ).repartition(num_partitions, *group_keys)
    query_id_type, corpus_id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, corpus)
    )
    schema = f"query_id {query_id_type}, neighbour_id {corpus_id_type}, distance int"
    shard_matches = (
        query_blocks.groupBy(group_keys)
        .cogroup(corpus_shards.groupBy(group_keys))
        .applyInArrow(search_shard, schema)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return shard_matches.withColumn("rank", rank).filter(col("rank") <= k)


def _deduplicate_valid_codes(df: DataFrame) -> DataFrame:
    return (
        df.filter(isnotnull("id") & (length("code") > 0))
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _shard_and_replicate(
    df: DataFrame, partition_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Bucket rows by id along `partition_axis` and replicate them along `replica_axis`, each a (name, count) pair."""
    partition_id = (
        pmod(xxhash64("id"), lit(partition_axis[1]))
        .cast("int")
        .alias(partition_axis[0])
    )
    replica_id = explode(sequence(lit(0), lit(replica_axis[1] - 1))).alias(
        replica_axis[0]
    )
    return df.select(
        "id", "code", length("code").alias("width"), partition_id, replica_id
    )


def _split_into_segments(codes: pa.ChunkedArray) -> np.ndarray:
    data = get_bytes_and_offsets(codes.combine_chunks())[0].reshape(len(codes), -1)
    return np.pad(data, ((0, 0), (0, data.shape[1] % 2))).view(np.uint16)
