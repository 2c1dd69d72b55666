"""Packs document pieces into training sequences using best-fit decreasing (Ding et al., ICML 2024).

Pieces are hash-partitioned into shards of bounded size, and each shard is packed independently. Shards
have the same length distribution as the full dataset, so this wastes only about one sequence per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardvigil.llm.expressions import ROW_COLUMN, wrap_in_struct, unwrap_struct
from cardvigil.llm.tokens import SEQUENCE_TOKENS
from cardvigil.primitives.execution import materialize_and_count


class BestFitBins:
    """Fixed-capacity bins, with a segment tree over free space to find the best fit in logarithmic time.

    Leaf `r` stores `r` if some bin has exactly that much free space. Internal nodes store the max of their children.
    """

    def __init__(self, capacity: int) -> None:
        self.count = 0
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins_by_room = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if self._most_room[1] >= length:
            free_space = self._least_room_for(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self.count
            self.count += 1
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        max_free = free_space if self._bins_by_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def pack_best_fit(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces in a sequence are contiguous from offset 0.

    Each `length` must be between 1 and `capacity`. Ties on length are broken by `doc_id` and `piece`,
    which may be null or duplicated: every row is placed separately. Other columns are passed through,
    unless an output column overwrites them, so drop `token_ids` if only the plan is needed.
    """
    rows, piece_count = materialize_and_count(
        wrap_in_struct(pieces).withColumn("number", monotonically_increasing_id())
    )
    shard_count = max(1, math.ceil(piece_count / shard_pieces))
    row = col(ROW_COLUMN)
    sorted_pieces = (
        rows.select(
            ROW_COLUMN,
            pmod(xxhash64("number"), lit(shard_count)).cast("int").alias("shard"),
        )
        .repartitionById(shard_count, "shard")
        .sortWithinPartitions(
            "shard", row["length"].desc(), row["doc_id"], row["piece"]
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins_by_shard = defaultdict(lambda: BestFitBins(capacity))
        for batch in batches:
            shard_ids, lengths = (
                batch["shard"].to_numpy(),
                batch[ROW_COLUMN].field("length").to_numpy(),
            )
            placements = [
                bins_by_shard[shard].place(length)
                for shard, length in zip(shard_ids.tolist(), lengths.tolist())
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    ROW_COLUMN: batch[ROW_COLUMN],
                    "sequence_id": bin_ids * shard_count + shard_ids,
                    "offset": offsets,
                }
            )

    packed = sorted_pieces.mapInArrow(
        pack_partition,
        rows.selectExpr(ROW_COLUMN, "0L AS sequence_id", "0L AS offset").schema,
    )
    return unwrap_struct(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, and collect the pieces' `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
