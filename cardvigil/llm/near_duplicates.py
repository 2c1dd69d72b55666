"""Clusters near-duplicate documents by their bags of word shingles.

Two texts share an edge if their weighted Jaccard similarity (the sum of per-shingle minimum counts
over the sum of the maximums) reaches a threshold. A cluster (`class_id`) is a connected component.

1. Identical bags are deduplicated to their smallest id, so exact duplicates add no further cost.
2. BagMinHash signatures are split into LSH bands. Documents that share a band form a bucket, and
   buckets with the same smallest document id, their leader, form a candidate group.
3. Groups are split into blocks of bounded weight. Each task computes exact similarities within one
   block plus its leader, and returns only the edges of a spanning forest.
4. In a multi-block group, documents outside the largest cluster are then compared with all the
   others, two blocks per task, unless their shingle overlap with other clusters rules out a match.

Buckets are never capped or sampled, and no table of candidate pairs is ever built.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from cardvigil.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
)
from cardvigil.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    configure_arrow_batch_size,
    release_memory,
    splitmix64,
)
from cardvigil.llm.expressions import (
    ROW_COLUMN,
    wrap_in_struct,
    text_or_empty,
    unwrap_struct,
)
from cardvigil.primitives.execution import (
    materialize,
    materialize_and_count,
    get_shuffle_task_count,
)
from cardvigil.primitives.graphs import connected_components
from cardvigil.primitives.skew import HotKeys, salted_join

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity, LSH and blocking settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for an edge, inclusive.
        shingle_words: Words per shingle. A shorter text is a single shingle.
        bands, band_slots: A pair with similarity `s` shares no band with probability
            `(1 - s ** band_slots) ** bands`, which is 5e-8 at the default threshold.
        block_shingles, block_documents: Approximate maximum shingles and documents per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    block_shingles: int = 500_000
    block_documents: int = 400


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map each `doc_id` to its `class_id`, the smallest id in its near-duplicate cluster.

    Case and whitespace are ignored. Null texts and texts with no words are duplicates of each other.
    Rows with a null id are dropped, and other columns are ignored. A duplicate id is returned once,
    with the smallest `class_id` among its texts.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", text_or_empty("text").alias("text")
    )
    sketches, doc_count = materialize_and_count(
        texts.select("doc_id", _minhash_sketch(config)).select("doc_id", "sketch.*")
    )
    representatives = materialize(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )

    hot_buckets = HotKeys.of(
        sketches.select(explode("buckets").alias("bucket")),
        ["bucket"],
        doc_count * config.bands,
    )
    members = _build_candidate_groups(
        sketches.join(representatives, ["digest", "doc_id"], "semi"), hot_buckets
    )
    # Use a shuffle hash join: `members` grows with the corpus, so never broadcast it, and avoid sorting the texts.
    candidates = materialize(
        texts.join(members.hint("shuffle_hash"), "doc_id", "semi").distinct()
    )
    clusters = _find_connected_components(members, candidates, config).toDF(
        "doc_id", "class_id"
    )

    clusters_by_digest = representatives.join(clusters, "doc_id", "left").select(
        "digest", _class_id_or_doc_id()
    )
    labelled = salted_join(
        sketches.select("digest", "doc_id"),
        clusters_by_digest,
        ["digest"],
        row_count=doc_count,
    )
    return labelled.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster, the one with the smallest id. Rows with a null id are all kept."""
    representatives = cluster_near_duplicates(docs, config).filter(
        col("doc_id") == col("class_id")
    )
    rows = (
        wrap_in_struct(docs)
        .withColumn("doc_id", col(ROW_COLUMN)["doc_id"])
        .join(representatives, "doc_id", "semi")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by(ROW_COLUMN, xxhash64(col(ROW_COLUMN)["text"])).alias(ROW_COLUMN)
    )
    return unwrap_struct(deduplicated).union(docs.filter(isnull("doc_id")))


def _class_id_or_doc_id() -> Column:
    return coalesce("class_id", "doc_id").alias("class_id")


def _minhash_sketch(config: SimilarityConfig) -> Column:
    """Return a struct with the `digest`, total `weight` and LSH `buckets` of the shingle bag of `text`."""

    @arrow_udf("digest binary, weight bigint, buckets array<bigint>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketch_chunks = []
        for chunk in iter_chunks(texts):
            bags = build_shingle_bags(chunk, config.shingle_words)
            signatures = compute_signatures(bags, config.bands * config.band_slots)
            buckets = splitmix64(np.arange(config.bands, dtype=np.uint64))
            for slot in np.split(signatures, config.band_slots, axis=1):
                buckets = splitmix64(buckets ^ slot)
            fields = (
                pa.array([digest.tobytes() for digest in bags.digests()]),
                bags.total_weights(),
                pa.ListArray.from_arrays(
                    np.arange(bags.count + 1) * config.bands,
                    buckets.view(np.int64).ravel(),
                ),
            )
            sketch_chunks.append(
                pa.StructArray.from_arrays(fields, ["digest", "weight", "buckets"])
            )
        return pa.concat_arrays(sketch_chunks)

    return compute_sketches("text").alias("sketch")


def _build_candidate_groups(
    unique_sketches: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    """Return `leader`, `doc_id` and `weight` for every document that shares a bucket, including the leaders."""
    doc_buckets = unique_sketches.select(
        explode("buckets").alias("bucket"), "doc_id", "weight"
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter(col("leader") != col("last"))
    )
    return materialize(
        hot_buckets.join(doc_buckets, shared_buckets)
        .select("leader", "doc_id", "weight")
        .distinct()
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the similarity edges within each candidate group."""
    hot_groups = HotKeys.of(members, ["leader"])
    block_counts = members.groupBy("leader").agg(
        _required_block_count(lit(True), config).alias("blocks")
    )
    members = materialize(hot_groups.join(members, block_counts))

    assigned_block = pmod(xxhash64("doc_id"), "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tiles = when(col("doc_id") == col("leader"), all_blocks).otherwise(
        array(assigned_block)
    )
    singletons = members.withColumn("class_id", col("doc_id"))
    clusters = connected_components(
        _find_edges_in_tiles(singletons, tiles, texts, config)
    )

    multi_block_members = members.filter(col("blocks") > 1).join(
        clusters.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    multi_block_members, member_count = materialize_and_count(
        multi_block_members.select("leader", "doc_id", "weight", _class_id_or_doc_id())
    )
    if not member_count:
        return clusters
    candidates = materialize(
        _filter_by_shingle_overlap(multi_block_members, texts, config)
    )
    merged = connected_components(
        _find_cross_block_edges(candidates, texts, config)
    ).toDF("component", "merged")
    relabelled = salted_join(clusters, merged, ["component"], "left")
    return (
        relabelled.select("node", coalesce("merged", "component"))
        .union(merged)
        .distinct()
    )


def _required_block_count(condition: Column, config: SimilarityConfig) -> Column:
    effective_weight = greatest(
        "weight", lit(max(1, config.block_shingles // config.block_documents))
    )
    return ceil(
        F.sum(when(condition, effective_weight).otherwise(0)) / config.block_shingles
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members whose cluster shares enough shingles with other clusters for a match to be possible.

    This runs in linear time with no false negatives. It prunes large groups that only share a common passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_chunks(batch["text"]):
                occurrence_hashes, bag_indices = build_shingle_bags(
                    chunk, config.shingle_words
                ).occurrences()
                yield pa.record_batch(
                    {
                        "class_id": batch["class_id"].take(offset + bag_indices),
                        "use": occurrence_hashes.view(np.int64),
                    }
                )
                offset += len(chunk)

    clustered_texts = texts.join(
        members.select("doc_id", "class_id").distinct(), "doc_id"
    )
    occurrences = clustered_texts.mapInArrow(
        explode_shingles,
        clustered_texts.select("class_id", lit(0).cast("bigint").alias("use")).schema,
    )
    cluster_shingles = materialize(occurrences.distinct())
    cluster_counts = cluster_shingles.groupBy("use").agg(
        F.min("class_id").alias("class_id"), count("*").alias("classes")
    )
    exclusive_shingles = cluster_counts.filter(col("classes") == 1).select(
        "class_id", lit(-1).alias("shared")
    )
    shared_counts = (
        exclusive_shingles.union(cluster_shingles.select("class_id", lit(1)))
        .groupBy("class_id")
        .agg(F.sum("shared").alias("shared"))
    )
    upper_bound = col("shared") / col("weight")
    return (
        salted_join(members, shared_counts, ["class_id"])
        .filter(upper_bound >= config.threshold)
        .drop("shared")
    )


def _find_cross_block_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each block outside a group's largest cluster with all its other blocks. That cluster's blocks come last."""
    hot_groups = HotKeys.of(members, ["leader"])
    cluster_sizes = members.groupBy("leader", "class_id").count()
    largest_clusters = cluster_sizes.groupBy("leader").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("core")
    )
    outside_core = col("class_id") != col("core")
    block_counts = (
        hot_groups.join(members, largest_clusters)
        .groupBy("leader", "core")
        .agg(
            _required_block_count(outside_core, config).alias("outer"),
            _required_block_count(~outside_core, config).alias("inner"),
        )
        .filter(col("outer") > 0)
    )
    doc_hash = xxhash64("doc_id")
    outer_count = col("outer")
    block = when(outside_core, pmod(doc_hash, outer_count)).otherwise(
        outer_count + pmod(doc_hash, "inner")
    )
    paired_blocks = sequence(
        lit(0),
        when(outside_core, outer_count + col("inner")).otherwise(outer_count) - 1,
    )
    tiles = transform(
        array_remove(paired_blocks, block),
        lambda other: array_sort(array(block, other)),
    )
    return _find_edges_in_tiles(
        hot_groups.join(members, block_counts), tiles, texts, config
    )


def _find_edges_in_tiles(
    members: DataFrame, tiles: Column, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Replicate each member's text to its `tiles` and return edges between clusters connected within a tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("class_id")
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        roots = _label_components(_compute_jaccard_matrix(bags) >= config.threshold)
        if tile.nbytes > CHUNK_BYTES:
            release_memory()
        edges = pa.table({"src": tile["class_id"], "dst": tile["class_id"].take(roots)})
        return edges.filter(roots != np.arange(len(roots)))

    tiled_texts = members.select(
        "doc_id", "leader", explode(tiles).alias("tile"), "class_id"
    ).join(texts, "doc_id")
    edges = (
        tiled_texts.repartition(
            get_shuffle_task_count(tiled_texts.sparkSession), "leader", "tile"
        )
        .groupBy("leader", "tile")
        .applyInArrow(
            find_spanning_edges,
            tiled_texts.select("class_id", "class_id").toDF("src", "dst").schema,
        )
    )
    return edges.filter(col("src") != col("dst")).distinct()


def _compute_jaccard_matrix(bags: ShingleBags) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarities using incidence matrix products."""
    occurrence_hashes, bag_indices = bags.occurrences()
    order = np.argsort(occurrence_hashes)
    doc_freqs = np.unique(occurrence_hashes[order], return_counts=True)[1]
    rows = bag_indices[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersections = np.zeros((bags.count, bags.count))
    for start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros(
            (bags.count, min(_SHINGLES_PER_PRODUCT, len(doc_freqs) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    totals = np.maximum(bags.total_weights(), 1.0)
    unions = totals[:, None] + totals
    unions -= intersections
    return np.divide(intersections, unions, out=intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
