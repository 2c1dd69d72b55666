"""Graph analysis of the cards, merchants and locations linked by reported fraud."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    struct,
    substr,
    try_divide,
    when,
)

from cardvigil.functions.instants import window_index
from cardvigil.operators.reports import reported_payments
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.graphs import (
    connected_components,
    degrees,
    personalized_pagerank,
    two_core,
)
from cardvigil.primitives.proximity import cluster_places
from cardvigil.primitives.sessions import bucket_spans, with_session_start
from cardvigil.primitives.skew import HotKeys, salted_join
from cardvigil.schemas import TRANSACTION_KEY

# Card and merchant ids can collide, so graph node ids are prefixed with the node type.
_CARD, _MERCHANT = "c", "m"


def common_purchase_points(
    payments: DataFrame, reports: DataFrame, min_victims: int = 3
) -> DataFrame:
    """Find merchants that many cards visited before their first reported fraud, a sign of skimming.

    `lift` is the merchant's victim rate divided by the victim rate across all merchants.
    """
    reported = reported_payments(payments, reports, "event_ts")
    first_frauds = reported.groupBy("card_id").agg(F.min("event_ts").alias("fraud_ts"))
    first_visits = payments.groupBy("merchant_id", "card_id").agg(
        F.min("event_ts").alias("visit_ts")
    )
    merchant_stats = materialize(
        HotKeys.of(payments, ["card_id"])
        .join(first_visits, first_frauds, "left")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("cards"),
            count_if(col("visit_ts") < col("fraud_ts")).alias("victims"),
        )
    )
    baseline_rate = merchant_stats.select(F.sum("victims") / F.sum("cards")).scalar()
    lift = try_divide("victims", col("cards") * baseline_rate)
    return merchant_stats.filter(col("victims") >= min_victims).withColumn("lift", lift)


def fraud_rings(
    payments: DataFrame, reports: DataFrame, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find rings of cards connected by reported payments at the same merchant at most `gap` apart.

    All cards in a session of a merchant's reported payments belong to the same connected component,
    so each is linked to a single hub card instead of to every card near it in time.
    """
    reported = reported_payments(payments, reports, "merchant_id", "event_ts")
    spans = bucket_spans(
        reported, ["merchant_id"], "event_ts", gap, F.min("card_id").alias("card_id")
    )
    session_window = Window.partitionBy("merchant_id", "session_start")
    hubs = with_session_start(spans, ["merchant_id"], gap).select(
        "merchant_id", "bucket", F.min("card_id").over(session_window).alias("dst")
    )
    bucket = window_index("event_ts", gap).alias("bucket")
    bucketed_cards = reported.select("merchant_id", bucket, col("card_id").alias("src"))
    cards_with_hubs = HotKeys.of(bucketed_cards, ["merchant_id", "bucket"]).join(
        bucketed_cards.distinct(), hubs
    )
    edges = (
        cards_with_hubs.filter(col("src") != col("dst")).select("src", "dst").distinct()
    )

    members = connected_components(edges).withColumnRenamed("node", "card_id")
    transaction_counts = reported.groupBy("card_id").agg(
        count_distinct("tx_id").alias("transactions")
    )
    rings = (
        members.join(transaction_counts, "card_id")
        .groupBy("component")
        .agg(
            F.min("card_id").alias("ring_id"),
            F.count("*").alias("ring_size"),
            F.sum("transactions").alias("ring_transactions"),
        )
    )
    return salted_join(members, rings, ["component"]).drop("component")


def propagate_risk(
    payments: DataFrame, reports: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from reported cards through the card-merchant graph using personalized PageRank."""
    seed_nodes = reports.select(concat(lit(_CARD), "card_id").alias("node"))
    scores = personalized_pagerank(
        _build_card_merchant_edges(payments), seed_nodes, iterations, damping
    )
    return scores.select(*_split_node_id(), "degree", "score")


def collusion_core(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the 2-core of the reported fraud graph: cards and merchants with at least two neighbours in the core."""
    edges = _build_card_merchant_edges(
        reported_payments(payments, reports, "merchant_id")
    )
    core_degrees = degrees(two_core(edges)).withColumnRenamed("degree", "core_degree")
    return (
        degrees(edges)
        .join(core_degrees, "node")
        .select(*_split_node_id(), "degree", "core_degree")
    )


def fraud_hotspots(
    payments: DataFrame, reports: DataFrame, max_distance_km: float = 1.0
) -> DataFrame:
    """Cluster reported fraud locations by single linkage, connecting those at most `max_distance_km` apart.

    Clustering uses coordinates only and ignores the city reported by the terminal. Each cluster is
    identified by its anchor, the location with the smallest latitude and then longitude.
    """
    reported = reported_payments(payments, reports, "merchant_id", "lat", "lon")
    clusters = cluster_places(reported.select("lat", "lon").distinct(), max_distance_km)
    counts = {
        "places": count_distinct("lat", "lon"),
        "transactions": count_distinct(*TRANSACTION_KEY),
        "cards": count_distinct("card_id"),
        "merchants": count_distinct("merchant_id"),
    }
    anchor = F.min(
        struct(col("lat").alias("anchor_lat"), col("lon").alias("anchor_lon"))
    )
    return (
        salted_join(reported, clusters, ["lat", "lon"])
        .groupBy("cluster")
        .agg(
            anchor.alias("anchor"),
            *(count.alias(name) for name, count in counts.items())
        )
        .select("anchor.*", *counts)
    )


def _build_card_merchant_edges(payments: DataFrame) -> DataFrame:
    endpoints = concat(lit(_CARD), "card_id").alias("src"), concat(
        lit(_MERCHANT), "merchant_id"
    ).alias("dst")
    return payments.select(*endpoints).distinct()


def _split_node_id() -> tuple[Column, Column]:
    node_type = when(col("node").startswith(_CARD), "card").otherwise("merchant")
    return node_type.alias("kind"), substr("node", lit(2)).alias("node_id")
