"""Card home locations and travel patterns, used as context for travel alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardvigil.functions.geo import haversine_km
from cardvigil.operators.cards import with_card_history
from cardvigil.operators.deduplication import first_deliveries
from cardvigil.operators.travel import is_impossible_travel, travel_legs
from cardvigil.primitives.execution import materialize
from cardvigil.primitives.ordered import OrderedGroups, Sum
from cardvigil.primitives.skew import HotKeys
from cardvigil.rules import DEFAULT_RULES, Rules
from cardvigil.schemas import ARRIVAL_ORDER, LOG_POSITION_COLUMNS

MIN_TRANSACTIONS_FOR_HOME = 5


def usual_locations(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each card's home location and the share of its transactions within `rules.travel_km` of it.

    The home location is the card's most frequent coordinates in its most frequent city; ties go to
    the smallest value. Cards with too few transactions have no home location.
    """
    location_counts = _count_visits_by_location(payments)
    home_locations = _get_home_locations(location_counts)
    visits_near_home = when(
        haversine_km("home_lat", "home_lon", "lat", "lon") <= rules.travel_km,
        col("visits"),
    ).otherwise(0)
    return (
        HotKeys.of(payments, ["card_id"])
        .join(location_counts, home_locations)
        .groupBy(home_locations.columns)
        .agg((F.sum(visits_near_home) / F.sum("visits")).alias("near_share"))
    )


def unusual_travel_alerts(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return travel alerts that end far from the card's home location. Cards without one keep all their alerts."""
    legs = travel_legs(
        with_card_history(payments).filter(is_impossible_travel(rules)),
        col("lat"),
        col("lon"),
    )
    alert_columns = (*LOG_POSITION_COLUMNS, "card_id", "to_city", "distance_km")
    alerts = materialize(legs.select(*alert_columns, "lat", "lon"))
    hot_keys = HotKeys.of(payments, ["card_id"])
    home_locations = _get_home_locations(
        _count_visits_by_location(
            hot_keys.join(payments, alerts.select("card_id").distinct(), "semi")
        )
    )
    return (
        hot_keys.join(alerts, home_locations, "left")
        .select(
            *alert_columns,
            "home_city",
            haversine_km("home_lat", "home_lon", "lat", "lon").alias("km_from_home")
        )
        .filter(isnull("home_city") | (col("km_from_home") > rules.travel_km))
    )


def travel_corridors(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute leg, card and alert counts and the exact median duration for each ordered pair of different cities.

    The median is computed by rank because Spark's built-in median holds all of a group's values in one task.
    """
    corridor_columns = ["from_city", "to_city"]
    legs = materialize(
        travel_legs(history, is_impossible_travel(rules).alias("alert"))
        .filter(col("from_city") != col("to_city"))
        .select(*corridor_columns, "minutes", *ARRIVAL_ORDER, "card_id", "alert")
    )
    corridor_groups = OrderedGroups.of(
        legs, corridor_columns, ["minutes", *ARRIVAL_ORDER]
    )
    ranked = corridor_groups.accumulate(
        legs, before={"quicker": Sum(lit(1))}, after={"slower": Sum(lit(1))}
    )
    is_median_row = F.abs(zeroifnull("quicker") - zeroifnull("slower")) <= 1
    return ranked.groupBy(corridor_columns).agg(
        count("*").alias("legs"),
        count_distinct("card_id").alias("cards"),
        count_if("alert").alias("alerts"),
        (count_if("alert") / count("*")).alias("alert_share"),
        avg(when(is_median_row, col("minutes"))).alias("median_minutes"),
    )


def _count_visits_by_location(payments: DataFrame) -> DataFrame:
    deduplicated = first_deliveries(payments, "city", "lat", "lon")
    return deduplicated.groupBy("card_id", "city", "lat", "lon").agg(
        count("*").alias("visits")
    )


def _get_home_locations(location_counts: DataFrame) -> DataFrame:
    return (
        location_counts.groupBy("card_id", "city")
        .agg(
            F.sum("visits").alias("in_city"),
            F.min(struct(-col("visits"), "lat", "lon")).alias("spot"),
        )
        .groupBy("card_id")
        .agg(
            F.sum("in_city").alias("transactions"),
            F.min(struct(-col("in_city"), "city", "spot")).alias("home"),
        )
        .filter(col("transactions") >= MIN_TRANSACTIONS_FOR_HOME)
        .select(
            "card_id",
            "transactions",
            col("home.city").alias("home_city"),
            col("home.spot.lat").alias("home_lat"),
            col("home.spot.lon").alias("home_lon"),
        )
    )
