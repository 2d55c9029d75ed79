"""Coordinates for addresses and trip lengths, from tables the user supplies in
place of online geocoding and routing services.

Both are equi-joins on a derived key (a normalised address; end points rounded
to 5 decimals), with the best candidate per key chosen by a partial aggregate
before the join, so each row meets at most one candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions.expressions import haversine_metres
from courierflow.rules import DEFAULT_RULES, Rules


def normalise_address(text: Column) -> Column:
    """Lower case, runs of white space to one space, trimmed. Nothing else changes."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def geocode_addresses(rows: DataFrame, gazetteer: DataFrame, address_col: str = "delivery_address") -> DataFrame:
    """Add ``lat`` and ``lng`` from the best gazetteer hit for each row's normalised
    address: lowest rank, then lowest lat, then lowest lng. A miss gives nulls."""
    best = gazetteer.groupBy(normalise_address(F.col("address")).alias("_key")).agg(
        F.min_by(F.struct("lat", "lng"), F.struct("rank", "lat", "lng")).alias("_hit"))
    keyed = rows.withColumn("_key", normalise_address(F.col(address_col)))
    return keyed.join(best, "_key", "left").withColumns(
        {"lat": F.col("_hit.lat"), "lng": F.col("_hit.lng")}).drop("_key", "_hit")


def _rounded_key(*cols: str) -> Column:
    return F.struct(*[F.round(F.col(c), 5).alias(c) for c in cols])


def route_costs(trips: DataFrame, routes: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trip cost in metres. ``trips`` has ``from_lat, from_lng, to_lat, to_lng``; a trip
    whose end points (rounded to 5 decimals) match a route of rank 1 takes the metres of the first
    such route, truncated (``is_estimate`` false); any other trip is estimated as the floor
    of the great-circle distance (``is_estimate`` true)."""
    ends = ("from_lat", "from_lng", "to_lat", "to_lng")
    estimate = F.floor(
        haversine_metres(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"), rules)).cast("bigint")
    if routes is None:
        return trips.withColumns({"cost": estimate, "is_estimate": F.lit(True)})
    best = routes.filter("rank = 1").groupBy(_rounded_key(*ends).alias("_key")).agg(F.min_by("metres", "id").alias("_metres"))
    joined = trips.withColumn("_key", _rounded_key(*ends)).join(best, "_key", "left")
    return joined.withColumns({
        "cost": F.coalesce(F.col("_metres").cast("bigint"), estimate),
        "is_estimate": F.col("_metres").isNull(),
    }).drop("_key", "_metres")
