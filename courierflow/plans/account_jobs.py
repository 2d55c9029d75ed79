"""Account and data-quality jobs, and trip costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import accounts, geo, quality
from courierflow.sources.tables import Tables

SNAPSHOT_TABLES = (
    "restaurants", "couriers", "curators", "shifts", "delivery_orders", "couriers_approvals",
    "courier_rating", "notifications", "notifications_to_couriers",
)


def soft_delete_accounts(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Soft-delete every blocked courier that is not deleted yet."""
    t = Tables(spark, data_dir)
    ids = t.couriers.filter(F.col("is_blocked") & ~F.col("is_deleted")).select("id")
    return accounts.soft_delete_accounts(t.couriers, ids, seed).select("id", "is_deleted", "phone")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.constraint_violations({name: t[name] for name in SNAPSHOT_TABLES})


def route_costs(spark: SparkSession, data_dir: str, routes: DataFrame | None = None) -> DataFrame:
    """Trip length from the restaurant to the delivery address of every order with a known restaurant."""
    t = Tables(spark, data_dir)
    r = t.restaurants.select(F.col("id").alias("restaurant_id"), F.col("location_lat").alias("from_lat"),
                             F.col("location_lng").alias("from_lng"))
    trips = t.delivery_orders.join(r, "restaurant_id").select(
        F.col("id").alias("order_id"), "restaurant_id", "from_lat", "from_lng",
        F.col("address_lat").alias("to_lat"), F.col("address_lng").alias("to_lng"))
    return geo.route_costs(trips, routes).select("order_id", "restaurant_id", "cost", "is_estimate")


def road_trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road length of every order's trip by the routes found so far, and an estimate where there is none."""
    return route_costs(spark, data_dir, Tables(spark, data_dir).routes)


def geocode_orders(spark: SparkSession, data_dir: str, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of every order's delivery address from a supplied gazetteer."""
    orders = Tables(spark, data_dir).delivery_orders.select("id", "delivery_address")
    return geo.geocode_addresses(orders, gazetteer).select("id", "lat", "lng")


def resolve_identities(spark: SparkSession, data_dir: str, attempts: DataFrame) -> DataFrame:
    """Audit login attempts ``(attempt_id, phone, pass_hash)`` against the accounts."""
    t = Tables(spark, data_dir)
    return accounts.resolve_identities(attempts, t.restaurants, t.curators, t.couriers, t.shifts).drop("matches")


def login_audit(spark: SparkSession, data_dir: str, attempts: DataFrame) -> DataFrame:
    """Audit login attempts against all accounts, administrators first, with the number of accounts each one opens."""
    t = Tables(spark, data_dir)
    return accounts.resolve_identities(attempts, t.restaurants, t.curators, t.couriers, t.shifts, t.admins)
