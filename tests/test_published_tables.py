"""What the jobs write: nightly snapshots, report files, stream output over tables of several files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from courierflow.functions.expressions import tod_from_text
from courierflow.operators import ledger
from courierflow.plans import report_jobs
from courierflow.sources.tables import Tables
from tests.conftest import sf_dir


def test_a_payout_leaves_what_was_earned_after_it(spark):
    day = lambda hour: dt.datetime(2025, 3, 28, hour)
    couriers = spark.createDataFrame([(i, False, False, 1000, 500, 50) for i in (1, 2)],
                                     "id bigint, is_deleted boolean, is_in_order boolean, salary bigint, cash bigint, term bigint")
    accepted = spark.createDataFrame([(n, day(h), n, "finalize", None, "Success") for n, h in ((1, 9), (2, 15), (3, 9))],
                                     "seq bigint, ts timestamp_ntz, order_id bigint, kind string, courier_id bigint, new_status string")
    orders = spark.createDataFrame([(1, 11, "Cash", 700, 20000), (2, 11, "Cash", 900, 30000), (3, 12, "Cash", 100, 20000)],
                                   "id bigint, session_id bigint, method string, order_price bigint, courier_share bigint")
    shifts = spark.createDataFrame([(11, 1), (12, 2)], "id bigint, courier_id bigint")
    payouts = spark.createDataFrame([(1, day(12), True, "cash")], "courier_id bigint, ts timestamp_ntz, is_valid boolean, target string")
    got = {r.id: r for r in ledger.courier_effects(couriers, accepted, orders, shifts, payouts=payouts).collect()}
    assert (got[1].cash, got[2].cash, got[1].term) == (900, 600, 50)
    assert got[1].salary > 1000  # only the cash was paid out


def test_report_files_and_their_list(spark, scratch):
    d = sf_dir("sf0.001")
    manifest = report_jobs.export_reports(spark, d, scratch)
    statement = manifest.where("kind = 'statement'").first()
    assert not [c for c in spark.read.option("header", True).csv(statement.filename).columns if c.startswith("_")]
    owner = manifest.where("kind = 'courier'").first().owner_id
    files = report_jobs.report_catalog(spark, d, owner_id=owner, report_dir=scratch).collect()
    assert files and sum(spark.read.option("header", True).csv(f.filename).count() for f in files) == manifest.where(
        (F.col("kind") == "courier") & (F.col("owner_id") == owner)).agg(F.sum("row_count")).first()[0]
    assert report_jobs.report_outbox(spark, d, report_dir=scratch).count() > 0


def test_a_further_export_writes_only_changed_pages(spark, scratch):
    d, data = sf_dir("sf0.001"), os.path.join(scratch, "data")
    for name in ("delivery_orders", "shifts", "couriers", "restaurants"):
        Tables(spark, d)[name].write.parquet(os.path.join(data, f"{name}.parquet"))
    out = os.path.join(scratch, "out")
    first = {r[:3]: r for r in report_jobs.export_reports(spark, data, out).collect()}
    later = dt.date(2025, 3, 24)
    assert {r[:3]: r for r in report_jobs.export_reports(spark, data, out, later).collect()} == first
    page = next(r for r in first.values() if r.kind == "courier")
    changed = spark.read.option("header", True).csv(page.filename).first().order_id
    orders = Tables(spark, d).delivery_orders
    orders.withColumn("delivery_address", F.when(F.col("id") == int(changed), "moved").otherwise(F.col("delivery_address"))).write.mode(
        "overwrite").parquet(os.path.join(data, "delivery_orders.parquet"))
    third = {r[:3]: r for r in report_jobs.export_reports(spark, data, out, later).collect()}
    assert third.keys() == first.keys() and [k for k in first if third[k] != first[k]] == [page[:3]]
    assert "moved" in {r.delivery_address for r in spark.read.option("header", True).csv(third[page[:3]].filename).collect()}


def test_times_of_day_end_with_their_seconds(spark):
    rows = spark.createDataFrame([("12:00:00",), ("12:00:00\n",), ("24:00:00",)], "t string")
    assert [r.s for r in rows.select(tod_from_text(F.col("t")).alias("s")).collect()] == [43200, None, None]
