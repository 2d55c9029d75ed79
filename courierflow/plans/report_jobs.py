"""Report jobs: the daily courier and office reports, the weekly statements, their
export as files and the routing of those files to recipients."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import reports, settlement, views
from courierflow.rules import DEFAULT_RULES, Rules
from courierflow.session import ensure_checkpoint_dir
from courierflow.sources.tables import Tables

RUN_DATE = _dt.date(2025, 3, 24)
OFFICE = "office@example.org"

COURIER_REPORT_COLUMNS = (
    "courier_id", "page", "line", "order_id", "session_day", "start_time", "end_time", "end_real_time",
    "status", "method", "order_price", "courier_share", "courier_salary", "delivery_address",
    "creation_datetime", "finalize_datetime",
)
SUPERVISOR_REPORT_COLUMNS = (
    "page", "line", "order_id", "courier_id", "name", "surname", "phone", "session_day", "start_time",
    "end_time", "end_real_time", "client_phone", "status", "method", "order_price", "delivery_cost",
    "courier_salary", "creation_datetime", "finalize_datetime",
)

FILE_COLUMNS = ("kind", "owner_id", "page", "row_count", "filename", "creation_date")


def paginate_report(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Restaurant report rows split into pages of ``size`` per restaurant."""
    rows = views.restaurant_report_rows(Tables(spark, data_dir).delivery_orders).select("order_id", "restaurant_id")
    return reports.paginate_report(rows, "restaurant_id", "order_id", size).select(
        "order_id", "restaurant_id", "page", "line")


def courier_daily_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each courier's finished orders with shift times and salary, in pages of 100."""
    t = Tables(spark, data_dir)
    rows = views.courier_report_rows(t.delivery_orders, t.shifts, None, rules.courier_flat_fee)
    return reports.paginate_report(rows, "courier_id", "order_id", rules.page_size).select(*COURIER_REPORT_COLUMNS)


def supervisor_daily_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All couriers' finished orders for the office, numbered over the whole report."""
    t = Tables(spark, data_dir)
    rows = views.supervisor_courier_rows(t.delivery_orders, t.shifts, t.couriers, None, rules.courier_flat_fee)
    return reports.paginate_report(rows, None, "order_id", rules.page_size).select(*SUPERVISOR_REPORT_COLUMNS)


def format_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The office report rendered for people."""
    rows = reports.with_order_notes(
        supervisor_daily_report(spark, data_dir, rules), Tables(spark, data_dir).delivery_orders)
    return reports.format_report(rows, "supervisor", rules)


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: _dt.date = RUN_DATE,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Write every report page as a CSV file and return the list of files.

    Courier pages (one per courier and page), office pages (one per page) and one
    statement per restaurant for the week before ``run_date``. A further export to the same folder writes only the
    pages that changed; the others keep their files and dates. ``out_dir`` defaults to a
    new folder under the shared checkpoint folder.
    """
    t = Tables(spark, data_dir)
    root = out_dir or reports.scratch_root(spark, "reports")
    written = reports.report_files(spark, root)
    run = (written.agg(F.max("run")).first()[0] or 0) + 1
    folder = lambda kind: os.path.join(root, kind, f"run-{run}")
    courier = reports.write_pages(
        courier_daily_report(spark, data_dir, rules), folder("courier"), "courier_id", "courier", run_date, written)
    office = reports.write_pages(
        supervisor_daily_report(spark, data_dir, rules), folder("supervisor"), None, "supervisor", run_date, written)
    settled = settlement.weekly_settlement(t.delivery_orders, t.restaurants, run_date, rules)
    statements = reports.write_statements(
        settlement.settlement_statement(settled, run_date), folder("statement"), run_date, written)
    courier.unionByName(office).unionByName(statements).write.mode("overwrite").partitionBy("kind").parquet(
        os.path.join(root, "manifest", f"run={run}"))
    return reports.report_files(spark, root).select(*FILE_COLUMNS)


def report_outbox(spark: SparkSession, data_dir: str, run_date: _dt.date = RUN_DATE, office: str = OFFICE,
                  rules: Rules = DEFAULT_RULES, report_dir: str | None = None) -> DataFrame:
    """Who gets which file of an export. ``report_dir`` names the folder of exports; see :func:`_files`."""
    t = Tables(spark, data_dir)
    return reports.report_outbox(_files(spark, data_dir, report_dir, run_date, rules), t.couriers, t.restaurants, run_date, office)


def report_catalog(spark: SparkSession, data_dir: str, kind: str = "courier", owner_id: int | None = 1,
                   run_date: _dt.date = RUN_DATE, report_dir: str | None = None) -> DataFrame:
    """Files of one kind and owner. ``report_dir`` names the folder of exports; see :func:`_files`."""
    return reports.report_catalog(_files(spark, data_dir, report_dir, run_date), kind, owner_id)


def _files(spark: SparkSession, data_dir: str, report_dir: str | None, run_date: _dt.date,
           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The files of the last export to ``report_dir``. If there is none, the reports are written there first. Without a
    folder, the jobs of one application share one for each data folder and date."""
    if report_dir is None:
        name = hashlib.sha256(f"{data_dir}\n{run_date}\n{rules}".encode()).hexdigest()[:16]
        report_dir = os.path.join(ensure_checkpoint_dir(spark), "courierflow", f"reports-{name}")
    files = reports.report_files(spark, report_dir)
    return export_reports(spark, data_dir, report_dir, run_date, rules) if files.isEmpty() else files.select(*FILE_COLUMNS)
