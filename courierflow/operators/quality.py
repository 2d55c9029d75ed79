"""Integrity audit of the snapshot tables against the rules of the source schema:
primary keys, unique columns, not-null columns, references and enumerations.

Every rule is a filter, an aggregate or an anti join over one table, and all
findings are unioned into one table ``(table_name, id, rule, column_name)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.rules import ORDER_STATUSES, PAY_METHODS, TRANSPORTS

# Columns allowed to be null, by name, in any table.
NULLABLE = {
    "picture", "restaurant_id", "session_id", "finalize_comment", "finalize_datetime", "take_datetime",
    "delivery_datetime", "end_real_time",
}
# Unique columns besides the id.
UNIQUE = {"couriers": ["phone"], "restaurants": ["phone"], "curators": ["phone"], "courier_rating": ["order_id"]}
# (table, column) -> referenced table (by its id).
REFERENCES = {
    ("delivery_orders", "restaurant_id"): "restaurants",
    ("delivery_orders", "session_id"): "shifts",
    ("shifts", "courier_id"): "couriers",
    ("couriers_approvals", "courier_id"): "couriers",
    ("courier_rating", "courier_id"): "couriers",
    ("notifications_to_couriers", "courier_id"): "couriers",
    ("couriers_approvals", "order_id"): "delivery_orders",
    ("courier_rating", "order_id"): "delivery_orders",
    ("notifications_to_couriers", "notific_id"): "notifications",
}
ENUMS = {
    ("delivery_orders", "method"): PAY_METHODS,
    ("delivery_orders", "status"): ORDER_STATUSES,
    ("shifts", "transport"): TRANSPORTS,
}


def _finding(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    findings: list[DataFrame] = []
    for name, df in tables.items():
        dup_ids = df.groupBy("id").count().filter(F.col("count") > 1).select("id")
        findings.append(_finding(df.join(dup_ids, "id", "left_semi"), name, "primary_key", "id"))
        for col in UNIQUE.get(name, []):
            dup = df.groupBy(col).count().filter((F.col("count") > 1) & F.col(col).isNotNull()).select(col)
            findings.append(_finding(df.join(dup, col, "left_semi"), name, "unique", col))
        checked = [c for c in df.columns if c not in NULLABLE]
        if checked:
            nulls = df.select("id", F.explode(F.array(*[
                F.when(F.col(c).isNull(), F.lit(c)) for c in checked])).alias("column_name")).filter(
                F.col("column_name").isNotNull())
            findings.append(nulls.select(F.lit(name).alias("table_name"), F.col("id").cast("bigint"),
                                         F.lit("not_null").alias("rule"), "column_name"))
    for (name, col), target in REFERENCES.items():
        if name in tables and target in tables:
            keys = tables[target].select(F.col("id").alias(col))
            orphans = tables[name].filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
            findings.append(_finding(orphans, name, "foreign_key", col))
    for (name, col), allowed in ENUMS.items():
        if name in tables:
            bad = tables[name].filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            findings.append(_finding(bad, name, "enum", col))
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f)
    return out.distinct()
