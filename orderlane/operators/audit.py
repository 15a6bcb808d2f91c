"""What in the export tables would silently drop, thin out or double events of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlane.functions.times import is_valid_time_text
from orderlane.schemas import EXPORT_TABLES

TIME_COLUMNS = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"),
    "order_lines": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}
# Table and column -> the table whose column of that name should hold the value.
REFERENCES = {
    ("shop_orders", "customer_id"): "buyers",
    ("order_lines", "order_id"): "shop_orders",
    ("order_payments", "order_id"): "shop_orders",
    ("order_reviews", "order_id"): "shop_orders",
    ("order_lines", "seller_id"): "sellers",
    ("order_lines", "product_id"): "products",
    ("products", "product_category_name"): "category_names",
}


def _found(table: str, column: str, fault: str, kind: str, value: Column, when: Column | None = None) -> Column:
    found = F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(fault).alias("fault"),
                     F.lit(kind).alias("kind"), value.alias("value"))
    return found if when is None else F.when(when, found)


def _findings(table: str, df: DataFrame) -> DataFrame:
    """What one row says for each check it has a part in, so that the table is read once for all of them."""
    whole = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    rows = [_found(table, "", "repeated_row", "row", whole)]
    rows += [_found(table, c, "invalid_time", "bad", F.lit(""), F.col(c).isNotNull() & ~is_valid_time_text(c)) for c in TIME_COLUMNS.get(table, ())]
    for (source, column), target in REFERENCES.items():
        if source == table:
            rows.append(_found(table, column, "unmatched", "use", F.col(column), F.col(column).isNotNull()))
        if target == table:
            rows.append(_found(source, column, "unmatched", "key", F.col(column), F.col(column).isNotNull()))
    return df.select(F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull())))


def source_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with invalid times, references to missing rows, and repeated rows: one count for each check, 0 included.

    Every table is read once. Its keys, references and row digests are counted by value, partly
    before the shuffle, so a value that many rows hold costs one row from each task.
    """
    found = None
    for name in EXPORT_TABLES:
        rows = _findings(name, tables[name])
        found = rows if found is None else found.unionByName(rows)
    check = ["table_name", "column_name", "fault"]
    n = F.count_if(F.col("kind") != "key")
    counted = found.groupBy(*check, "value").agg(n.alias("n"), F.count_if(F.col("kind") == "key").alias("keys"))
    faulty = F.when(F.col("fault") == "repeated_row", F.col("n") - 1).when(F.col("fault") == "unmatched", F.when(F.col("keys") == 0, F.col("n"))).otherwise(F.col("n"))
    checks = [(t, "", "repeated_row") for t in EXPORT_TABLES] + [(t, c, "unmatched") for t, c in REFERENCES] + [
        (t, c, "invalid_time") for t, columns in TIME_COLUMNS.items() for c in columns]
    listed = found.sparkSession.createDataFrame(checks, "table_name string, column_name string, fault string")
    return listed.join(counted.groupBy(*check).agg(F.sum(faulty).alias("faulty")), check, "left").select(
        *check, F.coalesce("faulty", F.lit(0)).cast("bigint").alias("row_count"))
