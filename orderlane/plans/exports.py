"""Jobs over the eight export tables: ids, summaries, enrichment and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.operators import audit as A
from orderlane.operators import enrich as E
from orderlane.operators import events as EV
from orderlane.operators import ids as I
from orderlane.operators import planning as P
from orderlane.operators import reports as R
from orderlane.operators import summaries as SM
from orderlane.operators.fold import fold_events
from orderlane.operators.events import log_order
from orderlane.schemas import EXPORT_TABLES
from orderlane.sources.tables import read_export_tables, read_table

LOG_COLUMNS = ("event_id", "event_time", "event_type", "order_id")


def _tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return read_export_tables(spark, folder) if names is None else read_export_tables(spark, folder, names)


def surrogate_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """The six readable-id maps of the export tables."""
    return I.surrogate_id_map(_tables(spark, folder, ("shop_orders", "buyers", "sellers", "products", "order_reviews")))


def apply_id_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Readable order, customer and unique-customer ids for each exported order row."""
    t = _tables(spark, folder, ("shop_orders", "buyers"))
    maps = I.surrogate_id_map(t, ("order", "customer", "customer_unique"))
    return I.apply_id_maps(t["shop_orders"], t["buyers"], maps)


def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each product with its English category, NULL when untranslated."""
    t = _tables(spark, folder, ("products", "category_names"))
    return E.translate_categories(t["products"], t["category_names"])


def translate_categories_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Each product with its English category, falling back to the original name."""
    t = _tables(spark, folder, ("products", "category_names"))
    return E.translate_categories(t["products"], t["category_names"], corrected=True)


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, total paid, the distinct payment types and the largest instalment count."""
    return SM.payment_summary(_tables(spark, folder, ("order_payments",))["order_payments"])


def item_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, first seller and product, earliest deadline, line count and totals."""
    return SM.item_summary(_tables(spark, folder, ("order_lines",))["order_lines"])


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per exported order with its summaries and dimensions."""
    return E.enrich_orders(_tables(spark, folder))


def order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen-field base payload of each enriched order row."""
    src = EV.SourceEvents(_tables(spark, folder))
    return E.order_payloads(src.payloaded)


def lifecycle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five milestone events per enriched order row."""
    ev = EV.SourceEvents(_tables(spark, folder)).order_events().filter(F.col("event_type").isin(*EV.LIFECYCLE_TYPES))
    return EV.spelled_out(ev, "order_id", "original_order_id", "event_type", "event_time",
                          "payment_type", "payment_value", "payment_installments")


def termination_events(spark: SparkSession, folder: str) -> DataFrame:
    """A termination event for each order exported as canceled or unavailable."""
    ev = EV.SourceEvents(_tables(spark, folder)).order_events().filter(F.col("event_type") == EV.ORDER_TERMINATED)
    return EV.spelled_out(ev, "order_id", "original_order_id", "event_time", "terminal_status")


def review_events(spark: SparkSession, folder: str) -> DataFrame:
    """Created and answered events of every review row."""
    t = _tables(spark, folder, ("order_reviews", "shop_orders"))
    maps = I.surrogate_id_map(t, ("order", "review"))
    return EV.spelled_out(EV.review_events(t["order_reviews"], maps),
                          "order_id", "review_id", "original_review_id", "event_type", "event_time", "review_score")


def union_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order, termination and review events together, duplicates kept."""
    return EV.SourceEvents(_tables(spark, folder)).all_events(
        "event_type", "event_time", "order_id", "original_order_id", "original_review_id")


def timestamped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with a valid time and its stable id."""
    return EV.SourceEvents(_tables(spark, folder)).all_events(
        "event_id", "event_type", "event_time", "original_order_id", "original_review_id")


def master_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole event log in time order with its position."""
    return EV.master_event_stream(EV.SourceEvents(_tables(spark, folder)).all_events(*LOG_COLUMNS))


def event_log_prefix(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The earliest ``n`` events of the log (0 means all)."""
    return EV.event_log_prefix(EV.SourceEvents(_tables(spark, folder)).all_events(*LOG_COLUMNS), n)


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The built log, sorted by time, type and order id."""
    log = EV.SourceEvents(_tables(spark, folder)).event_log()
    return log.orderBy(*log_order())


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each event as one self-contained JSON message."""
    return EV.encode_events(EV.SourceEvents(_tables(spark, folder)).event_log())


def _log_state(spark: SparkSession, folder: str) -> DataFrame:
    fold_input = EV.SourceEvents(_tables(spark, folder)).fold_input()
    ordering = F.struct(F.col("event_time"), F.col("event_type"), F.col("event_id"))
    return fold_events(fold_input, ordering)


def order_state_from_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Order state folded from the built log, in the log's own order."""
    return _log_state(spark, folder)


def daily_kpi_from_sources(spark: SparkSession, folder: str) -> DataFrame:
    """From export tables to the daily delivery report in one job, reading only what the report needs."""
    read_export_tables(spark, folder)  # a missing table fails the job, also one that is not read here
    events = EV.report_events(_tables(spark, folder, ("shop_orders", "order_lines", "order_reviews")))
    unused = {c: F.lit(None) for c in ("customer_id", "seller_id", "product_id", "customer_state", "total_price", "total_freight",
                                       "payment_type", "payment_value", "review_score")}
    state = fold_events(events.withColumns(unused), F.struct("event_time", "event_type"))
    return R.daily_kpi(R.delivery_features(state))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose times, references or repeats would drop, thin out or double events, counted by check."""
    return A.source_audit({name: read_table(spark, folder, name) for name in EXPORT_TABLES})


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, items, revenue and freight, alone and by customer state, product category and both."""
    return P.sales_report(_tables(spark, folder, ("shop_orders", "order_lines", "buyers", "products", "category_names")))
