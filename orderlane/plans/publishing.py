"""Sinks: the event-log build, id crosswalks, CSV exports and published reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.operators import events as EV
from orderlane.operators import reports as R
from orderlane.operators.ids import ID_SOURCES, id_map, surrogate_id_map
from orderlane.operators.log_growth import LOG_COLUMNS, lacking_events
from orderlane.sources.export_csv import CSV_ROUND_TRIP_OPTIONS, CSV_WRITE_OPTIONS
from orderlane.sources.messages import read_event_log, read_event_messages, write_event_log
from orderlane.sources.published import publish, read_all_published, read_published
from orderlane.sources.tables import materialised, read_export_tables, work_folder

REPORT_EXPORTS = ("daily_kpi", "seller_performance", "order_delivery_metrics")


# -- event log -------------------------------------------------------------
def write_id_maps(maps: DataFrame, folder: str) -> str:
    """Save the six crosswalks as ``<kind>_id_map`` tables with ``original_<kind>_id``, ``<kind>_id``.

    They are written together as one new version that replaces the earlier maps.
    """
    return publish({f"{kind}_id_map": id_map(maps, kind) for kind in ID_SOURCES}, folder)


def read_id_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The six saved crosswalks, each row tagged with its map."""
    parts = [
        read_published(spark, folder, f"{kind}_id_map").select(
            F.lit(kind).alias("map_name"), F.col(f"original_{kind}_id").alias("original_id"),
            F.col(f"{kind}_id").alias("readable_id"))
        for kind in ID_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_event_log(tables: dict[str, DataFrame], out: str, fmt: str = "parquet") -> DataFrame:
    """Build the log from the export tables: write the id maps, then the sorted log; return it read back.

    The tables are all opened before this is called, so a missing source fails
    before anything is written.
    """
    src = EV.SourceEvents(tables)
    maps_folder = f"{out}/id_maps"
    write_id_maps(src.maps, maps_folder)
    log = src.event_log().orderBy(*EV.log_order())
    write_event_log(log, f"{out}/event_log", fmt)
    return read_event_log(log.sparkSession, f"{out}/event_log", fmt)


def build_event_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    tables = read_export_tables(spark, folder)
    return build_event_log(tables, out or work_folder(spark, "event-log"))


def write_event_log_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the built log as CSV (the exchange form) and read it back."""
    out = out or work_folder(spark, "event-log-csv")
    log = EV.SourceEvents(read_export_tables(spark, folder)).event_log()
    write_event_log(log, out, "csv")
    return read_event_log(spark, out, "csv")


def write_id_maps_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_folder(spark, "id-maps")
    tables = read_export_tables(spark, folder, ("shop_orders", "buyers", "sellers", "products", "order_reviews"))
    write_id_maps(surrogate_id_map(tables), out)
    return read_id_maps(spark, out)


def extend_event_log(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Add to the log under ``out`` the events that it lacks of an export; return the whole log.

    New source ids are numbered on from those already given, and ``load`` tells which export brought
    an event. Nothing stored is rewritten: each load adds its own rows of ids and events, which
    count together once both are complete. Loading an export again adds nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    known, log = (read_all_published(spark, out, name) for name in ("id_maps", "event_log"))
    new_ids = materialised(surrogate_id_map(tables, known=known), "new-ids")
    source = EV.SourceEvents(tables, new_ids if known is None else known.unionByName(new_ids))
    load = 1 if log is None else (log.agg(F.max("load")).first()[0] or 0) + 1
    added = lacking_events(source.order_events(), source.review_events(), log).orderBy(*EV.log_order()).withColumn("load", F.lit(load))
    publish({"id_maps": new_ids, "event_log": added}, out, options={"compression": "zstd"})
    return read_all_published(spark, out, "event_log").select(*LOG_COLUMNS, "load")


# -- reports ---------------------------------------------------------------
def report_frames(state: DataFrame) -> dict[str, DataFrame]:
    """Daily, seller and per-order delivery reports from one state snapshot."""
    features = R.delivery_features(R.scan_order_state(state))
    return {
        "daily_kpi": R.daily_kpi(features),
        "seller_performance": R.seller_performance(features),
        "order_delivery_metrics": R.order_delivery_metrics(features),
    }


def export_reports(reports: dict[str, DataFrame], folder: str) -> str:
    """Write the three reports as headed CSV exports, one new version replacing the earlier one.

    The seller export is uncapped and keeps NULL averages empty. Each export
    has as many files as tasks wrote it.
    """
    return publish({name: reports[name] for name in REPORT_EXPORTS}, folder, "csv", CSV_WRITE_OPTIONS)


def read_seller_export(spark: SparkSession, folder: str) -> DataFrame:
    schema = "seller_id string, delivered_orders bigint, late_deliveries bigint, avg_delivery_days double"
    return read_published(spark, folder, "seller_performance", "csv", schema, CSV_ROUND_TRIP_OPTIONS)


def publish_reports(reports: dict[str, DataFrame], folder: str) -> str:
    """Replace the published daily table and the top-500 seller table in one new version."""
    return publish({"daily_kpi": reports["daily_kpi"],
                    "seller_performance": R.published_sellers(reports["seller_performance"])}, folder)


def reports_from_snapshot(state: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The reports over a snapshot of the state, written once, so that the fold runs once for all of them."""
    snapshot = f"{folder}/snapshots/{uuid.uuid4().hex[:12]}"
    R.scan_order_state(state).write.parquet(snapshot)
    return report_frames(state.sparkSession.read.parquet(snapshot))


def refresh_once(state: DataFrame, folder: str) -> None:
    """One report run over a state snapshot: export the three reports and publish two of them."""
    reports = reports_from_snapshot(state, folder)
    export_reports(reports, f"{folder}/exports")
    publish_reports(reports, f"{folder}/published")


def _message_state(spark: SparkSession, folder: str) -> DataFrame:
    from orderlane.operators.state import order_state

    return order_state(read_event_messages(spark, folder))


def export_reports_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_folder(spark, "exports")
    export_reports(reports_from_snapshot(_message_state(spark, folder), out), out)
    return read_seller_export(spark, out)


def publish_reports_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or work_folder(spark, "published")
    publish_reports(reports_from_snapshot(_message_state(spark, folder), out), out)
    return read_published(spark, out, "seller_performance").drop("version")


def refresh_delivery_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One run of the report job over the current state; returns the published daily table."""
    out = out or work_folder(spark, "reports")
    refresh_once(_message_state(spark, folder), out)
    return read_published(spark, f"{out}/published", "daily_kpi").drop("version")


def report_loop(spark: SparkSession, state_folder: str, out: str, checkpoint: str,
                interval_seconds: float = 120):
    """The report job's loop option: re-run :func:`refresh_once` whenever the state table at
    ``state_folder`` gains committed batches, at most once per ``interval_seconds``
    (default 120). Returns the running streaming query; stop it to end the loop."""
    from orderlane.streaming.refresh import refresh_on_change

    return refresh_on_change(spark, state_folder, out, checkpoint, interval_seconds=interval_seconds)
