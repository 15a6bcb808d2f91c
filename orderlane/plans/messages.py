"""Jobs over received order-event messages (the ``event_messages`` table).

Each function takes a session and the folder that holds the tables; nothing
is collected to the driver. Jobs that keep a table take the folder it lies in
as ``out``; without it they start a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.operators import histories as H
from orderlane.operators import planning as P
from orderlane.operators import reports as R
from orderlane.operators import state as S
from orderlane.operators import validate as V
from orderlane.operators import views as W
from orderlane.operators.upserts import order_events, states_of, timelines_of
from orderlane.sources.messages import read_event_messages
from orderlane.sources.tables import append_new, work_folder


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_messages(spark, folder)


def _state(spark: SparkSession, folder: str, corrected: bool = False) -> DataFrame:
    return S.order_state(_messages(spark, folder), corrected=corrected)


def reject_invalid_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every message with the first reason it is refused (NULL when accepted).

    Rejected messages are appended as received to the table ``quarantine`` under ``out`` and read
    back from it; those that it already holds are not added again.
    """
    messages = _messages(spark, folder)
    quarantine = append_new(V.rejected_messages(messages), f"{out or work_folder(spark, 'checked')}/quarantine", "received_seq")
    accepted = V.reject_invalid_events(messages).filter("reject_reason IS NULL")
    return accepted.unionByName(quarantine.join(messages.select("received_seq"), "received_seq", "left_semi").select(*accepted.columns))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its parsed time, payload check and typed payload fields."""
    return V.decode_events(_messages(spark, folder))


def event_status(spark: SparkSession, folder: str) -> DataFrame:
    """The order status each message's event type sets."""
    return V.event_status_of(_messages(spark, folder))


def event_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The append-only archive under ``out``: each accepted event once, the first copy to arrive winning."""
    return append_new(S.event_archive(_messages(spark, folder)), f"{out or work_folder(spark, 'archive')}/event_archive", "event_id")


def event_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The append-only live feed under ``out``: every accepted message once, redeliveries kept."""
    return append_new(S.event_feed(_messages(spark, folder)), f"{out or work_folder(spark, 'feed')}/event_feed", "received_seq")


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored messages unchanged, with ``event_time`` also parsed."""
    from orderlane.functions.times import parse_time

    m = _messages(spark, folder)
    return m.select("received_seq", "event_id", "event_time", parse_time(F.col("event_time")).alias("event_time_ts"),
                    "event_type", "order_id", "payload_json")


def order_state(spark: SparkSession, folder: str) -> DataFrame:
    """One current-state row per order, replaying the per-event upsert in arrival order."""
    return _state(spark, folder)


def order_state_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Order state with the highest status reached and the first creation's purchase time."""
    return _state(spark, folder, corrected=True)


def order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the time of the last-arriving approval, deadline, carrier and delivery event."""
    return S.order_milestones(_messages(spark, folder))


def order_payment_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, payment from the last approval and score from the last review."""
    return S.order_payment_review(_messages(spark, folder))


def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its accepted events in arrival order with the last event's time and type."""
    return S.order_timeline(_messages(spark, folder))


def state_after_prefix(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Order state as it stood after the first ``n`` messages (0 means all)."""
    return S.state_after_prefix(_messages(spark, folder), n)


def scan_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """The five state columns that the delivery reports read."""
    return R.scan_order_state(_state(spark, folder))


def delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, creation and delivery days, calendar delivery days and the late flag."""
    return R.delivery_features(_state(spark, folder))


def order_delivery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered order, its seller, times, calendar delivery days and late flag."""
    return R.order_delivery_metrics(R.delivery_features(_state(spark, folder)))


def daily_created(spark: SparkSession, folder: str) -> DataFrame:
    """Orders created per calendar day."""
    return R.daily_created(R.delivery_features(_state(spark, folder)))


def daily_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and late deliveries per delivery day."""
    return R.daily_delivered(R.delivery_features(_state(spark, folder)))


def daily_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Orders created, delivered and delivered late per day, newest first."""
    return R.daily_kpi(R.delivery_features(_state(spark, folder)))


def daily_kpi_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report over the corrected state."""
    return R.daily_kpi(R.delivery_features(_state(spark, folder, corrected=True)))


def daily_avg_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean calendar delivery days of each report day's deliveries."""
    return R.daily_avg_delivery_days(R.delivery_features(_state(spark, folder)))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, delivered orders, late deliveries and mean calendar days, ranked."""
    return R.seller_performance(R.delivery_features(_state(spark, folder)))


def seller_performance_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Seller performance over the corrected state, without the no-seller row."""
    features = R.delivery_features(_state(spark, folder, corrected=True), keep_null_seller=True)
    return R.seller_performance_corrected(features)


def region_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state, delivered orders, late deliveries and mean calendar days."""
    features = R.delivery_features(_state(spark, folder), extra=(F.col("customer_state"),))
    return R.region_delay(features)


def seller_shipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, orders handed to a carrier."""
    return R.seller_shipped_orders(_state(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard summary row over live state."""
    return R.kpi_summary(_state(spark, folder))


def kpi_summary_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard summary row over the corrected state."""
    return R.kpi_summary(_state(spark, folder, corrected=True))


def _requested_events(spark: SparkSession, folder: str, ids) -> DataFrame:
    wanted = spark.createDataFrame([(i,) for i in W.requested_ids(ids)], "order_id string")
    return order_events(_messages(spark, folder), F.broadcast(wanted))


def order_lookup(spark: SparkSession, folder: str, ids=W.DEFAULT_LOOKUP_IDS) -> DataFrame:
    """The state rows of the requested order ids (trimmed, exact match), folded from their events alone."""
    return states_of(_requested_events(spark, folder, ids))


def order_tracking(spark: SparkSession, folder: str, ids=W.DEFAULT_LOOKUP_IDS) -> DataFrame:
    """State and timeline of the requested orders, from their events alone."""
    events = _requested_events(spark, folder, ids)
    return W.order_tracking(states_of(events), timelines_of(events), ids)


def live_events(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The newest ``n`` feed rows for the live panel (0 means all)."""
    return W.live_events(S.event_feed(_messages(spark, folder)), n)


def recent_orders(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The ``n`` most recently active orders for the order list."""
    return W.recent_orders(_state(spark, folder), n)


def latest_daily_kpi(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The ``n`` newest rows of the daily report for the dashboard table."""
    return W.latest_daily_kpi(R.daily_kpi(R.delivery_features(_state(spark, folder))), n)


def top_sellers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The sellers with most late deliveries among the 500 published."""
    published = R.published_sellers(R.seller_performance(R.delivery_features(_state(spark, folder))))
    return W.top_sellers(published, n)


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Readable labels of every event type and status that occurs."""
    messages = _messages(spark, folder)
    return W.display_labels(messages, S.order_state(messages))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per reason, to watch the quarantine."""
    from orderlane.operators.monitoring import reject_summary as summary

    return summary(_messages(spark, folder))


def arrival_health(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, rejects, redeliveries and new events per arrival day."""
    from orderlane.operators.monitoring import arrival_health as health

    return health(_messages(spark, folder))


def seller_shipping_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the mean hours from payment approval to carrier hand-off."""
    return R.seller_shipping_lag(_state(spark, folder))


def overdue_orders(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    """Undelivered orders past their estimate at ``as_of`` (default: when the newest order was created)."""
    created = V.accepted_events(_messages(spark, folder)).filter(F.col("event_type") == "ORDER_CREATED")
    newest = created.agg(F.max("event_time").alias("as_of")) if as_of is None else spark.range(1).select(
        F.lit(as_of).cast("timestamp_ntz").alias("as_of"))
    return R.overdue_orders(_state(spark, folder, corrected=True), newest)


def category_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category, delivered orders, late deliveries and mean calendar days."""
    return R.category_delay(_state(spark, folder), V.accepted_events(_messages(spark, folder)))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type, messages more than a day behind the newest event time before them, to size a stream's lateness."""
    return H.late_arrivals(_messages(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's status changes in arrival order, to track an order and find statuses that were undone."""
    return H.order_status_history(V.first_copies(V.accepted_messages(_messages(spark, folder))))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report's figures for every arrival day whose messages changed them."""
    return H.report_restatements(_messages(spark, folder))


def lifecycle_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month, how many orders got through each stage to delivery, and how long it took."""
    return H.lifecycle_stage_times(_state(spark, folder))


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day, orders open, waiting for the carrier, in transit and past their estimate."""
    return P.daily_backlog(_state(spark, folder, corrected=True))


def delay_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """By days early or late against the estimate, how many orders were reviewed and how well."""
    return P.delay_review_scores(_state(spark, folder))


def delivery_promises(spark: SparkSession, folder: str, percent: int = 95) -> DataFrame:
    """Per route between states, the days promised and those that would have kept ``percent`` % of orders on time."""
    first = V.first_copies(V.accepted_messages(_messages(spark, folder)))
    return P.delivery_promises(_state(spark, folder, corrected=True), V.decode_payload(first, fields=("seller_state",), checked=True), percent)
