"""Acceptance, decoding and de-duplication of received event messages.

A message is rejected with a reason instead of being dropped silently or
stopping the consumer. Accepted messages are decoded into typed payload
columns, and each event id is kept once: the copy that arrived first
(lowest ``received_seq``) wins, later redeliveries are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlane.functions.payload import decoded_payload_columns, is_single_json_object, payload_struct
from orderlane.functions.status import event_status
from orderlane.functions.times import parse_time

# Payload columns of a decoded message, in output order.
DECODED_FIELDS = (
    "customer_id",
    "seller_id",
    "product_id",
    "customer_state",
    "product_category",
    "original_order_status",
    "estimated_delivery_date",
    "total_price",
    "total_freight",
    "item_count",
    "payment_type",
    "payment_value",
    "payment_installments",
    "terminal_status",
    "review_id",
    "review_score",
)

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("missing_event_id", "bad_event_time", "missing_event_type", "missing_order_id", "bad_payload")


def is_blank(c: Column) -> Column:
    """NULL, empty or white space only."""
    return c.isNull() | ~c.rlike(r"\S")


def payload_ok(payload_json: Column) -> Column:
    """A NULL payload is an empty payload; otherwise it must be exactly one JSON object."""
    return payload_json.isNull() | is_single_json_object(payload_json)


def check_messages(messages: DataFrame) -> DataFrame:
    """Add ``event_time_ts`` and ``reject_reason`` (NULL when the message is accepted)."""
    ts = parse_time(F.col("event_time"))
    reason = (
        F.when(is_blank(F.col("event_id")), "missing_event_id")
        .when(ts.isNull(), "bad_event_time")
        .when(is_blank(F.col("event_type")), "missing_event_type")
        .when(is_blank(F.col("order_id")), "missing_order_id")
        .when(~payload_ok(F.col("payload_json")), "bad_payload")
    )
    return messages.withColumn("event_time_ts", ts).withColumn("reject_reason", reason)


def reject_invalid_events(messages: DataFrame) -> DataFrame:
    """One row per message with its reason, NULL for accepted rows."""
    return check_messages(messages).select(
        "received_seq", "event_id", "event_type", "order_id", "event_time_ts", "reject_reason"
    )


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages, redeliveries included, with the parsed ``event_time``."""
    return (
        check_messages(messages)
        .filter(F.col("reject_reason").isNull())
        .select("received_seq", "event_id", F.col("event_time_ts").alias("event_time"),
                "event_type", "order_id", "payload_json")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages as received, with their reason, for the quarantine table."""
    return check_messages(messages).filter(F.col("reject_reason").isNotNull())


def first_copies(accepted: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the lowest ``received_seq``.

    The shuffle is keyed by event id, which is close to unique, so no key is
    hot. It is written as a ranking window rather than an aggregate so that
    Catalyst prunes every column the caller does not use before the shuffle.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("received_seq").asc())
    return accepted.withColumn("__copy", F.row_number().over(w)).filter(F.col("__copy") == 1).drop("__copy")


def decode_payload(events: DataFrame, text_col: str = "payload_json", fields=DECODED_FIELDS,
                   checked: bool = False) -> DataFrame:
    """Add the typed payload columns parsed from ``text_col``.

    Rows whose payload is not a single JSON object get NULL in every payload
    column. ``checked=True`` says the rows already passed that check (accepted
    messages), which saves a second pass over the text.
    """
    parsed = payload_struct(F.col(text_col))
    if not checked:
        parsed = F.when(payload_ok(F.col(text_col)), parsed)
    tmp = "__payload"
    return events.withColumn(tmp, parsed).select(
        "*", *decoded_payload_columns(F.col(tmp), fields)
    ).drop(tmp)


def decode_events(messages: DataFrame) -> DataFrame:
    """Every message with the parsed time, a payload check and the typed payload fields."""
    base = messages.select(
        "received_seq",
        "event_id",
        "event_type",
        "order_id",
        parse_time(F.col("event_time")).alias("event_time_ts"),
        payload_ok(F.col("payload_json")).alias("payload_ok"),
        "payload_json",
    )
    return decode_payload(base).drop("payload_json")


def event_status_of(messages: DataFrame) -> DataFrame:
    """The status each message's event type sets."""
    return messages.select("received_seq", "event_type", event_status(F.col("event_type")).alias("status"))


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted, de-duplicated and decoded events: the input of every state fold.

    Payloads are decoded before de-duplication, so the shuffle carries only the
    typed fields a fold needs instead of the payload text.
    """
    return first_copies(decode_payload(accepted_messages(messages), checked=True))
