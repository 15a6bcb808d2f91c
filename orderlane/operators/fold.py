"""The order-state fold.

Order state follows per-event upsert rules: each event either keeps the
first non-NULL value of a column, overwrites with the latest value, or sets a
milestone time. Every such rule is a first or last value under the order of
events, so the whole upsert becomes one ``groupBy(order_id)`` aggregate.

Each event is first turned into a *fragment*: for every rule, a struct that
leads with the event's ordering key, or NULL when the rule does not apply.
Folding takes the ``min`` (first) or ``max`` (last) of each struct per order.
A folded row is again a fragment, so the same aggregate merges stored state
with new events, in any grouping of batches, and merging an event twice
changes nothing. That makes the fold usable for batch jobs, streaming
micro-batches and incremental upserts alike. Partial aggregation runs before
the shuffle, so an order that holds a large share of all events is reduced on
the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlane.functions.status import event_status, status_from_rank, status_rank
from orderlane.schemas import (
    DELIVERED_TO_CUSTOMER,
    ORDER_CREATED,
    ORDER_STATE_COLUMNS,
    PAYMENT_APPROVED,
    REVIEW_CREATED,
    SELLER_SHIPPING_DEADLINE_SET,
    SHIPPED_TO_CARRIER,
)

# State columns that keep their first non-NULL payload value: state column -> payload field.
FIRST_VALUE_COLUMNS = {
    "customer_id": "customer_id",
    "seller_id": "seller_id",
    "product_id": "product_id",
    "customer_state": "customer_state",
    "total_price": "total_price",
    "total_freight": "total_freight",
    "order_estimated_delivery_date": "estimated_delivery_date",
}

# Milestones set by the last event of a type: fragment name -> event type.
MILESTONES = {
    "deadline": SELLER_SHIPPING_DEADLINE_SET,
    "carrier": SHIPPED_TO_CARRIER,
    "delivered": DELIVERED_TO_CUSTOMER,
}

# How each fragment column folds.
MIN_FRAGMENTS = ("f_first", "f_created") + tuple(f"f_{c}" for c in FIRST_VALUE_COLUMNS)
MAX_FRAGMENTS = ("f_last", "f_approved", "f_review", "f_rank") + tuple(f"f_{m}" for m in MILESTONES)
FRAGMENT_COLUMNS = ("order_id",) + MIN_FRAGMENTS + MAX_FRAGMENTS


def to_fragments(events: DataFrame, ordering: Column) -> DataFrame:
    """One fragment row per event.

    ``events`` needs ``order_id``, ``event_type``, ``event_time`` and the
    decoded payload columns. ``ordering`` must be unique within an order: the
    arrival sequence for received messages, or (time, type, id) for the log.
    """
    o = ordering.alias("o")
    etype = F.col("event_type")
    t = F.col("event_time")
    cols = [
        F.col("order_id"),
        F.struct(o, etype.alias("event_type"), t.alias("t")).alias("f_first"),
        F.when(etype == ORDER_CREATED, F.struct(o, t.alias("t"))).alias("f_created"),
    ]
    for state_col, field in FIRST_VALUE_COLUMNS.items():
        v = F.col(field)
        cols.append(F.when(v.isNotNull(), F.struct(o, v.alias("v"))).alias(f"f_{state_col}"))
    cols += [
        F.struct(o, event_status(etype).alias("status"), t.alias("t")).alias("f_last"),
        F.when(
            etype == PAYMENT_APPROVED,
            F.struct(o, t.alias("t"), F.col("payment_type").alias("payment_type"),
                     F.col("payment_value").alias("payment_value")),
        ).alias("f_approved"),
        F.when(etype == REVIEW_CREATED, F.struct(o, F.col("review_score").alias("v"))).alias("f_review"),
        status_rank(event_status(etype)).alias("f_rank"),
    ]
    for name, mtype in MILESTONES.items():
        cols.append(F.when(etype == mtype, F.struct(o, t.alias("t"))).alias(f"f_{name}"))
    return events.select(*cols)


def fold(fragments: DataFrame) -> DataFrame:
    """Merge fragments into one fragment per order (associative, commutative, idempotent)."""
    aggs = [F.min(c).alias(c) for c in MIN_FRAGMENTS] + [F.max(c).alias(c) for c in MAX_FRAGMENTS]
    return fragments.groupBy("order_id").agg(*aggs)


def state_columns(folded: DataFrame, corrected: bool = False) -> DataFrame:
    """Project folded fragments to the order-state columns.

    The default reproduces the per-event upsert: status is the last event's,
    and the purchase time is set only when the first event is a creation.
    ``corrected=True`` gives the evident intent: the highest status reached,
    and the purchase time of the first creation event wherever it falls.
    """
    if corrected:
        status = status_from_rank(F.col("f_rank"))
        purchase = F.col("f_created.t")
    else:
        status = F.col("f_last.status")
        purchase = F.when(F.col("f_first.event_type") == ORDER_CREATED, F.col("f_first.t"))
    cols = {
        "order_id": F.col("order_id"),
        "customer_id": F.col("f_customer_id.v"),
        "seller_id": F.col("f_seller_id.v"),
        "product_id": F.col("f_product_id.v"),
        "customer_state": F.col("f_customer_state.v"),
        "status": status,
        "order_purchase_timestamp": purchase,
        "order_approved_at": F.col("f_approved.t"),
        "shipping_limit_date": F.col("f_deadline.t"),
        "order_delivered_carrier_date": F.col("f_carrier.t"),
        "order_delivered_customer_date": F.col("f_delivered.t"),
        "order_estimated_delivery_date": F.col("f_order_estimated_delivery_date.v"),
        "payment_type": F.col("f_approved.payment_type"),
        "payment_value": F.col("f_approved.payment_value"),
        "total_price": F.col("f_total_price.v"),
        "total_freight": F.col("f_total_freight.v"),
        "review_score": F.col("f_review.v"),
        "last_event_time": F.col("f_last.t"),
        "updated_at": F.current_timestamp(),
    }
    return folded.select(*[cols[c].alias(c) for c in ORDER_STATE_COLUMNS])


def fold_events(events: DataFrame, ordering: Column, corrected: bool = False) -> DataFrame:
    """Events -> one current-state row per order."""
    return state_columns(fold(to_fragments(events, ordering)), corrected=corrected)
