"""Schemas and fixed vocabularies of the order-event domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Zone-less business time as exported and sent on the wire.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MONEY = T.DecimalType(18, 2)

# Event types, in the order an order normally passes through them.
ORDER_CREATED = "ORDER_CREATED"
PAYMENT_APPROVED = "PAYMENT_APPROVED"
SELLER_SHIPPING_DEADLINE_SET = "SELLER_SHIPPING_DEADLINE_SET"
SHIPPED_TO_CARRIER = "SHIPPED_TO_CARRIER"
DELIVERED_TO_CUSTOMER = "DELIVERED_TO_CUSTOMER"
ORDER_TERMINATED = "ORDER_TERMINATED"
REVIEW_CREATED = "REVIEW_CREATED"
REVIEW_ANSWERED = "REVIEW_ANSWERED"

EVENT_TYPES = (
    ORDER_CREATED,
    PAYMENT_APPROVED,
    SELLER_SHIPPING_DEADLINE_SET,
    SHIPPED_TO_CARRIER,
    DELIVERED_TO_CUSTOMER,
    ORDER_TERMINATED,
    REVIEW_CREATED,
    REVIEW_ANSWERED,
)

# Order status set by each event type; any other type sets EVENT_RECEIVED.
STATUS_BY_EVENT = {
    ORDER_CREATED: "CREATED",
    PAYMENT_APPROVED: "APPROVED",
    SELLER_SHIPPING_DEADLINE_SET: "SELLER_DEADLINE_SET",
    SHIPPED_TO_CARRIER: "SHIPPED",
    DELIVERED_TO_CUSTOMER: "DELIVERED",
    ORDER_TERMINATED: "TERMINATED",
}
FALLBACK_STATUS = "EVENT_RECEIVED"

# Statuses from lowest to highest, for the "highest status reached" rule.
STATUS_RANKING = (
    "EVENT_RECEIVED",
    "CREATED",
    "APPROVED",
    "SELLER_DEADLINE_SET",
    "SHIPPED",
    "DELIVERED",
    "TERMINATED",
)

# Export statuses that end an order early.
TERMINAL_EXPORT_STATUSES = ("canceled", "unavailable")

# Milestone event type -> order-state timestamp column it sets.
MILESTONE_COLUMNS = {
    PAYMENT_APPROVED: "order_approved_at",
    SELLER_SHIPPING_DEADLINE_SET: "shipping_limit_date",
    SHIPPED_TO_CARRIER: "order_delivered_carrier_date",
    DELIVERED_TO_CUSTOMER: "order_delivered_customer_date",
}

# Prefixes of the readable ids, per id kind.
ID_PREFIXES = {
    "order": "ORD",
    "customer": "CUST",
    "customer_unique": "CU",
    "seller": "SEL",
    "product": "PROD",
    "review": "REV",
}

# The nineteen base payload fields that every order event carries, in order.
BASE_PAYLOAD_FIELDS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "seller_id",
    "product_id",
    "customer_city",
    "customer_state",
    "seller_city",
    "seller_state",
    "product_category",
    "original_order_id",
    "original_customer_id",
    "original_seller_id",
    "original_product_id",
    "original_order_status",
    "estimated_delivery_date",
    "total_price",
    "total_freight",
    "item_count",
)
PAYMENT_PAYLOAD_FIELDS = ("payment_type", "payment_value", "payment_installments")
TERMINATION_PAYLOAD_FIELDS = ("terminal_status",)
REVIEW_PAYLOAD_FIELDS = ("review_id", "original_review_id", "review_score")

# Received order-event messages, as landed from the broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("received_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payload_json", T.StringType()),
    ]
)

# Five-column envelope of the built event log.
EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payload_json", T.StringType()),
    ]
)

# One element of an order timeline.
TIMELINE_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("received_seq", T.LongType()),
        T.StructField("payload_json", T.StringType()),
    ]
)

# Columns of the current-state table, one row per order.
ORDER_STATE_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "product_id",
    "customer_state",
    "status",
    "order_purchase_timestamp",
    "order_approved_at",
    "shipping_limit_date",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "payment_type",
    "payment_value",
    "total_price",
    "total_freight",
    "review_score",
    "last_event_time",
    "updated_at",
)

# Declared schemas of the eight export tables (only the columns the jobs read).
EXPORT_SCHEMAS = {
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("order_purchase_timestamp", T.StringType()),
            T.StructField("order_approved_at", T.StringType()),
            T.StructField("order_delivered_carrier_date", T.StringType()),
            T.StructField("order_delivered_customer_date", T.StringType()),
            T.StructField("order_estimated_delivery_date", T.StringType()),
        ]
    ),
    "order_lines": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("order_item_id", T.IntegerType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("seller_id", T.StringType()),
            T.StructField("shipping_limit_date", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("freight_value", T.DoubleType()),
        ]
    ),
    "order_payments": T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("payment_sequential", T.IntegerType()),
            T.StructField("payment_type", T.StringType()),
            T.StructField("payment_installments", T.IntegerType()),
            T.StructField("payment_value", T.DoubleType()),
        ]
    ),
    "order_reviews": T.StructType(
        [
            T.StructField("review_id", T.StringType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("review_score", T.IntegerType()),
            T.StructField("review_comment_title", T.StringType()),
            T.StructField("review_comment_message", T.StringType()),
            T.StructField("review_creation_date", T.StringType()),
            T.StructField("review_answer_timestamp", T.StringType()),
        ]
    ),
    "buyers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_unique_id", T.StringType()),
            T.StructField("customer_zip_code_prefix", T.StringType()),
            T.StructField("customer_city", T.StringType()),
            T.StructField("customer_state", T.StringType()),
        ]
    ),
    "sellers": T.StructType(
        [
            T.StructField("seller_id", T.StringType()),
            T.StructField("seller_zip_code_prefix", T.StringType()),
            T.StructField("seller_city", T.StringType()),
            T.StructField("seller_state", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_category_name", T.StringType()),
        ]
    ),
    "category_names": T.StructType(
        [
            T.StructField("product_category_name", T.StringType()),
            T.StructField("product_category_name_english", T.StringType()),
        ]
    ),
}

EXPORT_TABLES = tuple(EXPORT_SCHEMAS)
