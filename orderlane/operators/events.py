"""Expansion of exported orders and reviews into the time-ordered event log.

Each distinct enriched order row yields up to six candidate events in one
``explode`` (five milestones plus a termination), and each distinct review
row two; a candidate is kept only when its time is valid. Repeated source
rows travel as a copy count (see ``operators.copies``) and are spelled out
only where a result lists every event. Event ids hash the event's identity:
type, source order id, source review id, time, a hash of the source row and
the copy's ordinal, so they are stable across runs and distinct per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlane.functions.times import parse_time
from orderlane.operators.copies import COPIES, collapse_copies, expand_copies
from orderlane.operators.enrich import ENRICHED_COLUMNS, base_payload, enrich_distinct
from orderlane.operators.ids import id_map, surrogate_id_map
from orderlane.operators.ordering import attach_positions, ntz_micros
from orderlane.schemas import (
    BASE_PAYLOAD_FIELDS,
    DELIVERED_TO_CUSTOMER,
    ORDER_CREATED,
    ORDER_TERMINATED,
    PAYMENT_APPROVED,
    REVIEW_ANSWERED,
    REVIEW_CREATED,
    SELLER_SHIPPING_DEADLINE_SET,
    SHIPPED_TO_CARRIER,
    TERMINAL_EXPORT_STATUSES,
)

LIFECYCLE_TYPES = (ORDER_CREATED, PAYMENT_APPROVED, SELLER_SHIPPING_DEADLINE_SET, SHIPPED_TO_CARRIER,
                   DELIVERED_TO_CUSTOMER)
REVIEW_TYPES = (REVIEW_CREATED, REVIEW_ANSWERED)

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

# What an event is without its payload.
EVENT_COLUMNS = ("event_id", "event_type", "event_time", "order_id", "original_order_id", "original_review_id")


def _row_hash(cols) -> Column:
    """A stable hash of a source row's content, telling different rows of one order apart."""
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS))


def _candidate(event_type: str, time: Column, **fields) -> Column:
    cols = [F.lit(event_type).alias("event_type"), time.alias("event_time")]
    for name in ("payment_type", "payment_value", "payment_installments", "terminal_status"):
        value = fields.get(name)
        cols.append((value if value is not None else F.lit(None)).alias(name))
    return F.struct(*cols)


def order_events(payloaded: DataFrame) -> DataFrame:
    """Milestone and termination events of the distinct enriched rows, with their payload fields."""
    rows = payloaded.withColumn("row_hash", _row_hash(ENRICHED_COLUMNS))
    null_pay = dict(payment_type=F.lit(None).cast("string"), payment_value=F.lit(None).cast("decimal(18,2)"),
                    payment_installments=F.lit(None).cast("int"), terminal_status=F.lit(None).cast("string"))
    purchase = parse_time(F.col("order_purchase_timestamp"))
    candidates = F.array(
        _candidate(ORDER_CREATED, purchase, **null_pay),
        _candidate(PAYMENT_APPROVED, parse_time(F.col("order_approved_at")),
                   payment_type=F.col("payment_type"), payment_value=F.col("payment_value"),
                   payment_installments=F.col("payment_installments"),
                   terminal_status=F.lit(None).cast("string")),
        _candidate(SELLER_SHIPPING_DEADLINE_SET, F.col("shipping_limit_date"), **null_pay),
        _candidate(SHIPPED_TO_CARRIER, parse_time(F.col("order_delivered_carrier_date")), **null_pay),
        _candidate(DELIVERED_TO_CUSTOMER, parse_time(F.col("order_delivered_customer_date")), **null_pay),
        _candidate(ORDER_TERMINATED,
                   F.when(F.col("order_status").isin(*TERMINAL_EXPORT_STATUSES), purchase),
                   **dict(null_pay, terminal_status=F.col("order_status"))),
    )
    base = [F.col(f"p_{f}") for f in BASE_PAYLOAD_FIELDS]
    return (
        rows.select(F.explode(candidates).alias("e"), "row_hash", COPIES, *base)
        .filter(F.col("e.event_time").isNotNull())
        .select(
            "e.event_type", "e.event_time",
            F.col("p_order_id").alias("order_id"),
            F.col("p_original_order_id").alias("original_order_id"),
            F.lit(None).cast("string").alias("original_review_id"),
            "row_hash", COPIES,
            "e.payment_type", "e.payment_value", "e.payment_installments", "e.terminal_status",
            F.lit(None).cast("string").alias("review_id"),
            F.lit(None).cast("int").alias("review_score"),
            *base,
        )
    )


def review_events(reviews: DataFrame, maps: DataFrame) -> DataFrame:
    """Created and answered events of every review row, repeats included.

    The order id is the readable id of the review's order, NULL when that
    order is not among the exported orders.
    """
    src = collapse_copies(reviews.select(
        F.col("review_id").alias("original_review_id"), F.col("order_id").alias("source_order_id"),
        "review_score", "review_creation_date", "review_answer_timestamp",
    ))
    rows = src.withColumn("row_hash", _row_hash(
        ["original_review_id", "source_order_id", "review_score", "review_creation_date", "review_answer_timestamp"]))
    orders = id_map(maps, "order").withColumnRenamed("original_order_id", "__order_key")
    revs = id_map(maps, "review").withColumnRenamed("original_review_id", "__review_key")
    joined = (
        rows.join(orders, rows["source_order_id"] == orders["__order_key"], "left")
        .join(revs, rows["original_review_id"] == revs["__review_key"], "left")
        .drop("__order_key", "__review_key")
    )
    candidates = F.array(
        F.struct(F.lit(REVIEW_CREATED).alias("event_type"),
                 parse_time(F.col("review_creation_date")).alias("event_time"),
                 F.col("review_score").alias("review_score")),
        F.struct(F.lit(REVIEW_ANSWERED).alias("event_type"),
                 parse_time(F.col("review_answer_timestamp")).alias("event_time"),
                 F.lit(None).cast("int").alias("review_score")),
    )
    nulls = [F.lit(None).cast(t).alias(f"p_{f}") for f, t in _base_types()]
    return (
        joined.select(F.explode(candidates).alias("e"), "order_id", "source_order_id", "original_review_id",
                      "review_id", "row_hash", COPIES)
        .filter(F.col("e.event_time").isNotNull())
        .select(
            "e.event_type", "e.event_time", "order_id",
            F.col("source_order_id").alias("original_order_id"),
            "original_review_id", "row_hash", COPIES,
            F.lit(None).cast("string").alias("payment_type"),
            F.lit(None).cast("decimal(18,2)").alias("payment_value"),
            F.lit(None).cast("int").alias("payment_installments"),
            F.lit(None).cast("string").alias("terminal_status"),
            "review_id", F.col("e.review_score").alias("review_score"),
            *nulls,
        )
    )


def _base_types():
    types = {"estimated_delivery_date": "timestamp_ntz", "total_price": "decimal(18,2)",
             "total_freight": "decimal(18,2)", "item_count": "int"}
    return [(f, types.get(f, "string")) for f in BASE_PAYLOAD_FIELDS]


def event_id(ordinal: Column) -> Column:
    """Stable id of one copy of an event: equal input gives equal ids, copies differ by ordinal."""
    identity = F.to_json(F.struct(
        F.col("event_type"), F.col("original_order_id"), F.col("original_review_id"),
        F.date_format(F.col("event_time"), "yyyy-MM-dd HH:mm:ss").alias("t"), F.col("row_hash"),
        ordinal.alias("ordinal"),
    ))
    return F.md5(identity)


# What the id of an event is made of, besides the ordinal of its copy.
IDENTITY = ("event_type", "original_order_id", "original_review_id", "event_time", "row_hash")


def spelled_out(events: DataFrame, *columns: str) -> DataFrame:
    """Every copy of every event as its own row with ``columns``, ``event_id`` among them where asked for.

    Events are stored on the way, so only what is returned, or makes up the id, goes that far.
    """
    needed = dict.fromkeys([*(c for c in columns if c != "event_id"), *(IDENTITY if "event_id" in columns else ()), COPIES])
    expanded = expand_copies(events.select(*needed))
    return expanded.select(*[event_id(F.col("ordinal")).alias(c) if c == "event_id" else c for c in columns])


def payload_json() -> Column:
    """The payload text of an event: every key of its type present, NULLs kept, non-ASCII unescaped."""
    base = [F.col(f"p_{f}").alias(f) for f in BASE_PAYLOAD_FIELDS]
    pay = [F.col("payment_type").alias("payment_type"), F.col("payment_value").alias("payment_value"),
           F.col("payment_installments").alias("payment_installments")]
    etype = F.col("event_type")
    return (
        F.when(etype == PAYMENT_APPROVED, F.to_json(F.struct(*base, *pay), JSON_OPTIONS))
        .when(etype == ORDER_TERMINATED,
              F.to_json(F.struct(*base, F.col("terminal_status").alias("terminal_status")), JSON_OPTIONS))
        .when(etype == REVIEW_CREATED,
              F.to_json(F.struct(F.col("review_id"), F.col("original_review_id"), F.col("review_score")),
                        JSON_OPTIONS))
        .when(etype == REVIEW_ANSWERED,
              F.to_json(F.struct(F.col("review_id"), F.col("original_review_id")), JSON_OPTIONS))
        .otherwise(F.to_json(F.struct(*base), JSON_OPTIONS))
    )


class SourceEvents:
    """Id maps and events of one set of export tables, built once and reused."""

    def __init__(self, tables: dict[str, DataFrame], maps: DataFrame | None = None):
        self.tables = tables
        self.maps = surrogate_id_map(tables) if maps is None else maps
        self.payloaded = base_payload(enrich_distinct(tables, self.maps))

    def order_events(self) -> DataFrame:
        """Distinct order events with their ``copies``."""
        return order_events(self.payloaded)

    def review_events(self) -> DataFrame:
        """Distinct review events with their ``copies``."""
        return review_events(self.tables["order_reviews"], self.maps)

    def distinct_events(self) -> DataFrame:
        return self.order_events().unionByName(self.review_events())

    def all_events(self, *columns: str) -> DataFrame:
        """``columns`` (default: all but the payload) of order, termination and review events, one row per copy."""
        return spelled_out(self.distinct_events(), *(columns or EVENT_COLUMNS))

    def event_log(self) -> DataFrame:
        """The five-column log (unsorted; sort by :func:`log_order`).

        Payload text is built once per distinct event, before copies are spelled out.
        """
        with_text = self.distinct_events().withColumn("payload_json", payload_json())
        return spelled_out(with_text, "event_id", "event_time", "event_type", "order_id", "payload_json")

    def fold_input(self) -> DataFrame:
        """Distinct events with the typed payload fields a state fold reads, named as in decoded messages.

        Copies of an event carry equal values, and folding a value twice
        changes nothing, so the fold reads each distinct event once; the id of
        its first copy breaks ties in the log order.
        """
        ev = self.distinct_events().filter(F.col("order_id").isNotNull()) \
            .withColumn("event_id", event_id(F.lit(1).cast("bigint")))
        return ev.select(
            "event_id", "event_type", "event_time", "order_id",
            F.col("p_customer_id").alias("customer_id"), F.col("p_seller_id").alias("seller_id"),
            F.col("p_product_id").alias("product_id"), F.col("p_customer_state").alias("customer_state"),
            F.col("p_total_price").alias("total_price"), F.col("p_total_freight").alias("total_freight"),
            F.col("p_estimated_delivery_date").alias("estimated_delivery_date"),
            "payment_type", "payment_value", "review_score",
        )


def report_events(tables: dict[str, DataFrame]) -> DataFrame:
    """The events of the log with what the daily report folds: order, type, time and estimate.

    The report names no buyers, sellers, products or readable ids, so neither their tables nor
    payments are read. Orders go by their exported id; reviews of unknown orders have none.
    """
    known = tables["shop_orders"].filter(F.col("order_id").rlike(r"\S"))
    deadlines = tables["order_lines"].groupBy("order_id").agg(F.min(parse_time(F.col("shipping_limit_date"))).alias("deadline"))
    purchase = parse_time(F.col("order_purchase_timestamp"))
    times = {ORDER_CREATED: purchase, PAYMENT_APPROVED: parse_time(F.col("order_approved_at")), SELLER_SHIPPING_DEADLINE_SET: F.col("deadline"),
             SHIPPED_TO_CARRIER: parse_time(F.col("order_delivered_carrier_date")),
             DELIVERED_TO_CUSTOMER: parse_time(F.col("order_delivered_customer_date")),
             ORDER_TERMINATED: F.when(F.col("order_status").isin(*TERMINAL_EXPORT_STATUSES), purchase)}
    milestones = known.join(deadlines, "order_id", "left").select(
        "order_id", parse_time(F.col("order_estimated_delivery_date")).alias("estimated_delivery_date"),
        F.inline(F.array(*[F.struct(F.lit(kind).alias("event_type"), t.alias("event_time")) for kind, t in times.items()])))
    answers = {REVIEW_CREATED: "review_creation_date", REVIEW_ANSWERED: "review_answer_timestamp"}
    reviews = tables["order_reviews"].join(known.select("order_id").distinct(), "order_id", "left_semi").select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("estimated_delivery_date"),
        F.inline(F.array(*[F.struct(F.lit(kind).alias("event_type"), parse_time(F.col(c)).alias("event_time")) for kind, c in answers.items()])))
    return milestones.unionByName(reviews).filter("event_time IS NOT NULL")


def log_order(order_id: str = "order_id") -> list[Column]:
    """The log's total order: time, type by code point, order id with NULLs last, then event id."""
    return [F.col("event_time"), F.col("event_type"), F.col(order_id).isNull(),
            F.coalesce(F.col(order_id), F.lit("")), F.col("event_id")]


def master_event_stream(events: DataFrame) -> DataFrame:
    """The whole log in time order with its 1-based position ``seq``."""
    ranked = attach_positions(events.select("event_id", "event_time", "event_type", "order_id"), log_order(), "seq")
    return ranked.select("seq", "event_id", "event_time", "event_type", "order_id")


def event_log_prefix(events: DataFrame, n: int = 1000) -> DataFrame:
    """The earliest ``n`` events of the log (0 means all)."""
    if n < 0:
        raise ValueError("n must not be negative")
    slim = events.select("event_id", "event_time", "event_type", "order_id")
    order = [ntz_micros(F.col("event_time"))] + log_order()[1:]
    out = attach_positions(slim, order, "seq")
    return (out.filter(F.col("seq") <= n) if n else out).select("seq", "event_id", "event_time", "event_type", "order_id")


def encode_events(log: DataFrame) -> DataFrame:
    """One self-contained JSON message per event, the payload nested as JSON text."""
    body = F.to_json(
        F.struct(
            F.col("event_id"),
            F.date_format(F.col("event_time"), "yyyy-MM-dd HH:mm:ss").alias("event_time"),
            F.col("event_type"), F.col("order_id"), F.col("payload_json"),
        ),
        JSON_OPTIONS,
    )
    return log.select("event_id", body.alias("body"))


def decode_messages(encoded: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_events`: the envelope fields of each body as text columns."""
    schema = "event_id string, event_time string, event_type string, order_id string, payload_json string"
    return encoded.select(F.from_json(F.col("body"), schema).alias("m")).select("m.*")
