"""Order enrichment: categories, summaries, customers, sellers and products on one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlane.functions.times import parse_time
from orderlane.operators.copies import COPIES, collapse_copies, expand_copies
from orderlane.operators.ids import id_map
from orderlane.operators.summaries import item_summary, payment_summary

ENRICHED_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "payment_value", "payment_type", "payment_installments",
    "seller_id", "product_id", "shipping_limit_date", "item_count", "total_price", "total_freight",
    "customer_unique_id", "customer_city", "customer_state", "seller_city", "seller_state",
    "product_category_name", "product_category_english",
)
READABLE_KINDS = ("order", "customer", "customer_unique", "seller", "product")


def translate_categories(products: DataFrame, categories: DataFrame, corrected: bool = False) -> DataFrame:
    """Each product with its English category; exact, case- and accent-sensitive matching.

    The default leaves untranslated categories NULL; ``corrected=True`` falls
    back to the product's own category name. The lookup is broadcast only
    after its size is checked.
    """
    lookup = categories.select(
        F.col("product_category_name").alias("__name"),
        F.col("product_category_name_english").alias("product_category_english"),
    ).dropDuplicates(["__name"])
    joined = products.join(lookup, F.col("product_category_name") == F.col("__name"), "left")
    english = F.col("product_category_english")
    if corrected:
        english = F.coalesce(english, F.col("product_category_name"))
    return joined.select("product_id", "product_category_name", english.alias("product_category_english"))


def _with_readable(rows: DataFrame, maps: DataFrame | None, kind: str, how: str = "left") -> DataFrame:
    """``rows`` with the readable id ``r_<kind>`` of their ``<kind>_id``; as they are without ``maps``."""
    if maps is None:
        return rows
    ids = id_map(maps, kind).select(F.col(f"original_{kind}_id").alias(f"{kind}_id"), F.col(f"{kind}_id").alias(f"r_{kind}"))
    return rows.join(ids, f"{kind}_id", how)


def enrich_distinct(tables: dict[str, DataFrame], maps: DataFrame | None = None) -> DataFrame:
    """Distinct enriched rows with the number of enriched rows each stands for (``copies``).

    Orders, buyers, sellers and products are collapsed into distinct rows
    with their copy counts first, so the joins never carry repeated rows and
    a heavily repeated key costs one row. An enriched row stands for the
    product of the copy counts of its order row and its matched dimension
    rows. Both summaries are keyed by order id, so they join to the orders on
    one shared partitioning. NULL keys match nothing.

    With ``maps``, the readable ids of order, customer, unique customer, seller and product are added
    as ``r_<kind>``. Buyers, sellers and products get theirs before they join the orders, so the wide
    rows are not shuffled again for them; an id that only the maps know still gets its readable form.
    Orders get theirs last, which leaves the rows partitioned by order id for whatever follows.
    """
    orders = collapse_copies(tables["shop_orders"], "__k_order")
    pay = payment_summary(tables["order_payments"])
    items = item_summary(tables["order_lines"])
    buyers = collapse_copies(
        tables["buyers"].select("customer_id", "customer_unique_id", "customer_city", "customer_state"), "__k_buyer")
    sellers = collapse_copies(tables["sellers"].select("seller_id", "seller_city", "seller_state"), "__k_seller")
    products = collapse_copies(translate_categories(tables["products"], tables["category_names"]), "__k_product")
    buyers = _with_readable(_with_readable(buyers, maps, "customer_unique"), maps, "customer", "full_outer")
    sellers = _with_readable(sellers, maps, "seller", "full_outer")
    products = _with_readable(products, maps, "product", "full_outer")
    joined = (
        orders.join(pay, "order_id", "left")
        .join(items, "order_id", "left")
        .join(buyers, "customer_id", "left")
        .join(sellers, "seller_id", "left")
        .join(products, "product_id", "left")
    )
    copies = F.col("__k_order")
    for k in ("__k_buyer", "__k_seller", "__k_product"):
        copies = copies * F.coalesce(F.col(k), F.lit(1))
    readable = [] if maps is None else [f"r_{kind}" for kind in READABLE_KINDS]
    return _with_readable(joined, maps, "order").select(*ENRICHED_COLUMNS, *readable, copies.alias(COPIES))


def enrich_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per exported order row and per matching buyer, seller and product row."""
    return expand_copies(enrich_distinct(tables)).drop("ordinal")


def base_payload(with_ids: DataFrame) -> DataFrame:
    """The nineteen-field base payload next to the enriched columns (and their ``copies``)."""
    return with_ids.select(
        "*",
        F.col("r_order").alias("p_order_id"),
        F.col("r_customer").alias("p_customer_id"),
        F.col("r_customer_unique").alias("p_customer_unique_id"),
        F.col("r_seller").alias("p_seller_id"),
        F.col("r_product").alias("p_product_id"),
        F.col("customer_city").alias("p_customer_city"),
        F.col("customer_state").alias("p_customer_state"),
        F.col("seller_city").alias("p_seller_city"),
        F.col("seller_state").alias("p_seller_state"),
        F.col("product_category_english").alias("p_product_category"),
        F.col("order_id").alias("p_original_order_id"),
        F.col("customer_id").alias("p_original_customer_id"),
        F.col("seller_id").alias("p_original_seller_id"),
        F.col("product_id").alias("p_original_product_id"),
        F.col("order_status").alias("p_original_order_status"),
        parse_time(F.col("order_estimated_delivery_date")).alias("p_estimated_delivery_date"),
        F.col("total_price").alias("p_total_price"),
        F.col("total_freight").alias("p_total_freight"),
        F.col("item_count").cast("int").alias("p_item_count"),
    )


def order_payloads(payloaded: DataFrame) -> DataFrame:
    """The base payload as its own nineteen columns, one row per enriched row."""
    from orderlane.schemas import BASE_PAYLOAD_FIELDS

    slim = payloaded.select(*[F.col(f"p_{f}").alias(f) for f in BASE_PAYLOAD_FIELDS], COPIES)
    return expand_copies(slim).drop("ordinal")
