"""Decoding and encoding of event payloads.

Payloads are flat JSON objects whose keys are a closed set. Decoding reads
every key as text first, so a value of an unexpected JSON type never spoils
the other keys, and then casts: counts written as floats (``2.0``) become
integers, money is rounded to two decimals and times are parsed strictly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlane.functions.times import parse_time
from orderlane.schemas import (
    BASE_PAYLOAD_FIELDS,
    MONEY,
    PAYMENT_PAYLOAD_FIELDS,
    REVIEW_PAYLOAD_FIELDS,
    TERMINATION_PAYLOAD_FIELDS,
)

ALL_PAYLOAD_FIELDS = tuple(
    dict.fromkeys(BASE_PAYLOAD_FIELDS + PAYMENT_PAYLOAD_FIELDS + TERMINATION_PAYLOAD_FIELDS + REVIEW_PAYLOAD_FIELDS)
)

# Every payload key read as text; numbers keep their JSON spelling.
PAYLOAD_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ALL_PAYLOAD_FIELDS])

MONEY_FIELDS = ("total_price", "total_freight", "payment_value")
INT_FIELDS = ("item_count", "payment_installments", "review_score")
TIME_FIELDS = ("estimated_delivery_date",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object (surrounding blanks allowed).

    A strict parse refuses what lenient readers let pass: raw line breaks in strings, single
    quotes, repeated keys. It reads one value and ignores what follows. Where the text begins with
    a brace and its only closing brace ends it, nothing can follow. For any other text, brackets
    around it turn "one value and nothing after it" into "an array of length one", and one more
    element must make it two, so text cannot close the bracket itself; the first and last non-blank
    characters tell that the value is an object. NULL text gives false.
    """
    text = _col(text)
    length = lambda tail: F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(tail))), F.lit(-1))
    bare = F.btrim(text, F.lit(" \t\n\r\f\u000b"))
    alone = bare.startswith("{") & bare.endswith("}") & (length("]") == 1) & (length(",0]") == 2)
    flat = text.startswith("{") & (F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1)
    return (flat | alone) & F.try_parse_json(text).isNotNull()


def payload_struct(text: Column | str) -> Column:
    """Parse payload text into a struct of text fields (NULL for a NULL payload)."""
    return F.from_json(_col(text), PAYLOAD_TEXT_SCHEMA)


def to_decimal2(text: Column) -> Column:
    """Number text -> DECIMAL(18,2), rounded half up; NULL when not a number."""
    return text.try_cast(T.DecimalType(38, 10)).try_cast(MONEY)


def to_whole_int(text: Column) -> Column:
    """Number text -> INT when it is a whole number (``2`` or ``2.0``), else NULL."""
    d = text.try_cast(T.DecimalType(38, 10))
    return F.when(d == F.floor(d), d.try_cast(T.IntegerType()))


def decoded_payload_columns(payload: Column, fields=ALL_PAYLOAD_FIELDS) -> list[Column]:
    """Typed payload columns from a struct made by :func:`payload_struct`."""
    out = []
    for name in fields:
        raw = payload.getField(name)
        if name in MONEY_FIELDS:
            value = to_decimal2(raw)
        elif name in INT_FIELDS:
            value = to_whole_int(raw)
        elif name in TIME_FIELDS:
            value = parse_time(raw)
        else:
            value = raw
        out.append(value.alias(name))
    return out
