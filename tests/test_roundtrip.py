"""Round trips: message encoding, the stored log, and CSV exports with awkward text.

The texts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from orderlane.operators.events import decode_messages, encode_events
from orderlane.operators.validate import decode_events
from orderlane.schemas import EVENT_LOG_SCHEMA, EXPORT_SCHEMAS
from orderlane.sources.export_csv import read_export_csv
from orderlane.sources.messages import read_event_log, write_event_log

AWKWARD = [
    'plain',
    'with "doubled" quotes',
    "multi\nline\r\ntext",
    "são paulo – ünïcödé ✓ 🚚",
    "  leading blanks",
    "comma, inside",
    "",
]


def _log(spark):
    rows = []
    for i, text in enumerate(AWKWARD):
        payload = '{"customer_city": %s, "item_count": 2.0, "total_price": 12.5}' % (
            '"' + text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("\r", "\\r") + '"')
        rows.append((f"id-{i}", dt.datetime(2018, 1, 1, 10, 0, i), "ORDER_CREATED", f"ORD-{i:06d}", payload))
    rows.append(("id-null", dt.datetime(2018, 1, 2), "REVIEW_CREATED", None, None))
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_log_round_trips_as_parquet_and_csv(spark, scratch_dir):
    log = _log(spark)
    for fmt in ("parquet", "csv"):
        path = f"{scratch_dir}/log-{fmt}"
        write_event_log(log, path, fmt)
        write_event_log(log, path, fmt)
        assert _rows(read_event_log(spark, path, fmt)) == _rows(log)


def test_encoded_messages_decode_back(spark):
    log = _log(spark)
    encoded = encode_events(log)
    back = decode_messages(encoded)
    original = log.select("event_id", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
                          "event_type", "order_id", "payload_json")
    assert _rows(back) == _rows(original)
    as_messages = back.select(F.monotonically_increasing_id().alias("received_seq"), "event_id", "event_time",
                              "event_type", "order_id", "payload_json")
    decoded = {r.event_id: r for r in decode_events(as_messages).collect()}
    assert decoded["id-0"].item_count == 2 and float(decoded["id-0"].total_price) == 12.5
    assert decoded["id-null"].payload_ok is True


def test_csv_exports_read_by_header(spark, scratch_dir):
    folder = Path(scratch_dir) / "exports"
    folder.mkdir()
    # A byte-order mark, reordered and extra columns, a quoted newline and doubled quotes.
    (folder / "category_names.csv").write_text(
        '\ufeffextra,product_category_name_english,product_category_name\n'
        'x,"health ""and"" beauty",beleza_saude\n'
        'y,"two\nlines",cama_mesa\n',
        encoding="utf-8",
    )
    for name, schema in EXPORT_SCHEMAS.items():
        if name != "category_names":
            (folder / f"{name}.csv").write_text(",".join(f.name for f in schema.fields) + "\n", encoding="utf-8")
    frames = read_export_csv(spark, str(folder))
    got = sorted(tuple(r) for r in frames["category_names"].collect())
    assert got == [("beleza_saude", 'health "and" beauty'), ("cama_mesa", "two\nlines")]
    assert frames["shop_orders"].count() == 0


def test_missing_export_fails_before_output(spark, scratch_dir):
    import pytest

    with pytest.raises(Exception):
        read_export_csv(spark, f"{scratch_dir}/nothing-here")
