"""Archived pages without ids, and what revisit records declare. All pages are made up for the test."""

from __future__ import annotations

import re

from orderlane.llm.warc import read_archive, write_archive


def test_pages_without_ids_and_revisits(spark, scratch_dir):
    page = "<p>" + "long enough to share " * 9
    rows = [(None, "a", "one"), (None, "b", "two"), (None, "c", page), (3, "d", page), (7, "e", page)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/a")
    found = {r["url"]: r for r in read_archive(spark, f"{scratch_dir}/a").collect()}
    assert {url: (r["id"], r["kind"], r["refers_to"], bytes(r["payload"]).decode()) for url, r in found.items()} == {
        "a": (None, "response", None, "one"), "b": (None, "response", None, "two"), "c": (None, "revisit", 3, page),
        "d": (3, "response", None, page), "e": (7, "revisit", 3, page)}
    headers = [bytes(r["header"]).decode() for r in found.values()]
    assert len({re.search(r"WARC-Record-ID: (\S+)", h)[1] for h in headers}) == len(rows)
    assert all(("WARC-Profile: " in h) == ("WARC-Type: revisit" in h) for h in headers)


def test_no_pages(spark, scratch_dir):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/a")
    assert read_archive(spark, f"{scratch_dir}/a").count() == 0
