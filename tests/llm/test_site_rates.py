"""Site and section rates against a version that recounts the other documents for each one."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlane.llm.quality import with_site_rates

DOCS = "doc_id int, source string, lang string, bad double, n string, probability int, site_rate string"


def judged(spark, docs):
    rows = with_site_rates(spark.createDataFrame([(*d, "x", 1, "y") for d in docs], DOCS), F.col("source"), F.col("lang"), prefix="__own_").collect()
    assert all((r["n"], r["probability"], r["site_rate"]) == ("x", 1, "y") for r in rows)
    return {r["doc_id"]: r["__own_probability"] for r in rows}


def strength(groups):
    """The prior's weight from (documents, sum, rate above) of each group."""
    n = sum(g[0] for g in groups)
    spread = sum(g[0] * (g[1] / g[0] - g[2]) ** 2 for g in groups) / n
    level, chance = sum(g[0] * g[2] * (1 - g[2]) for g in groups) / n, sum(g[2] * (1 - g[2]) for g in groups) / n
    return min(max(level / max(spread - chance, 1e-9) - 1, 1), 1e6)


def test_rates_leave_the_judged_document_out(spark):
    rng = random.Random(9)
    docs = [(i, s := rng.choice(["good", "bad", "mixed", None]), rng.choice(["en", "de", None]),
             min(0.999, max(0.001, rng.gauss({"good": 0.05, "bad": 0.9}.get(s, 0.5), 0.1)))) for i in range(300)]
    docs.append((300, "new", "en", 0.4))
    part = lambda keep: [d[3] for d in docs if keep(d)]
    overall = (sum(part(lambda d: True)) + 0.5) / (len(docs) + 1)
    sites = {s: part(lambda d: d[1] == s) for s in {d[1] for d in docs}}
    of_site = strength([(len(x), sum(x), overall) for x in sites.values()])
    above = {s: (sum(x) + of_site * overall) / (len(x) + of_site) for s, x in sites.items()}
    sections = {k: part(lambda d: d[1:3] == k) for k in {d[1:3] for d in docs}}
    of_section = strength([(len(x), sum(x), above[k[0]]) for k, x in sections.items()])
    odds = lambda p: math.log(p / (1 - p))
    got = judged(spark, docs)
    for i, site, lang, own in docs:
        site_rate = (sum(sites[site]) - own + of_site * overall) / (len(sites[site]) - 1 + of_site)
        same = sections[site, lang]
        rate = (sum(same) - own + of_section * site_rate) / (len(same) - 1 + of_section)
        assert got[i] == pytest.approx(1 / (1 + math.exp(-(odds(own) + odds(rate) - odds(overall)))))
    assert got[300] == pytest.approx(0.4)


def test_no_documents_have_no_rates(spark):
    assert judged(spark, [(1, None, None, 0.2)]).keys() == {1}
    assert with_site_rates(spark.createDataFrame([], DOCS), F.col("source"), F.col("lang"), prefix="__").count() == 0
