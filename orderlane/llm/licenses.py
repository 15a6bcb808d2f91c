"""License texts found by the digest of their canonical form, with DataFrame functions alone.

Case, punctuation, line breaks, copyright lines and equivalent spellings do not matter: what is
left is hashed and joined to the digests of known licenses. Whole documents are looked up, and so
is each of their lines, as short notices stand on lines of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlane.llm.license_texts import KNOWN_LICENSES

#: Spellings taken for the same word, after lower-casing and without punctuation.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "non infringement": "noninfringement", "acknowledgement": "acknowledgment", "favour": "favor", "behaviour": "behavior",
    "organisation": "organization", "per cent": "percent", "http": "https", "v": "version",
}
COPYRIGHT_LINE = r"^\W*(?:copyright|\(c\)|©)\W*(?:copyright|\(c\)|©|\d|<|\[|\{|by\b).*$|^\W*all rights reserved\W*$"


def _canonical_line(line: Column) -> Column:
    line = F.regexp_replace(F.lower(line), COPYRIGHT_LINE, "")
    line = F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))
    pattern = r"\b(?:" + "|".join(EQUIVALENT) + r")\b"
    spelled = reduce(lambda text, pair: F.regexp_replace(text, rf"\b{pair[0]}\b", pair[1]), EQUIVALENT.items(), line)
    return F.when(line.rlike(pattern), spelled).otherwise(line)


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without those that are left empty."""
    return F.filter(F.transform(F.split(text, r"\r\n|\n|\r"), _canonical_line), lambda line: line != "")


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...] = KNOWN_LICENSES) -> DataFrame:
    """``license`` and ``digest`` of each known text."""
    texts = spark.createDataFrame(list(known), "license string, text string")
    return texts.select("license", F.sha2(F.array_join(canonical_lines(F.col("text")), " "), 256).alias("digest")).dropDuplicates(["digest"])


def license_scan(docs: DataFrame, digests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``license``, ``whole_text`` (the document is that license) and ``lines`` (how many of its lines are).

    Only documents with a license have rows, one for each license. Null and empty texts have none;
    repeated rows count together; null ids are kept as one document. Other columns are ignored.
    """
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("lines"))
    parts = lines.select("id", F.posexplode(F.concat(F.array(F.array_join("lines", " ")), F.when(F.size("lines") > 1, F.col("lines")).otherwise(
        F.array().cast("array<string>")))).alias("part", "text")).filter("text != ''")
    found = parts.select("id", "part", F.sha2("text", 256).alias("digest")).join(digests, "digest")
    return found.groupBy("id", "license").agg(
        F.max(F.col("part") == 0).alias("whole_text"), F.count_if(F.col("part") > 0).alias("lines"))
