"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newspulse.llm.common import BLANKS, ascii_lower, let

# Documents with the digest of their text after removal of shared lines.
# A line's key is the line without ASCII white space at its ends, A-Z in lower case.
SHARED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(s.key) AS n_dropped,
       sha256(coalesce(string_agg(CASE WHEN s.key IS NULL THEN line END, chr(10) ORDER BY pos), '')) AS kept_sha256
FROM keyed k LEFT JOIN shared s ON k.key = s.key
GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: Column, min_chars: int) -> Column:
    """Hash of each line's key, null where the key is under ``min_chars`` characters."""
    keys = F.transform(_lines(ascii_lower(text)), lambda x: F.btrim(x, F.lit(BLANKS)))
    return F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k)))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key is in at least ``min_documents`` rows of ``docs``.

    A key is the line stripped of ASCII white space at its ends, with A-Z in
    lower case; keys shorter than ``min_chars`` characters stay.  Adds
    ``n_lines`` (before) and ``n_dropped``, in place of columns of these names.  A null text has one empty line and
    stays null; each row counts as a document, repeated rows too.

    Lines travel as 64-bit hashes: counts are combined before the shuffle, the
    shared hashes are joined to the documents' hashes, and what is left, a few
    hashes a document, is joined to the texts by ``doc_id``.
    """
    hashes = docs.select("doc_id", F.array_compact(F.array_distinct(_keys(F.col("text"), min_chars))).alias("hashes"))
    lines = hashes.checkpoint().select("doc_id", F.explode("hashes").alias("hash"))
    shared = lines.groupBy("hash").count().where(F.col("count") >= min_documents).select("hash")
    found = lines.join(shared, "hash", "left_semi").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("hash").alias("_shared"))

    kept = let(
        _keys(F.col("text"), min_chars),
        lambda keys: F.filter(_lines(F.col("text")), lambda _, i: ~F.coalesce(F.array_contains("_shared", F.get(keys, i)), F.lit(False))),
    )
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .withColumn("n_lines", F.size(_lines(F.col("text"))).cast("long"))
        .withColumn("_kept", F.when(F.col("_shared").isNotNull(), kept))
        .withColumn("n_dropped", F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
        .withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .drop("_id", "_shared", "_kept")
    )
