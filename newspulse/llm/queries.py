"""Queries over the text tables in a data folder, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newspulse.llm import languages, lines, mixing, neardup, periodic, pieces, quality, shards, tokenfiles, topk, warc
from newspulse.llm.common import n_words
from newspulse.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by repetition and by distance from its nearest language.

    The counts are checkpointed, so that the texts are read once although the
    references must be known before the first verdict.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = quality.measure(docs).drop("text").checkpoint()
    return quality.judge(measured, quality.fit_references(measured)).drop("lang")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards, and show where a 25th shard would take rows."""
    return shards.place(_table(spark, data_dir, "documents"), shards.even_tree(24))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return mixing.copies(docs).withColumn("taken", F.col("copies") * F.col("size"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten documents or more; digest what is left of each document."""
    kept = lines.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    return topk.nearest(vectors, F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list what they hold."""
    folder = run_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, with_payload=False)
    # These archives are new: a gap in them is a lost page.
    lost = F.raise_error(F.format_string("%s: no record in %d bytes from %d on: %s", "path", "length", "offset", "gap"))
    records = records.withColumn("record_id", F.when(F.col("gap").isNull(), F.col("record_id")).otherwise(lost))
    page = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    return records.select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and check that it decodes to its text."""
    return pieces.encode_documents(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read these back and digest them."""
    folder = run_dir(spark, "token-files")
    tokenfiles.write_token_files(_table(spark, data_dir, "documents"), folder)
    return tokenfiles.read_token_files(spark, folder, with_ids=False).drop("ids")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs in digest, the most repetitive one in full.

    ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the text without the repeats of its runs.
    """
    found = periodic.find_runs(docs)
    # The larger length / period first, exactly; then the earlier start, then the shorter period.
    longer = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.coalesce(
        *(F.when(d != 0, F.signum(d.cast("double")).cast("int")) for d in (longer(b, a), a["start"] - b["start"], a["period"] - b["period"])), F.lit(0)
    )
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = F.get(F.array_sort("runs", order), F.lit(0))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("collapsed_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of them, by checksum, teaches nothing."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.fit_languages(docs.where(~held_out))
    predicted = languages.predict_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
