"""Article records grouped into stories by shared names and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.operators.graph import components
from newspulse.session import run_dir
from newspulse.sources import tables
from newspulse.sources.ingest import parse_article_lists, validate_article_knowledge

LINK_HOURS = 48


def links_in_time(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Edges that connect what a chain of steps of at most ``gap`` seconds connects within a key.

    ``spans`` has ``keys``, ``id``, ``start`` and ``end``.  Spans that start in the
    same stretch of ``gap`` seconds are all linked, so each needs one edge to the
    stretch's smallest id; stretches are then linked in order of time.  Edges grow
    with the rows, never with pairs, and a key in every record is split by time.
    """
    spans = spans.withColumn("stretch", F.floor(F.col("start") / gap))
    same = Window.partitionBy(*keys, "stretch")
    # Stretches are summed up from the spans as they come: most need no sort, which the window does.
    stretches = spans.groupBy(*keys, "stretch").agg(F.min("id").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"))
    earlier = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    latest = stretches.withColumn("latest", F.max(F.struct("end", "id")).over(earlier))
    across = latest.where(F.col("start") - F.col("latest.end") <= gap).select(F.col("id").alias("a"), F.col("latest.id").alias("b"))
    return spans.withColumn("first", F.min("id").over(same)).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).unionAll(across)


def record_stories(records: DataFrame, hours: int = LINK_HOURS) -> DataFrame:
    """``records`` with ``story``, the smallest GKGRECORDID of the record's story.

    Records at most ``hours`` apart are linked if they share three names or their
    DocumentIdentifier.  Names and records are compared by 64-bit hashes.

    Three shared names are a key like any other, so no two records are compared.
    To keep the number of such keys low, records with the same names and nearly
    the same time become one first, and names and pairs of names that nothing else
    has are left out; a record has as many keys as the rest has threes.
    """
    gap = hours * 3600
    time = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', record_time)")
    hashed = lambda kind: F.transform(F.filter(kind, lambda n: n != ""), lambda n: F.xxhash64(F.lit(kind), n))
    names = F.array_sort(F.array_union(hashed("persons"), hashed("organizations")))
    node = F.when(F.col("GKGRECORDID").isNotNull(), F.xxhash64("GKGRECORDID"))
    rows = records.select("GKGRECORDID", node.alias("id"), time.alias("start"), time.alias("end"), "DocumentIdentifier", names.alias("names")).checkpoint()

    by_address = links_in_time(rows.where("DocumentIdentifier <> ''").select("DocumentIdentifier", "id", "start", "end"), ["DocumentIdentifier"], gap)

    named = rows.where(F.size("names") >= 3).withColumn("stretch", F.floor(F.col("start") / gap))
    named = named.withColumn("first", F.min("id").over(Window.partitionBy("names", "stretch")))
    equal = named.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    spans = named.groupBy("names", "stretch").agg(F.min("first").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.select("id", "start", "end", F.explode("names").alias("name")).checkpoint()
    shared = spans.groupBy("name").count().where("count > 1").select("name")
    spans = spans.join(shared, "name").groupBy("id", "start", "end").agg(F.array_sort(F.collect_set("name")).alias("names"))
    pairs = spans.select("*", F.posexplode("names").alias("i", "x")).select("*", F.posexplode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("j", "y"))
    pairs = pairs.select("id", "start", "end", "x", "y", F.slice("names", F.col("i") + F.col("j") + 3, F.size("names")).alias("rest")).where(F.size("rest") > 0)
    common = pairs.groupBy("x", "y").count().where("count > 1").select("x", "y")
    threes = pairs.join(common, ["x", "y"]).select("id", "start", "end", "x", "y", F.explode("rest").alias("z"))
    by_names = links_in_time(threes, ["x", "y", "z"], gap)

    roots = components(by_address.unionAll(equal).unionAll(by_names)).withColumnRenamed("node", "id")
    roots = roots.unionAll(roots.select(F.col("root").alias("id"), "root").distinct())
    members = rows.select("GKGRECORDID", "id").distinct().join(roots, "id")
    stories = members.join(members.groupBy("root").agg(F.min("GKGRECORDID").alias("story")), "root").select("GKGRECORDID", "story")
    return records.join(stories, "GKGRECORDID", "left").withColumn("story", F.coalesce("story", "GKGRECORDID"))


def news_stories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each story's size, span and mean tone; writes every record's story under ``out_dir``."""
    path = f"{out_dir or run_dir(spark, 'news_stories')}/record_stories"
    checked = validate_article_knowledge(tables.article_knowledge(spark, data_dir))
    records = parse_article_lists(checked.where(F.col("reason").isNull()))
    columns = ("GKGRECORDID", "record_time", "DocumentIdentifier", "SourceCommonName", "tone")
    record_stories(records.select(*columns, "persons", "organizations")).select("story", *columns).write.parquet(path)
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    return (
        spark.read.parquet(path)
        .groupBy("story")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(filled("DocumentIdentifier")).alias("articles"),
            F.count_distinct(filled("SourceCommonName")).alias("sources"),
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
            F.avg("tone").alias("avg_tone"),
        )
    )
