"""URL filtering by host rules and by a list of blocked URLs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newspulse.llm.common import ascii_lower

WORDS_PER_BLOCK = 8
BITS_PER_KEY = 16
BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def canonical(url: Column) -> Column:
    """The URL without scheme, fragment and closing slash, its host in lower case.

    Null for a null URL and for one without ``://``.
    """
    host, path = split_url(url)
    query = F.regexp_extract(url, "(?s)^[^#]*?://[^?#]*(\\?[^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host, F.regexp_replace(path, "/+$", ""), query))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """For each word of a block, the bit that ``key`` sets in it."""
    h = F.xxhash64(key, F.lit("bits"))
    places = (F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS_PER_BLOCK))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of column ``key``: a row of eight 64-bit words for each block."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("_block")).agg(
        *(F.bit_or(bit).alias(f"_w{i}") for i, bit in enumerate(_bits(F.col("key"))))
    )


def listed_rows(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``listed`` to ``pages``: whether its canonical URL is that of a row of ``listed``.

    Every URL is tested against a blocked Bloom filter of the list, which is
    broadcast if its blocks fit the bound and joined by block otherwise.  Only
    possible hits are then joined to the list itself, which removes the false
    ones.  Null and repeated URLs in either table are fine.
    """
    keys = listed.select(canonical(F.col("url")).alias("key")).where("key IS NOT NULL").distinct()
    blocks = keys.count() * BITS_PER_KEY // (64 * WORDS_PER_BLOCK) + 1
    bloom = bloom_filter(keys, blocks)
    if blocks * 8 * (WORDS_PER_BLOCK + 1) <= BROADCAST_BYTES:
        bloom = F.broadcast(bloom)
    tested = pages.withColumn("_key", canonical(F.col("url"))).withColumn("_at", _block(F.col("_key"), blocks))
    hit = reduce(lambda a, b: a & b, (F.col(f"_w{i}").bitwiseAND(bit) != 0 for i, bit in enumerate(_bits(F.col("_key")))))
    tested = tested.join(bloom, F.col("_at") == F.col("_block"), "left").withColumn(
        "_hit", F.coalesce(hit & F.col("_key").isNotNull(), F.lit(False))
    )
    own = [tested[c] for c in pages.columns]
    possible = tested.where("_hit").join(keys, F.col("_key") == F.col("key"), "left")
    return tested.where("NOT _hit").select(*own, F.lit(False).alias("listed")).unionAll(
        possible.select(*own, F.col("key").isNotNull().alias("listed"))
    )


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Host, path, fitting rule and verdict of every row of ``pages``.

    The longest fitting rule decides.  Where none fits, a URL on the list is
    blocked and every other one, also a null, is allowed.
    """
    host, path = split_url(F.col("url"))
    found = F.coalesce(
        *(
            F.when(
                ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path)),
                F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in sorted(rules, key=lambda r: -len(r.name))
        ),
        F.struct(F.lit(None).cast("string").alias("rule"), F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")),
    )
    return (
        listed_rows(pages.select("page_id", "url"), listed)
        .withColumns({"host": host, "path": path})
        .withColumn("_found", found)
        .select("page_id", "host", "path", "_found.rule", "_found.verdict", "listed")
    )
