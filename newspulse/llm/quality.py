"""Rule-based text quality: repetition counts and distance from language references."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newspulse.llm.common import let, words
from newspulse.session import run_dir

SYMBOLS = "[#*$%&|<>]"

# The most common function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "as", "with", "was", "on", "are", "be", "this", "by", "at", "from", "or"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein", "eine", "als", "auch"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "au", "sur", "plus", "pas"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su", "para", "es", "al"],
}
VOCABULARY = sorted({w for listed in COMMON_WORDS.values() for w in listed})

CLASSES = ["letter", "capital", "digit", "blank", "punctuation", "other"]


@dataclass(frozen=True)
class References:
    """Share of each character class and common word, by language."""

    characters: dict[str, list[float]]
    words: dict[str, list[float]]


def repeated_window_words(found: Column, width: int = 5) -> Column:
    """How many of the words lie in a ``width``-word window that occurs again."""

    def covered(hashes: Column) -> Column:
        def again(at: Column) -> Column:
            return F.filter(at, lambda x, k: (k > 0) & (F.get(at, k - 1)["h"] == x["h"]) | F.get(at, k + 1)["h"].eqNullSafe(x["h"]))

        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(
            F.sort_array(F.transform(let(at, again), lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
            lambda a, s: F.struct((a["n"] + F.least(F.lit(width), s - a["last"])).alias("n"), s.alias("last")),
        )["n"]

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))))

    def count(h: Column) -> Column:
        repeats = let(windows(h), lambda ws: F.when(F.size(F.array_distinct(ws)) < F.size(ws), covered(ws)).otherwise(0))
        return F.when(F.size(h) > width, repeats).otherwise(0)

    return let(F.transform(found, lambda w: F.xxhash64(w)), count)


def _common_counts(found: Column) -> Column:
    """Of each common word in the text, its number in VOCABULARY from 1 and its count."""
    forms = VOCABULARY + [w.capitalize() for w in VOCABULARY] + [w.upper() for w in VOCABULARY]
    hits = F.transform(F.filter(found, lambda w: w.isin(forms)), lambda w: F.lower(w))
    return let(
        hits,
        lambda h: F.transform(
            F.array_distinct(h),
            lambda w: F.struct(
                F.array_position(F.lit(VOCABULARY), w).cast("int").alias("bin"),
                F.size(F.filter(h, lambda x: x == w)).alias("n"),
            ),
        ),
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to every row of ``docs``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` are longs; ``_classes`` (characters in each of CLASSES)
    and ``_common`` (counts of common words) feed the distances.  A null text
    counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    capital = F.regexp_count(text, F.lit("\\p{Lu}"))
    digit, mark = F.regexp_count("_rest", F.lit("\\p{Nd}")), F.regexp_count("_rest", F.lit("[.,;:!?'\"()-]"))
    blank, rest = F.length(text) - F.col("word_chars").cast("int"), F.length("_rest")
    return (
        docs.withColumn("_words", words(text))
        .withColumn("_rest", F.regexp_replace(text, "[\\p{L} \\x09-\\x0D]+", ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_rest", F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("_words")).cast("long"))
        .withColumn("_common", _common_counts(F.col("_words")))
        .withColumn(
            "_classes",
            let(
                F.struct(capital.alias("capital"), digit.alias("digit"), mark.alias("mark"), blank.alias("blank"), rest.alias("rest")),
                lambda n: F.array(
                    F.length(text) - n["blank"] - n["rest"] - n["capital"], n["capital"], n["digit"], n["blank"], n["mark"],
                    n["rest"] - n["digit"] - n["mark"],
                ),
            ),
        )
        .drop("_words", "_rest")
    )


def fit_references(measured: DataFrame, languages: tuple[str, ...] = tuple(COMMON_WORDS)) -> References:
    """Sum the counts of ``measure`` over all texts of ``languages``.

    One aggregation, combined before the shuffle; the result has a number per
    language and class or word, whatever the number of rows.  A language
    without words gets no reference, and one without common words none for words.
    """
    counts = F.concat(
        F.transform("_classes", lambda n, i: F.struct((-1 - i).alias("bin"), n.alias("n"))),
        F.array(F.struct(F.lit(0).alias("bin"), F.col("n_words").cast("int").alias("n"))),
        F.col("_common"),
    )
    known = measured.where(F.col("lang").isin(*languages)).select("lang", F.inline(counts))
    sums: dict[str, dict[int, int]] = {}
    for r in known.groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect():
        sums.setdefault(r["lang"], {})[r["bin"]] = r["n"]
    characters, common = {}, {}
    for lang, n in sorted(sums.items()):
        if n[0]:
            classes = [n[-1 - i] for i in range(len(CLASSES))]
            characters[lang] = [c / sum(classes) for c in classes]
            listed = [n.get(i + 1, 0) for i in range(len(VOCABULARY))]
            if any(listed):
                common[lang] = [c / n[0] for c in (n[0] - sum(listed), *listed)]
    return References(characters, common)


def _divergence_term(p: Column, r: Column) -> Column:
    """What one bin with shares ``p`` > 0 and ``r`` adds to twice the divergence."""
    return p * F.log2(2 * p / (p + r)) + F.when(r > 0, r * F.log2(2 * r / (p + r))).otherwise(0.0) - r


def js_distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram from ``reference``.

    ``shares`` has a struct (``bin``, ``p``) for each bin that is not empty.
    """
    listed = F.lit([float(x) for x in reference])
    twice = F.aggregate(shares, F.lit(1.0), lambda a, s: a + _divergence_term(s["p"], F.get(listed, s["bin"])))
    return F.sqrt(F.greatest(twice / 2, F.lit(0.0)))


def distance_without_common_words(references: References) -> float:
    """Jensen-Shannon distance of a text without any common word from the nearest reference."""

    def distance(other: float) -> float:
        shared = other * math.log2(2 * other / (1 + other)) if other else 0.0
        return math.sqrt((math.log2(2 / (1 + other)) + shared + 1 - other) / 2)

    return min((distance(r[0]) for r in references.words.values()), default=0.0)


def judge(
    measured: DataFrame,
    references: References,
    max_character_distance: float = 0.27,
    word_share: float = 0.6,
    word_slack: float = 4.0,
    min_characters: int = 200,
    min_words: int = 50,
) -> DataFrame:
    """Turn the counts of ``measure`` into both distances and a verdict.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    five-word windows.  ``character_distance`` and ``word_distance`` are the
    Jensen-Shannon distances to the nearest language reference; they are null
    for texts shorter than the guards, which are too short to tell, and where
    no language has a reference.  ``kept`` is false if ``base_failed`` or if a
    distance is over its limit.

    The limit of ``word_distance`` is a share of the distance that a text
    without any common word has: ``word_share`` for endless texts and
    ``word_slack / sqrt(n_words)`` more for others, as chance moves the counts
    of a short text further, but never so much that such a text itself passes.
    """
    n = F.col("n_words")
    characters = let(
        F.aggregate("_classes", F.lit(0), lambda a, x: a + x),
        lambda total: F.transform("_classes", lambda c, i: F.struct(i.alias("bin"), (c / total).alias("p"))),
    )
    listed = F.aggregate("_common", F.lit(0), lambda a, x: a + x["n"])
    common = F.concat(
        F.array(F.struct(F.lit(0).alias("bin"), ((n - listed) / n).alias("p"))),
        F.transform("_common", lambda x: F.struct(x["bin"].alias("bin"), (x["n"] / n).alias("p"))),
    )

    def nearest(shares: Column, by_language: dict[str, list[float]]) -> Column:
        if not by_language:
            return F.lit(None).cast("double")
        shares = F.filter(shares, lambda s: s["p"] > 0)
        return let(shares, lambda s: F.array_min(F.array(*(js_distance(s, r) for r in by_language.values()))))

    failed = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    max_word_distance = distance_without_common_words(references) * F.least(F.lit(0.98), word_share + word_slack / F.sqrt(F.greatest(n, F.lit(1))))
    near = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (
        F.col("word_distance").isNull() | (F.col("word_distance") <= max_word_distance)
    )
    return (
        measured.withColumn("character_distance", F.when(F.col("word_chars") >= min_characters, nearest(characters, references.characters)))
        .withColumn("word_distance", F.when(n >= min_words, nearest(common, references.words)))
        .drop("_classes", "_common")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & near)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their own columns.

    The references are fitted to all of ``docs`` before the first verdict.  So
    the rows are written with their counts as Parquet, of which the fit reads
    the counts alone, and each text is measured once; nothing is shuffled.
    """
    folder = run_dir(docs.sparkSession, "quality")
    own = docs.select(F.struct("*").alias("_own"), "text", "lang")
    measure(own).drop("text").write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)
    return judge(measured, fit_references(measured)).where("kept").select("_own.*")
