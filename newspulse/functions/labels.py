"""Descriptive phrases for tone, impact score and quad class, and the summary templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Quad class codes and their names.
QUAD_CLASS_NAMES = {
    1: "Verbal Cooperation",
    2: "Material Cooperation",
    3: "Verbal Conflict",
    4: "Material Conflict",
}
UNKNOWN_QUAD = "Unknown classification"


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def tone_label(tone: Column) -> Column:
    """Bucket of the average tone; NULL and NaN are unknown."""
    return (
        F.when(_missing(tone), "an unknown tone")
        .when(tone > 5, "a very positive tone")
        .when(tone > 0, "a somewhat positive tone")
        .when(tone == 0, "a neutral tone")
        .when(tone > -5, "a somewhat negative tone")
        .otherwise("a very negative tone")
    )


def impact_label(score: Column) -> Column:
    """Bucket of the Goldstein impact score; NULL and NaN are unknown."""
    return (
        F.when(_missing(score), "an event with unknown impact")
        .when(score > 7, "a highly cooperative event")
        .when(score > 3, "a moderately cooperative event")
        .when(score > -3, "a neutral to slightly impactful event")
        .when(score > -7, "a moderately conflictual event")
        .otherwise("a highly conflictual event")
    )


def quad_label(quad: Column) -> Column:
    """Name of the quad class; anything else or NULL is unknown."""
    names = F.create_map(*[x for k, v in QUAD_CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, quad.cast("int")), F.lit(UNKNOWN_QUAD))


def _or_default(c: Column, default: str) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def summary_sentence(
    added: Column, persons: Column, organizations: Column, locations: Column, themes: Column
) -> Column:
    """The fixed one-sentence event summary; empty lists read 'None mentioned'."""
    # Built from the digits: formatting a time would pass through the session's time zone.
    digits = F.regexp_replace(added.cast("string"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:$6")
    when = F.coalesce(digits, F.lit("an unknown date"))
    none = "None mentioned"
    return F.concat(
        F.lit("On "),
        when,
        F.lit(", an event occurred with the following details. Involved persons: "),
        _or_default(persons, none),
        F.lit(". Involved organizations: "),
        _or_default(organizations, none),
        F.lit(". Locations: "),
        _or_default(locations, none),
        F.lit(". Themes associated: "),
        _or_default(themes, none),
        F.lit("."),
    )


def long_details(
    code: Column,
    tone: Column,
    score: Column,
    quad: Column,
    actor1: Column,
    actor2: Column,
    mentions: Column,
    sources: Column,
    articles: Column,
) -> Column:
    """The sentence the long description appends to the summary."""

    def count(c: Column) -> Column:
        return F.coalesce(c.cast("long").cast("string"), F.lit("unknown"))

    return F.concat(
        F.lit(" Event code: "),
        _or_default(code, "Unknown"),
        F.lit(". Tone: "),
        tone_label(tone),
        F.lit(". Impact: "),
        impact_label(score),
        F.lit(". Classification: "),
        quad_label(quad),
        F.lit(". Actors: "),
        _or_default(actor1, "Unknown"),
        F.lit(" and "),
        _or_default(actor2, "Unknown"),
        F.lit(". Mentions: "),
        count(mentions),
        F.lit(", sources: "),
        count(sources),
        F.lit(", articles: "),
        count(articles),
        F.lit("."),
    )
