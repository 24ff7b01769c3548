"""Packed entity lists of article records, parsed with higher-order functions.

Article records pack mentions as ``name,offset;name,offset;...`` (themes,
persons, organizations) and ``type#name#country#...;...`` (locations).  All
parsing here is ``split``/``transform``/``filter`` on arrays inside the JVM,
so it runs in whole-stage code generation over whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How many distinct names each summary list keeps.
NAME_LIMIT = 10
THEME_LIMIT = 4
# Field of a location mention used as its summary name.  Index 2 (0-based) is
# the country code in the packed format.
LOCATION_FIELD = 2


def mentions(packed: Column) -> Column:
    """The ``;``-separated mentions of a packed list; NULL reads as ""."""
    return F.split(F.coalesce(packed, F.lit("")), ";")


def mention_names(packed: Column, underscores: bool = True) -> Column:
    """Text before the first ``,`` of each mention, in order, empty ones kept."""

    def name(m: Column) -> Column:
        head = F.substring_index(m, ",", 1)
        return F.replace(head, F.lit(" "), F.lit("_")) if underscores else head

    return F.transform(mentions(packed), name)


def location_fields(packed: Column, field: int = LOCATION_FIELD) -> Column:
    """Field ``field`` (0-based, ``#``-separated) of each mention that has it."""
    return F.filter(
        F.transform(mentions(packed), lambda m: F.get(F.split(m, "#"), field)),
        lambda x: x.isNotNull(),
    )


def first_distinct(names: Column, limit: int) -> Column:
    """First ``limit`` distinct names in order of appearance, joined by ", "."""
    return F.array_join(F.slice(F.array_distinct(names), 1, limit), ", ")


def summary_lists(
    persons: str = "V2Persons",
    organizations: str = "V2Organizations",
    locations: str = "V2Locations",
    themes: str = "V2Themes",
) -> dict[str, Column]:
    """The four short entity lists of an article record."""
    return {
        "processed_persons": first_distinct(mention_names(F.col(persons)), NAME_LIMIT),
        "processed_organizations": first_distinct(mention_names(F.col(organizations)), NAME_LIMIT),
        "processed_locations": first_distinct(location_fields(F.col(locations)), NAME_LIMIT),
        "processed_themes": first_distinct(mention_names(F.col(themes)), THEME_LIMIT),
    }


def clean_names(packed: Column) -> Column:
    """Names (text before the first ``,``) with empty mentions dropped, case and spaces kept."""
    return F.filter(mention_names(packed, underscores=False), lambda x: x != "")


def long_mentions(kind: str, packed: Column) -> Column:
    """Array of (kind, position, name, offset, country) structs for one list column.

    Empty mentions are skipped and positions count only kept mentions.  For
    locations the name is the second ``#`` field, the country the third and the
    offset the ninth; mentions of fewer than three fields are skipped.
    """
    kept = F.filter(mentions(packed), lambda m: m != "")
    if kind == "location":
        kept = F.filter(kept, lambda m: F.size(F.split(m, "#")) >= 3)
        return F.transform(
            kept,
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"),
                (i + 1).cast("int").alias("position"),
                F.get(F.split(m, "#"), 1).alias("name"),
                F.get(F.split(m, "#"), 8).try_cast("long").alias("offset"),
                F.get(F.split(m, "#"), 2).alias("country"),
            ),
        )
    return F.transform(
        kept,
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            (i + 1).cast("int").alias("position"),
            F.substring_index(m, ",", 1).alias("name"),
            F.get(F.split(m, ","), 1).try_cast("long").alias("offset"),
            F.lit(None).cast("string").alias("country"),
        ),
    )
