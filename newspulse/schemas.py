"""Declared schemas of the four input tables.

Reading with a declared schema avoids schema inference over many files and
makes a drifted file fail loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


NEWS_EVENTS = _fields(
    ("GlobalEventID", LongType()),
    ("DATEADDED", LongType()),
    ("SQLDATE", LongType()),
    ("Actor1Name", StringType()),
    ("Actor2Name", StringType()),
    ("IsRootEvent", LongType()),
    ("EventCode", StringType()),
    ("EventBaseCode", StringType()),
    ("EventRootCode", StringType()),
    ("QuadClass", LongType()),
    ("GoldsteinScale", DoubleType()),
    ("NumMentions", LongType()),
    ("NumSources", LongType()),
    ("NumArticles", LongType()),
    ("AvgTone", DoubleType()),
    ("Actor1Geo_CountryCode", StringType()),
    ("Actor2Geo_CountryCode", StringType()),
    ("ActionGeo_CountryCode", StringType()),
    ("SOURCEURL", StringType()),
    ("ingest_date", DateType()),
)

ARTICLE_KNOWLEDGE = _fields(
    ("GKGRECORDID", StringType()),
    ("DATE", LongType()),
    ("SourceCommonName", StringType()),
    ("DocumentIdentifier", StringType()),
    ("V2Themes", StringType()),
    ("V2Locations", StringType()),
    ("V2Persons", StringType()),
    ("V2Organizations", StringType()),
    ("V2Tone", StringType()),
    ("GCAM", StringType()),
    ("AllNames", StringType()),
    ("Amounts", StringType()),
    ("TranslationInfo", StringType()),
    ("Extras", StringType()),
    ("ingest_date", DateType()),
)

PRICE_BARS = _fields(
    ("symbol", StringType()),
    ("Datetime", TimestampType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", LongType()),
)

MARKET_MAP = _fields(
    ("country", StringType()),
    ("symbol", StringType()),
)

GEO_COLUMNS = ("Actor1Geo_CountryCode", "Actor2Geo_CountryCode", "ActionGeo_CountryCode")

# Columns the entity-summary stage needs from a joined news table.
REQUIRED_SUMMARY_COLUMNS = (
    "GlobalEventID",
    "DATEADDED",
    "SQLDATE",
    "Actor1Name",
    "Actor2Name",
    "EventCode",
    "QuadClass",
    "GoldsteinScale",
    "AvgTone",
    "NumMentions",
    "NumSources",
    "NumArticles",
    "SOURCEURL",
    "V2Persons",
    "V2Organizations",
    "V2Locations",
    "V2Themes",
)
