"""newspulse: relate world-news events to market-index moves with Spark.

The package filters, deduplicates and enriches coded news events, rolls them
up by country and hour, joins them to index price bars, derives returns,
indicators and calendar features, and trains, evaluates and explains models
of price direction.  Every stage is a Spark DataFrame transformation keyed by
market, so one job covers many countries and symbols at once.

Layout:

* ``sources``    -- declared schemas, table readers, ingest jobs, caches, stores
* ``functions``  -- column expressions (time codes, entity lists, labels, text)
* ``operators``  -- DataFrame -> DataFrame building blocks
* ``plans``      -- composed jobs taking ``(spark, data_dir)``
* ``ml``         -- models, metrics and attributions on Spark ML
* ``streaming``  -- Structured Streaming versions of the news rollups
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (pandas stages, embedders) are shipped by
# value, so executors need pyspark, pandas and numpy but not this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
