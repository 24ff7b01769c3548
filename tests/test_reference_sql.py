"""Each library query agrees with its reference SQL run by DuckDB over the same tables."""

import pytest

from newspulse.plans import markets
from tests.oracle import assert_same


def test_flagship_counts_at_sf001(spark, sf01):
    n = assert_same(markets.market_hour_direction(spark, sf01), markets.MARKET_HOUR_DIRECTION_SQL, sf01)
    assert n > 0
