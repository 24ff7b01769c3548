"""Technical indicators of a price series: ADI, RSI and MACD.

RSI and MACD are exponential moving averages, a recursion
``e[0] = x[0]; e[t] = a*x[t] + (1 - a)*e[t-1]`` that Spark's window functions
cannot express.  They run in one ``applyInPandas`` pass per market series.
A series is one index's hourly bars over the run's span (about 8,800 rows a
year), so a group is bounded by the time span, not by the data volume; Arrow
moves only the columns the indicators need plus the row key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

RSI_ALPHA = 1.0 / 14.0
MACD_FAST_ALPHA = 2.0 / 13.0
MACD_SLOW_ALPHA = 2.0 / 27.0
INDICATOR_COLUMNS = ("volume_adi", "momentum_rsi", "trend_macd")


def ema(x: np.ndarray, alpha: float) -> np.ndarray:
    """``e[0] = x[0]``, ``e[t] = alpha*x[t] + (1 - alpha)*e[t-1]``; no warm-up gaps."""
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def indicator_values(high, low, close, volume) -> dict[str, np.ndarray]:
    """ADI, RSI and MACD of one ordered series (all arrays of equal length)."""
    h = np.asarray(high, dtype="float64")
    lo = np.asarray(low, dtype="float64")
    c = np.asarray(close, dtype="float64")
    v = np.nan_to_num(np.asarray(volume, dtype="float64"), nan=0.0)
    rng = h - lo
    ratio = np.divide((c - lo) - (h - c), rng, out=np.zeros_like(c), where=rng != 0)
    adi = np.cumsum(v * ratio)
    d = np.diff(c, prepend=c[:1])
    up = ema(np.maximum(d, 0.0), RSI_ALPHA)
    down = ema(np.maximum(-d, 0.0), RSI_ALPHA)
    rel = np.divide(up, down, out=np.zeros_like(up), where=down != 0)
    rsi = np.where(down == 0, 100.0, 100.0 - 100.0 / (1.0 + rel))
    macd = ema(c, MACD_FAST_ALPHA) - ema(c, MACD_SLOW_ALPHA)
    return {"volume_adi": adi, "momentum_rsi": rsi, "trend_macd": macd}


def add_indicators(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    high: str = "High",
    low: str = "Low",
    close: str = "Close",
    volume: str = "Volume",
) -> DataFrame:
    """Appends ``volume_adi``, ``momentum_rsi``, ``trend_macd`` per series.

    ``close`` must have no NULLs (pass a forward-filled close).  A series of
    one row gets NULL indicators.  Rows pass through whole (one shuffle on
    ``keys``, no join back), so repeated rows each take their place in the
    series, ordered stably by ``order``.
    """
    keys, order = list(keys), list(order)
    out_schema = StructType(
        list(df.schema.fields) + [StructField(c, DoubleType(), True) for c in INDICATOR_COLUMNS]
    )
    names = [f.name for f in out_schema.fields]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        if len(pdf) < 2:
            for c in INDICATOR_COLUMNS:
                pdf[c] = np.nan
        else:
            vals = indicator_values(pdf[high], pdf[low], pdf[close], pdf[volume])
            for c in INDICATOR_COLUMNS:
                pdf[c] = vals[c]
        return pdf[names]

    return df.groupBy(*keys).applyInPandas(per_series, out_schema)
