"""How one group of instruments leads another: correlations of all pairs of series.

Series are laid out as matrices of days by symbols.  The products of two
series summed over their common days are then one entry of a matrix product,
and blocks of symbols meet in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols of each side that meet in one task.
BLOCK = 512
#: Moves that differ by no more than this come from rounding.
ROUNDING = 1e-12


def moves(panel: DataFrame) -> DataFrame:
    """Relative change of each close above 0 from the symbol's previous one: ``symbol, day, before, move``."""
    order = Window.partitionBy("symbol").orderBy("trade_date")
    rows = panel.where(F.col("close") > 0).select(
        "symbol",
        F.col("trade_date").alias("day"),
        F.lag("trade_date").over(order).alias("before"),
        (F.col("close") / F.lag("close").over(order) - 1).alias("move"),
    )
    return rows.where(F.col("before").isNotNull())


def matrix(rows: pd.DataFrame, days: pd.Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, and their moves by day (0 where there is none) with a mark for each day that has one."""
    codes, symbols = pd.factorize(rows["symbol"], sort=True)
    values, there = np.zeros((2, len(days), len(symbols)))
    at = days.get_indexer(rows["day"])
    values[at, codes], there[at, codes] = rows["move"], 1
    return symbols, values, there


def correlations(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of every column of ``x`` with every column of ``y``; NaN if one is constant."""
    # Taking off each series' mean changes no correlation and keeps the sums exact.
    x, y = ((v - v.sum(axis=0) / np.maximum(h.sum(axis=0), 1)) * h for v, h in ((x, has_x), (y, has_y)))
    n = has_x.T @ has_y
    some = np.maximum(n, 1)
    sum_x, sum_y = x.T @ has_y, has_x.T @ y
    var_x, var_y = (x**2).T @ has_y / some - (sum_x / some) ** 2, has_x.T @ y**2 / some - (sum_y / some) ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (x.T @ y / some - sum_x * sum_y / some**2) / np.sqrt(var_x * var_y)
    # Where hardly anything is left of a variance, rounding may be all of it: look at the values themselves.
    tiny = (var_x <= 1e-12 * np.abs(x).max(axis=0)[:, None] ** 2 + ROUNDING**2) | (
        var_y <= 1e-12 * np.abs(y).max(axis=0) ** 2 + ROUNDING**2
    )
    for i, j in zip(*np.nonzero(tiny & (n > 0))):
        both = (has_x[:, i] * has_y[:, j]).astype(bool)
        a, b = x[both, i], y[both, j]
        same = min(np.ptp(a), np.ptp(b)) <= ROUNDING
        corr[i, j] = np.nan if same else np.corrcoef(a, b)[0, 1]
    return n, np.where(n > 1, corr, np.nan)


def companion_instruments(panel: DataFrame, instruments: DataFrame) -> DataFrame:
    """For every stock and commodity: how the commodity's move goes with the stock's next one.

    A stock's move pairs with the commodity's move on the stock's previous
    trading day.  Returns ``stock, commodity, n, corr`` for pairs with a common
    day; ``corr`` is null for a single day or when either side never changes.
    """
    changes = moves(panel).join(instruments.select("symbol", "kind"), "symbol")
    stocks = changes.where(F.col("kind") == "stock").select("symbol", F.col("before").alias("day"), "move")
    # New names for the columns: both sides come from the same rows.
    commodities = changes.where(F.col("kind") == "commodity").select(*[F.col(c).alias(c) for c in ("symbol", "day", "move")])
    sizes = {r["kind"]: r["count"] for r in instruments.groupBy("kind").count().collect()}
    rows, columns = (max(1, -(-sizes.get(kind, 0) // BLOCK)) for kind in ("stock", "commodity"))

    def block(blocks: int):
        return F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")

    def each(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = stocks.withColumn("row", block(rows)).select("*", each(columns).alias("column"))
    right = commodities.withColumn("column", block(columns)).select("*", each(rows).alias("row"))

    def correlate(stocks: pd.DataFrame, commodities: pd.DataFrame) -> pd.DataFrame:
        days = pd.Index(np.intersect1d(stocks["day"], commodities["day"]))
        stocks, commodities = (s[s["day"].isin(days)] for s in (stocks, commodities))
        if not len(days):
            return pd.DataFrame({"stock": [], "commodity": [], "n": [], "corr": []})
        (names, x, has_x), (others, y, has_y) = matrix(stocks, days), matrix(commodities, days)
        n, corr = correlations(x, has_x, y, has_y)
        i, j = np.nonzero(n)
        return pd.DataFrame({"stock": names[i], "commodity": others[j], "n": n[i, j].astype(int), "corr": corr[i, j]})

    keys = ["row", "column"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        correlate, "stock string, commodity string, n bigint, corr double"
    )
    return found.withColumn("corr", F.nanvl("corr", F.lit(None).cast("double")))
