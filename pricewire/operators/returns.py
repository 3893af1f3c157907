"""Total returns: price histories with dividends paid back in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.columns import grouped_number, is_number
from pricewire.operators.quotes import CLOSE_CELLS, dated_rows

#: '0.45 Dividend', whatever its case, commas and white space.
DIVIDEND = r"^(?i)([0-9,]*\.?[0-9,]*)dividend$"


def dividend(cell: Column) -> Column:
    """The amount of a dividend row's cell; null for any other text."""
    return grouped_number(F.regexp_extract(F.regexp_replace(cell, r"(?U)\s", ""), DIVIDEND, 1))


def closes_and_dividends(pages: DataFrame) -> DataFrame:
    """Per symbol and date, over the whole history of all pages: ``close`` and ``dividend``, null where not stated.

    For each of the two the highest page_id wins, then the earliest row.  Both
    come from one reading of the pages.
    """
    cells = F.col("cells")
    close = F.when((F.size(cells) >= CLOSE_CELLS) & is_number(F.get(cells, 4)), grouped_number(F.get(cells, 4)))
    stated = dated_rows(pages, None, None).select(
        "symbol", "date", F.struct("page_id", -F.col("row_pos")).alias("order"),
        close.alias("close"), dividend(F.get(cells, 1)).alias("dividend"),
    )

    def current(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("order"))).alias(name)

    stated = stated.where(F.col("close").isNotNull() | F.col("dividend").isNotNull())
    return stated.groupBy("symbol", "date").agg(current("close"), current("dividend"))


def total_returns(days: DataFrame) -> DataFrame:
    """Total-return history of every symbol: ``symbol, date, close, dividend, total_return``.

    ``days`` holds a close, a dividend or both per symbol and date.  A dividend
    counts on the first day with a close above 0 from its own date on; those
    up to a symbol's first close or after its last one are ignored.  The
    return is the close over the first close, times ``1 + dividend / close``
    for every dividend so far, so rows without dividends need no rounding.
    """
    priced = F.when(F.col("close") > 0, F.col("date"))
    ahead = Window.partitionBy("symbol").orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    placed = days.select(
        "symbol", F.min(priced).over(ahead).alias("date"),
        F.when(priced.isNotNull(), F.col("close")).alias("close"), "dividend",
    )
    daily = placed.where(F.col("date").isNotNull()).groupBy("symbol", "date").agg(
        F.max("close").alias("close"), F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividend")
    )
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    first = F.first("close").over(so_far)
    paid = F.when(F.row_number().over(Window.partitionBy("symbol").orderBy("date")) == 1, 0.0).otherwise(F.col("dividend"))
    growth = F.exp(F.sum(F.log1p(F.col("dividend") / F.col("close"))).over(so_far))
    return daily.withColumn("first", first).withColumn("dividend", paid).select(
        "symbol", "date", "close", "dividend", (F.col("close") / F.col("first") * growth).alias("total_return")
    )
