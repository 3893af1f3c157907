"""Input bundle and run defaults derived from the stored tables."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewire.functions.columns import utc_date


@dataclass(frozen=True)
class RunParams:
    stock: str
    gold: str
    as_of: _dt.datetime
    days: int = 30


def default_params(pages: DataFrame, instruments: DataFrame, days: int = 30) -> RunParams:
    """Pick the run's instruments and time from the stored pages.

    stock and gold: the listed stock and the listed commodity with the most
    status-200 pages, ties by symbol.  One kind never stands in for the other:
    where no page of a kind was fetched, its first symbol is taken and its
    prices are missing.  as_of: UTC midnight after the latest fetch day of the
    stock's good pages, or else of the commodity's, so the look-back ends with
    the newest page.
    """
    good = pages.where(F.col("http_status") == 200).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.max(utc_date(F.col("fetched_at"))).alias("last_day")
    )
    listed = instruments.where(F.col("kind").isin("stock", "commodity")).join(good, "symbol", "left")
    most = F.struct((-F.coalesce("n", F.lit(0))).alias("n"), "symbol")
    picks = {r["kind"]: r for r in listed.groupBy("kind").agg(F.min_by(F.struct("symbol", "last_day"), most).alias("pick")).collect()}
    if len(picks) < 2:
        raise ValueError("a run needs a listed stock and a listed commodity")
    stock, gold = picks["stock"]["pick"], picks["commodity"]["pick"]
    last_day = stock["last_day"] or gold["last_day"]
    if last_day is None:
        raise ValueError("no page of a stock or commodity was fetched successfully")
    as_of = _dt.datetime(last_day.year, last_day.month, last_day.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1)
    return RunParams(stock=stock["symbol"], gold=gold["symbol"], as_of=as_of, days=days)
