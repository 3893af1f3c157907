"""The daily bar feed: current bars, rejects and feed checks.

A bar can be delivered more than once; the delivery with the latest
``received_at`` is current.  The reduction is a keyed ``max_by`` aggregate, so
repeats and restatements combine map-side before the (symbol, trade_date)
shuffle and every later operator works on one row per symbol and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewire.functions.columns import epoch_day_seconds, nan_to_null, utc_date

BAR_COLUMNS = ["open", "high", "low", "close", "volume", "received_at"]


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the latest delivery, values as delivered."""
    latest = F.max_by(F.struct(*[F.col(c) for c in BAR_COLUMNS]), F.col("received_at"))
    return bars.groupBy("symbol", "trade_date").agg(latest.alias("b")).select(
        "symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS]
    )


def daily_close_panel(bars: DataFrame) -> DataFrame:
    """Current bar per symbol and day with a NaN close stored as NULL."""
    return current_bars(bars).withColumn("close", nan_to_null("close")).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "received_at"
    )


def reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: 'close' for a missing or NaN close, 'range' for an
    inconsistent high/low or an open or close outside [low, high]."""
    c, o, h, lo = F.col("close"), F.col("open"), F.col("high"), F.col("low")
    bad_range = (h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h)
    return df.withColumn(
        "reason",
        F.when(c.isNull() | F.isnan(c), F.lit("close")).when(bad_range, F.lit("range")),
    )


def bar_rejects(bars: DataFrame) -> DataFrame:
    """Current bars that cannot serve as prices, with the reason."""
    return (
        reject_reason(current_bars(bars))
        .where(F.col("reason").isNotNull())
        .select("symbol", "trade_date", "reason")
    )


def latest_rows(panel: DataFrame) -> DataFrame:
    """Each symbol's most recent bar of the panel, whatever its close."""
    last = F.max_by(F.struct("trade_date", "close", "volume"), "trade_date")
    return panel.groupBy("symbol").agg(last.alias("b")).select(
        "symbol", "b.trade_date", "b.close", "b.volume"
    )


def late_bar_deliveries(bars: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per symbol: distinct deliveries, late ones, restated days, largest delay."""
    d = bars.select("symbol", "trade_date", *BAR_COLUMNS).distinct()
    due = epoch_day_seconds(F.date_add("trade_date", 1 + grace_days))
    per_delivery = d.select(
        "symbol",
        "trade_date",
        (F.unix_seconds("received_at") >= due).alias("late"),
        F.datediff(utc_date(F.col("received_at")), F.col("trade_date")).alias("delay"),
        F.struct("open", "high", "low", "close", "volume").alias("vals"),
    )
    per_day = per_delivery.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("late").alias("late"),
        (F.count_distinct("vals") > 1).alias("restated"),
        F.max("delay").alias("max_delay"),
    )
    return per_day.groupBy("symbol").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("late").alias("late"),
        F.count_if("restated").alias("restated"),
        F.max("max_delay").cast("int").alias("max_delay_days"),
    )


def missing_bar_days(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trading days of a listed symbol's exchange on which it received no bar.

    An exchange trades on a day when any of its instruments has a delivery.
    The exchange calendar (exchanges x days) is small and counted before it is
    broadcast; the expected (symbol, day) grid is as large as the feed itself
    and is checked against the delivered days with a shuffled anti join.
    """
    inst = instruments.select("symbol", "exchange", "listed_on", "delisted_on")
    delivered = bars.select("symbol", "trade_date").distinct()
    ex_days = delivered.join(inst.select("symbol", "exchange"), "symbol").select(
        "exchange", F.col("trade_date").alias("day")
    ).distinct()
    bounds = ex_days.groupBy("exchange").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    listed = inst.join(bounds, "exchange").select(
        "symbol",
        "exchange",
        F.greatest("listed_on", "first_day").alias("lo"),
        F.least(F.coalesce("delisted_on", "last_day"), "last_day").alias("hi"),
    )
    expected = listed.join(
        ex_days,
        (listed["exchange"] == ex_days["exchange"]) & ex_days["day"].between(listed["lo"], listed["hi"]),
    ).select("symbol", listed["exchange"], "day")
    return expected.join(
        delivered.withColumnRenamed("trade_date", "day"), ["symbol", "day"], "left_anti"
    ).select("symbol", "exchange", "day")
