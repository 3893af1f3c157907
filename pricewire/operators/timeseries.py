"""Per-series window operators: fills, rolling means, lags, splits, alignment.

Every operator takes ``keys`` (the series identity, e.g. ``symbol``) and an
``order`` column.  Frames count rows, not calendar days.  Operators that run
one after another on the same series share one window ordering, so Spark plans
them as one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.operators.sizing import pairs
from pricewire.session import computed_once

#: Rows of matches with closes that one group holds.
GROUP_ROWS = 2_000_000


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(order)


def strict_rolling_means(df, value="close", sizes=(7, 14), keys=("symbol",), order="trade_date"):
    """Mean over the row and its n-1 predecessors, NULL unless all n values exist."""
    w = _w(keys, order)
    out = df
    for n in sizes:
        f = w.rowsBetween(1 - n, 0)
        out = out.withColumn(f"mean_{n}", F.when(F.count(value).over(f) == n, F.avg(value).over(f)))
    return out


def partial_rolling_means(df, value="close", sizes=(7, 14), keys=("symbol",), order="trade_date", prefix="mean_"):
    """Mean of non-null values over up to the last n rows; partial frames count."""
    w = _w(keys, order)
    out = df
    for n in sizes:
        out = out.withColumn(f"{prefix}{n}", F.avg(value).over(w.rowsBetween(1 - n, 0)))
    return out


def forward_fill(df, value="close", out="close_ffill", keys=("symbol",), order="trade_date"):
    """Carry the last non-null value forward, with no limit."""
    f = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(f))


def gap_fill(df, value="close", keys=("symbol",), order="trade_date", ffill="close_ffill", filled="close_filled"):
    """Forward fill, then fill leading NULLs from the first non-null value.

    The leading fill reads the first non-null value of the whole series from
    an unbounded frame, computed once per series, instead of a backward scan
    over a growing frame.
    """
    whole = _w(keys, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = forward_fill(df, value, ffill, keys, order)
    return out.withColumn(filled, F.coalesce(F.col(ffill), F.first(value, ignorenulls=True).over(whole)))


def gap_filled_closes(panel: DataFrame) -> DataFrame:
    return gap_fill(panel).select("symbol", "trade_date", "close", "close_ffill", "close_filled")


def add_lag(df, value="close", n=1, out="close_lag", keys=("symbol",), order="trade_date"):
    """The value of the row ``n`` positions earlier in the series."""
    return df.withColumn(out, F.lag(value, n).over(_w(keys, order)))


def mean_filled_lag(df, value="close_filled", out="close_lag1", keys=("symbol",), order="trade_date"):
    """Previous row's value; where NULL, the series mean of ``value``."""
    whole = Window.partitionBy(*keys)
    return df.withColumn(
        out, F.coalesce(F.lag(value, 1).over(_w(keys, order)), F.avg(value).over(whole))
    )


def chronological_split(df, test_size=0.2, keys=("symbol",), order="trade_date", out="is_test"):
    """Mark the last ceil(test_size * n) rows of each series as test rows."""
    whole = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(whole)
    i = F.row_number().over(_w(keys, order))
    return df.withColumn(out, i > n - F.ceil(F.lit(test_size) * n))


def union_calendar_closes(panel: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Every listed symbol on every day any of them traded; close or NULL.

    The grid (days x symbols) is the result by definition.  It is built by a
    bucketed equi-join so its work spreads over many tasks, and the closes
    arrive by a keyed left join.
    """
    p = panel if symbols is None else panel.where(F.col("symbol").isin(list(symbols)))
    days = p.select(F.col("trade_date").alias("date")).distinct()
    syms = p.select("symbol").distinct()
    grid = pairs(syms, days)
    closes = p.select("symbol", F.col("trade_date").alias("date"), "close")
    return grid.join(closes, ["symbol", "date"], "left").select("date", "symbol", "close")


def naive_forecast_errors(panel: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Per symbol, MAE and RMSE of predicting a test close by the lagged close."""
    s = chronological_split(mean_filled_lag(gap_fill(panel)), test_size)
    t = s.where(F.col("is_test") & F.col("close_filled").isNotNull())
    err = F.col("close_filled") - F.col("close_lag1")
    return t.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def asof_closes(panel: DataFrame, days: DataFrame, symbols: DataFrame) -> DataFrame:
    """For every (symbol, day): the latest non-null close on or before the day.

    ``days`` has a ``day`` column, ``symbols`` a ``symbol`` column.  Query days
    are interleaved with the bars in one per-symbol ordering and each takes the
    last bar seen so far, a backward as-of join without a range join.
    Columns: symbol, day, close_date, close.
    """
    bars = panel.where(F.col("close").isNotNull()).select(
        "symbol",
        F.col("trade_date").alias("d"),
        F.lit(0).alias("kind"),
        F.struct(F.col("trade_date").alias("close_date"), F.col("close")).alias("bar"),
    )
    bars = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    queries = pairs(symbols.select("symbol").distinct(), days.select(F.col("day").alias("d")).distinct()).select(
        "symbol", "d", F.lit(1).alias("kind"), F.lit(None).cast(bars.schema["bar"].dataType).alias("bar")
    )
    w = Window.partitionBy("symbol").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = bars.unionByName(queries).withColumn("last", F.last("bar", ignorenulls=True).over(w))
    return seen.where(F.col("kind") == 1).select(
        "symbol", F.col("d").alias("day"), F.col("last.close_date").alias("close_date"), F.col("last.close").alias("close")
    )


def next_change(panel: DataFrame, days: DataFrame) -> DataFrame:
    """For every (symbol, day): next close after the day minus the last close on
    or before it, NULL when either is missing.  Columns: symbol, day, change."""
    bars = panel.where(F.col("close").isNotNull()).select(
        "symbol", F.col("trade_date").alias("d"), F.lit(0).alias("kind"), F.col("close")
    )
    queries = pairs(bars.select("symbol").distinct(), days.select(F.col("day").alias("d")).distinct()).select(
        "symbol", "d", F.lit(1).alias("kind"), F.lit(None).cast("double").alias("close")
    )
    both = bars.unionByName(queries)
    before = Window.partitionBy("symbol").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("symbol").orderBy(F.col("d").desc(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Bars sort before query days on the same date, so "before" includes a bar
    # on the day itself and "after" (descending, query first) only later bars.
    out = both.withColumn("prev_close", F.last("close", ignorenulls=True).over(before)).withColumn(
        "next_close", F.last("close", ignorenulls=True).over(after)
    )
    return out.where(F.col("kind") == 1).select(
        "symbol",
        F.col("d").alias("day"),
        (F.col("next_close") - F.col("prev_close")).alias("change"),
        F.col("prev_close"),
    )


def article_asof_close(matches: DataFrame, panel: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Attach each symbol's latest current close on or before each match's day.

    Every match of a day meets every symbol.  A day's matches are dealt to as
    many groups as its result fills, each with that day's closes, so that more
    matches or symbols give more tasks and not longer ones.
    """
    syms = panel.select("symbol").distinct()
    if symbols is not None:
        syms = syms.where(F.col("symbol").isin(list(symbols)))
    m = computed_once(matches.select("article_id", "keyword", "day"))
    closes = computed_once(asof_closes(panel, m.select("day").where(F.col("day").isNotNull()), syms))
    sizes = m.groupBy("day").agg(F.count(F.lit(1)).alias("matches")).join(
        closes.groupBy("day").agg(F.count(F.lit(1)).alias("symbols")), "day"
    )
    groups = sizes.select("day", F.ceil(F.col("matches") * F.col("symbols") / F.lit(GROUP_ROWS)).cast("int").alias("groups"))
    tasks = groups.agg(F.sum("groups")).first()[0] or 1
    dealt = m.join(groups, "day", "left").withColumn(
        "group", F.pmod(F.xxhash64("article_id", "keyword"), F.coalesce("groups", F.lit(1))).cast("int")
    )
    copied = closes.join(groups, "day").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    keys = ["day", "group"]
    joined = dealt.drop("groups").repartition(tasks, *keys).join(copied.drop("groups").repartition(tasks, *keys), keys, "left")
    return joined.select("article_id", "keyword", "day", "symbol", "close_date", "close")


def sentiment_close_correlation(summary: DataFrame, panel: DataFrame) -> DataFrame:
    """Per (symbol, keyword): Pearson correlation of daily sentiment with the
    close's change to the next trading day."""
    s = summary.where(F.col("articles") >= 1).select("day", "keyword", "sentiment")
    change = next_change(panel, s.select("day")).where(F.col("change").isNotNull())
    joined = s.join(change, "day")
    g = joined.groupBy("symbol", "keyword").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("sentiment", "change").alias("c"),
        F.var_pop("sentiment").alias("vs"),
        F.var_pop("change").alias("vc"),
    )
    return g.select(
        "symbol",
        "keyword",
        "n",
        F.when((F.col("n") >= 2) & (F.col("vs") > 0) & (F.col("vc") > 0), F.col("c")).alias("corr"),
    )


def keyword_event_moves(matches: DataFrame, panel: DataFrame) -> DataFrame:
    """Per (keyword, symbol): how the close moved to the next trading day after
    days with matched news for the keyword.

    For each keyword day d and symbol, the move is the first close after d
    over the last close on or before d, minus 1.  Columns: keyword, symbol,
    event_days (days with a defined move), mean_move, mean_abs_move.
    """
    days = matches.where(F.col("day").isNotNull()).select("day", "keyword").distinct()
    moves = next_change(panel, days.select("day")).where(F.col("change").isNotNull() & (F.col("prev_close") != 0))
    moves = moves.select("symbol", "day", (F.col("change") / F.col("prev_close")).alias("move"))
    joined = days.join(moves, "day")
    return joined.groupBy("keyword", "symbol").agg(
        F.count(F.lit(1)).alias("event_days"),
        F.avg("move").alias("mean_move"),
        F.avg(F.abs("move")).alias("mean_abs_move"),
    )
