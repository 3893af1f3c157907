"""Quotes from stored history pages.

A stored page is one row holding the page's html.  Everything up to the
per-day de-duplication works inside that row: the history table, its rows and
cells are pulled out with regular expressions into arrays, and the early-stop
rule is an array search.  So parsing is a narrow map over the page scan with no
shuffle, however many pages a symbol has; only the (symbol, date)
de-duplication and the per-symbol means shuffle, on small per-day rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.columns import (
    clean_text,
    grouped_integer,
    grouped_number,
    is_integer,
    is_number,
    quote_date,
)
from pricewire.session import lookback_first_day

HISTORY_TABLE = r'(?is)<table\b[^>]*\bclass\s*=\s*"[^"]*\bhistory\b[^"]*"[^>]*>(.*?)</table>'
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
DATA_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"

OHLCV_CELLS = 7
CLOSE_CELLS = 5


def _row_cells(rows: Column) -> Column:
    return F.transform(
        rows,
        lambda r: F.transform(F.regexp_extract_all(r, F.lit(DATA_CELL), F.lit(1)), clean_text),
    )


def ok_pages(pages: DataFrame, *kept: str) -> DataFrame:
    """Status-200 pages with the array of their history table rows' cells, and the columns named in ``kept``."""
    table = F.regexp_extract(F.col("html"), HISTORY_TABLE, 1)
    return (
        pages.where(F.col("http_status") == 200)
        .where(F.col("html").rlike(HISTORY_TABLE))
        .select(
            "page_id",
            "symbol",
            *kept,
            _row_cells(F.regexp_extract_all(table, F.lit(TABLE_ROW), F.lit(1))).alias("rows"),
        )
    )


def quote_table_cells(pages: DataFrame) -> DataFrame:
    """Every history-table row of each good page as cleaned cell texts.

    ``row_pos`` is the 0-based row position with the header included; a header
    of ``th`` cells gives an empty list.
    """
    return ok_pages(pages).select(
        "page_id", F.posexplode("rows").alias("row_pos", "cells")
    ).select("page_id", F.col("row_pos").cast("int"), "cells")


def dated_rows(pages: DataFrame, as_of=None, days: int | None = 30, *kept: str) -> DataFrame:
    """History rows with a valid cell-0 date, after the look-back and stop rules.

    Within a page, in row order, the first dated row older than the cutoff
    ends the page, as a scan that stops early would.  With ``days=None`` there
    is no look-back and no stop.  Columns: page_id, symbol, those of the page
    named in ``kept``, row_pos, date, cells.
    """
    base = ok_pages(pages, *kept).withColumn(
        "dates", F.transform("rows", lambda cs: quote_date(F.get(cs, 0)))
    )
    if days is not None and as_of is not None:
        first = F.lit(lookback_first_day(as_of, days))
        base = base.withColumn(
            "stop", F.array_position(F.transform("dates", lambda d: d < first), True)
        )
    else:
        base = base.withColumn("stop", F.lit(0).cast("long"))
    exploded = base.select(
        "page_id",
        "symbol",
        *kept,
        "stop",
        F.posexplode(F.arrays_zip(F.col("rows").alias("cells"), F.col("dates").alias("date"))).alias(
            "row_pos", "r"
        ),
    )
    dated = exploded.where(F.col("r.date").isNotNull()).where(
        (F.col("stop") == 0) | (F.col("row_pos") < F.col("stop") - 1)
    )
    return dated.select(
        "page_id",
        "symbol",
        *kept,
        F.col("row_pos").cast("int"),
        F.col("r.date").alias("date"),
        F.col("r.cells").alias("cells"),
    )


def stale_row_cutoff(pages: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Dated rows kept by the early-stop scan: (page_id, row_pos, date)."""
    return dated_rows(pages, as_of, days).select("page_id", "row_pos", "date")


def _ohlcv_reason(cells: Column) -> Column:
    numeric = is_number(F.get(cells, 1))
    for i in (2, 3, 4):
        numeric = numeric & is_number(F.get(cells, i))
    numeric = numeric & is_integer(F.get(cells, 6))
    return F.when(F.size(cells) < OHLCV_CELLS, F.lit("cells")).when(~numeric, F.lit("number"))


def classify_ohlcv(rows: DataFrame) -> DataFrame:
    """Dated rows with a reject ``reason`` (NULL when the row is a quote)."""
    return rows.withColumn("reason", _ohlcv_reason(F.col("cells")))


def ohlcv_quotes(rows: DataFrame) -> DataFrame:
    """Typed OHLCV from accepted rows: cells 0-4 and 6; cell 5 is skipped."""
    c = F.col("cells")
    return rows.where(F.col("reason").isNull()).select(
        "page_id",
        "symbol",
        "row_pos",
        "date",
        grouped_number(F.get(c, 1)).alias("open"),
        grouped_number(F.get(c, 2)).alias("high"),
        grouped_number(F.get(c, 3)).alias("low"),
        grouped_number(F.get(c, 4)).alias("close"),
        grouped_integer(F.get(c, 6)).alias("volume"),
    )


def close_quotes(rows: DataFrame) -> DataFrame:
    """Close-only quotes: rows of 5+ cells whose cell 4 is a number."""
    c = F.col("cells")
    return rows.where((F.size(c) >= CLOSE_CELLS) & is_number(F.get(c, 4))).select(
        "page_id", "symbol", "row_pos", "date", grouped_number(F.get(c, 4)).alias("close")
    )


def one_per_day(quotes: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per (symbol, date): highest page_id, then earliest row, wins.

    A keyed aggregate with ``max_by`` combines partially before the shuffle,
    so a symbol with many repeated pages sends one row per day per task.
    """
    pick = F.struct(F.col("page_id"), (-F.col("row_pos")).alias("neg_pos"))
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols + ["page_id"]]), pick)
    return quotes.groupBy("symbol", "date").agg(best.alias("b")).select(
        "symbol", "date", *[F.col(f"b.{c}").alias(c) for c in value_cols + ["page_id"]]
    )


def strict_means(df: DataFrame, value: str, sizes=(7, 14), keys=("symbol",), order="date") -> DataFrame:
    """Mean of ``value`` over the last n rows, NULL until n non-null values exist."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df
    for n in sizes:
        frame = w.rowsBetween(1 - n, 0)
        out = out.withColumn(
            f"mean_{n}", F.when(F.count(value).over(frame) >= n, F.avg(value).over(frame))
        )
    return out


def stock_quotes(rows: DataFrame) -> DataFrame:
    """One quote per symbol and date from classified rows, with strict 7- and 14-row means of the close."""
    daily = one_per_day(ohlcv_quotes(rows), ["open", "high", "low", "close", "volume"]).drop("page_id")
    return strict_means(daily, "close").select(
        "symbol", "date", "open", "high", "low", "close", "volume", "mean_7", "mean_14"
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Classified rows that are no quotes, with the reason."""
    return rows.where(F.col("reason").isNotNull()).select("page_id", "row_pos", "symbol", "date", "reason")


def stock_history_ingest(pages: DataFrame, as_of, days: int = 30) -> DataFrame:
    return stock_quotes(classify_ohlcv(dated_rows(pages, as_of, days)))


def quote_rejects(pages: DataFrame, as_of, days: int = 30) -> DataFrame:
    return rejected_rows(classify_ohlcv(dated_rows(pages, as_of, days)))


def close_history_ingest(pages: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Close-only form: one (symbol, date, close) per day in the look-back."""
    rows = close_quotes(dated_rows(pages, as_of, days))
    return one_per_day(rows, ["close"]).select("symbol", "date", "close")


def quote_page_conflicts(pages: DataFrame) -> DataFrame:
    """Symbol-days whose accepted rows carry more than one distinct close."""
    q = ohlcv_quotes(classify_ohlcv(dated_rows(pages, None, None)))
    return (
        q.groupBy("symbol", "date")
        .agg(
            F.count_distinct("page_id").alias("n_pages"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("min_close") != F.col("max_close"))
    )


def page_fetch_report(pages: DataFrame) -> DataFrame:
    """Per symbol: pages, failed fetches, pages without a history table, and
    the usable quote days over the whole history."""
    per_page = pages.select(
        "symbol",
        "page_id",
        (F.col("http_status") != 200).alias("failed"),
        ((F.col("http_status") == 200) & ~F.coalesce(F.col("html").rlike(HISTORY_TABLE), F.lit(False))).alias(
            "no_table"
        ),
    )
    counts = per_page.groupBy("symbol").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_if("failed").alias("failed"),
        F.count_if("no_table").alias("no_table"),
    )
    quotes = (
        ohlcv_quotes(classify_ohlcv(dated_rows(pages, None, None)))
        .groupBy("symbol")
        .agg(
            F.count_distinct("date").alias("quotes"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return counts.join(quotes, "symbol", "left").select(
        "symbol",
        "pages",
        "failed",
        "no_table",
        F.coalesce("quotes", F.lit(0)).alias("quotes"),
        "first_date",
        "last_date",
    )
