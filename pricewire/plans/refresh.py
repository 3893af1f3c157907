"""Stored-table maintenance: quote history merges, feature-table refreshes and
as-of backfills."""

from __future__ import annotations

import datetime as _dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewire.functions.sentiment import Scorer
from pricewire.operators import quotes
from pricewire.plans import model_data, observations
from pricewire.session import lookback_first_day
from pricewire.sources import storage
from pricewire.streaming.batchlog import compact, read_log, unchanged, write_batch

QUOTE_COLUMNS = ["open", "high", "low", "close", "volume"]


def merge_quote_pages(batch: DataFrame, root: str, batch_id: int) -> int:
    """Merge one batch of stored pages into the kept quote history at ``root``.

    Pages already merged (their page_id is in the log) are skipped, so a
    restart never processes a page twice.  Parsed rows (no look-back) go to
    ``root/quotes``, rejected rows with their reason to ``root/rejects``, and
    the merged page ids to ``root/pages``; each batch writes only its own log
    folder.  Returns the number of new pages.
    """
    spark = batch.sparkSession
    done = read_log(spark, f"{root}/pages")
    new = batch if done is None else batch.join(done.select("page_id"), "page_id", "left_anti")
    new = new.persist()
    n = new.count()
    if n:
        rows = quotes.classify_ohlcv(quotes.dated_rows(new, None, None)).persist()
        write_batch(quotes.ohlcv_quotes(rows), f"{root}/quotes", batch_id)
        write_batch(rows.where(F.col("reason").isNotNull()).select("page_id", "row_pos", "symbol", "date", "reason"), f"{root}/rejects", batch_id)
        write_batch(new.select("page_id"), f"{root}/pages", batch_id)
        rows.unpersist()
    new.unpersist()
    return n


def quote_history(spark: SparkSession, root: str) -> DataFrame:
    """The kept history: per (symbol, date) the row of the highest page_id,
    then the earliest row within that page."""
    log = read_log(spark, f"{root}/quotes")
    return quotes.one_per_day(log, QUOTE_COLUMNS).select("symbol", "date", *QUOTE_COLUMNS, "page_id")


def _history_merge(log: DataFrame) -> DataFrame:
    # Per (symbol, date) the row quote_history would pick, with all log columns.
    cols = [c for c in log.columns if c not in ("symbol", "date")]
    pick = F.struct(F.col("page_id"), (-F.col("row_pos")).alias("neg_pos"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), pick)
    return log.groupBy("symbol", "date").agg(best.alias("b")).select("symbol", "date", *[F.col(f"b.{c}").alias(c) for c in cols])


def compact_quote_history(spark: SparkSession, root: str) -> None:
    """Fold the merged-page logs into snapshots: the quote log keeps one row
    per (symbol, date), the page and reject logs are rewritten as they are."""
    compact(spark, f"{root}/quotes", _history_merge)
    compact(spark, f"{root}/pages", unchanged)
    compact(spark, f"{root}/rejects", unchanged)


def made_of(pages, resp, scorer: Scorer, stock: str, gold: str, as_of, days: int) -> str:
    """Text that tells apart the inputs and parameters of a feature table."""
    p = pages.agg(F.count(F.lit(1)), F.max("page_id"), F.bit_xor(F.xxhash64("page_id", "fetched_at"))).first()
    r = resp.agg(F.count(F.lit(1)), F.max("requested_at"), F.bit_xor(F.xxhash64("response_id", "requested_at"))).first()
    return json.dumps([*p, *r, scorer.digest, stock, gold, as_of, days], default=str)


def refresh_model_data(pages, resp, scorer: Scorer, stock: str, gold: str, as_of, root: str, days: int = 30) -> bool:
    """Bring the stored feature table up to date with everything stored so far.

    Pages are parsed and articles scored the first time they are seen; what
    they hold is kept beside the table, and the table is built from that.  It
    is replaced in one step: the stored table is the newest committed
    version folder, so a stop during a refresh leaves the previous one
    whole.  When the recorded inputs and parameters equal the current ones
    nothing is written.  Returns True when a new version was written.
    """
    spark = pages.sparkSession
    inputs = made_of(pages, resp, scorer, stock, gold, as_of, days)
    versions = storage.committed_versions(spark, f"{root}/inputs")
    if versions:
        last = storage.read_table(spark, f"{root}/inputs/version={versions[-1]}").first()[0]
        if last == inputs and storage.committed_versions(spark, f"{root}/table"):
            return False
    known = f"{root}/known-{hashlib.sha256(json.dumps([stock, gold, scorer.digest]).encode()).hexdigest()[:16]}"
    prices, measures = observations.known_so_far(pages, resp, scorer, stock, gold, known)
    first, (lo, hi) = lookback_first_day(as_of, days), model_data.news_window(as_of, days)
    prices, measures = prices.where(F.col("oldest") >= F.lit(first)), measures.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    tables = observations.feature_tables(*(o.withColumn("as_of", F.lit(0)) for o in (prices, measures)))
    storage.write_version(tables.drop("as_of"), f"{root}/table")
    storage.write_version(spark.createDataFrame([(inputs,)], "made_of string"), f"{root}/inputs")
    return True


def stored_model_data(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_latest(spark, f"{root}/table")


def as_of_backfill(pages, resp, scorer: Scorer, stock: str, gold: str, first, last, root: str, days: int = 30) -> DataFrame:
    """model_data as each daily run from ``first`` to ``last`` would have stored it.

    Day d sees pages fetched and responses requested before d + 1 day.  Pages
    are parsed and articles scored once for all days: each row holds from the
    day it was stored until it leaves the look-back, and joins the tables of
    those days.  Every day is stored as a partition ``as_of=d`` of its own.
    Days stored before are read, not built again.  Runs with other symbols,
    days or lexicon have partitions of their own.
    """
    spark = pages.sparkSession
    settings = json.dumps([stock, gold, days, scorer.digest])
    root = f"{root}/{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
    asked = [first + _dt.timedelta(days=n) for n in range((last - first).days + 1)]
    stored = storage.committed_parts(spark, root)
    missing = [d for d in asked if d.isoformat() not in stored]
    if missing:
        end = _dt.datetime.combine(missing[-1] + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
        prices = observations.price_rows(pages.where(F.col("fetched_at") < F.lit(end)), stock, gold)
        measures = observations.news_rows(resp.where(F.col("requested_at") < F.lit(end)), scorer)
        prices = observations.on_days(prices, F.col("seen"), F.date_add("oldest", days), missing)
        measures = observations.on_days(measures, F.greatest("seen", "date"), F.date_add("date", days), missing)
        run = storage.new_run()
        tables = observations.feature_tables(prices, measures)
        tables.write.partitionBy("as_of").parquet(f"{root}/tables/run={run}")
        storage.commit_run(spark, root, run, [d.isoformat() for d in missing])
        stored = storage.committed_parts(spark, root)
    runs = sorted({stored[d.isoformat()] for d in asked})
    out = spark.read.schema(observations.TABLE_SCHEMA).parquet(f"{root}/tables")
    return out.where(F.col("run").isin(runs) & F.col("as_of").between(F.lit(first), F.lit(last))).drop("run").select("as_of", *model_data.MODEL_COLUMNS)
