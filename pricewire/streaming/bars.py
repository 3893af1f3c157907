"""The bar feed as a stream: current bars and the price quarantine.

The current bar of each (symbol, trade_date) is a streaming ``max_by``
aggregate kept in the state store; in update mode each micro-batch hands the
sink only the keys it touched, with their new current bar.  The sink appends
those rows to a batch log, and readers take the newest row per key.  An exact
repeat leaves the state as it was, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewire.functions.columns import nan_to_null
from pricewire.operators.bars import BAR_COLUMNS, reject_reason
from pricewire.streaming.batchlog import compact, newest_per_key, read_log, write_batch


def _current(stream: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(c) for c in BAR_COLUMNS]), F.col("received_at"))
    return stream.groupBy("symbol", "trade_date").agg(latest.alias("b")).select(
        "symbol", "trade_date", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS]
    )


def start_bar_upsert(stream: DataFrame, table_root: str, checkpoint: str, quarantine_root: str | None = None, **trigger) -> StreamingQuery:
    """Merge the bar stream into a current-bars table (and optionally keep the
    quarantine of unusable current bars beside it)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Materialize the touched keys once; both logs are written from it.
        changed = batch.select("symbol", "trade_date", *BAR_COLUMNS)
        write_batch(changed.withColumn("close", nan_to_null("close")), table_root, batch_id)
        if quarantine_root is not None:
            write_batch(reject_reason(changed).select("symbol", "trade_date", "received_at", "reason"), quarantine_root, batch_id)

    return (
        _current(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start()
    )


def _newest(log: DataFrame, cols: list[str]) -> DataFrame:
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("received_at", "batch"))
    return log.groupBy("symbol", "trade_date").agg(pick.alias("r")).select(
        "symbol", "trade_date", *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def current_bars_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored current-bars table: newest logged row per key."""
    log = read_log(spark, table_root)
    return _newest(log, BAR_COLUMNS).select("symbol", "trade_date", *BAR_COLUMNS)


def quarantine_table(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Current quarantine: keys whose newest logged reason is not NULL."""
    log = read_log(spark, quarantine_root)
    return _newest(log, ["reason"]).where(F.col("reason").isNotNull())


def compact_bar_tables(spark: SparkSession, table_root: str, quarantine_root: str | None = None) -> None:
    """Fold the current-bars log (and the quarantine log) into snapshots that
    keep the newest row per key; later reads start from them."""
    keys = ["symbol", "trade_date"]
    compact(spark, table_root, newest_per_key(keys, ["received_at"], BAR_COLUMNS))
    if quarantine_root is not None:
        compact(spark, quarantine_root, newest_per_key(keys, ["received_at"], ["reason"]))
