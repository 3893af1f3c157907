"""Session helpers: checkpoint folder and time conversions that never depend on
the session time zone."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_UTC = _dt.timezone.utc


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session, where one machine holds driver and executors, may
    leave it unset; it then gets a private folder, recorded in the session so
    that later calls and ``DataFrame.checkpoint`` agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="pricewire-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def computed_once(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared folder, for results that several outputs are derived from."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for tables a job writes for itself."""
    return os.path.join(checkpoint_dir(spark), *parts)


def to_utc(ts) -> _dt.datetime:
    """Read a timestamp argument (datetime, date or ISO text) as UTC."""
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if isinstance(ts, _dt.date) and not isinstance(ts, _dt.datetime):
        ts = _dt.datetime(ts.year, ts.month, ts.day)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_UTC)
    return ts.astimezone(_UTC)


def lookback_first_day(as_of, days: int) -> _dt.date:
    """First date kept by a look-back of ``days`` ending at ``as_of``.

    A quote dated ``d`` (midnight UTC) is in the window when
    ``d >= as_of - days``.  Rounding the cutoff up to a whole day on the
    driver turns that into a plain date comparison that reaches the scan.
    """
    cutoff = to_utc(as_of) - _dt.timedelta(days=days)
    first = cutoff.date()
    if cutoff != _dt.datetime(first.year, first.month, first.day, tzinfo=_UTC):
        first = first + _dt.timedelta(days=1)
    return first
