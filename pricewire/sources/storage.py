"""Stored tables written by the jobs: replace, version and read back.

``write_table`` and ``read_table`` are the plain overwrite-and-read pair.
``write_version`` and ``read_latest`` keep every replacement of a table as a
new folder ``version=N-ID`` so that a reader never sees a half-written table: a
version only counts once Spark's commit wrote its ``_SUCCESS`` marker, and a
stopped write leaves the previous version current.  ``ID`` belongs to one write
alone, so jobs may replace the same table at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Replace the stored table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table back; ``schema`` pins types when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _number(version: str) -> int:
    return int(version.split("-")[0])


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions under ``root`` whose write committed, the newest last."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(name.split("=", 1)[1])
    return sorted(out, key=lambda version: (_number(version), version))


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; return it."""
    versions = committed_versions(df.sparkSession, root)
    version = f"{_number(versions[-1]) + 1 if versions else 1}-{uuid.uuid4().hex}"
    df.write.parquet(f"{root.rstrip('/')}/version={version}")
    return version


def read_version(spark: SparkSession, root: str, version: str, schema=None) -> DataFrame:
    """Read one version of the table at ``root``."""
    return read_table(spark, f"{root.rstrip('/')}/version={version}", schema)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the newest committed version of the table at ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, versions[-1], schema)


def new_run() -> str:
    """A name for a run that adds to stored results; they count once ``commit_run`` has recorded it."""
    return uuid.uuid4().hex


def commit_run(spark: SparkSession, root: str, run: str, parts: list[str]) -> None:
    """Record that ``run`` has written all of ``parts``."""
    spark.createDataFrame([(run, p) for p in parts], "run string, part string").coalesce(1).write.mode("append").parquet(f"{root}/done")


def committed_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The run that wrote each part recorded so far."""
    if not path_exists(spark, f"{root}/done"):
        return {}
    return {r["part"]: r["run"] for r in spark.read.schema("run string, part string").parquet(f"{root}/done").collect()}
