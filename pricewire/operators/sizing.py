"""Spreading work evenly: grids built over many tasks, and scans with too few partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def pairs(left: DataFrame, right: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every combination of ``left`` and ``right`` rows, spread over buckets.

    Used where the result is by definition a grid (every symbol on every
    calendar day).  ``right`` rows are hashed into ``buckets`` and each ``left``
    row is copied once per bucket, so the grid is built by an equi-join whose
    work splits evenly over ``buckets`` tasks instead of one.
    """
    spark = left.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    r = right.withColumn("_bucket", F.pmod(F.xxhash64(*right.columns), F.lit(buckets)).cast("int"))
    lft = left.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return lft.join(r, "_bucket").drop("_bucket")


def spread(scan: DataFrame) -> DataFrame:
    """Spread a table scan over all cores before CPU-heavy per-row work.

    A scan of a few large files can yield fewer partitions than the cluster
    has cores; then one round-robin repartition lets text scoring and matching
    use every core.  A scan of many files already has enough partitions and is
    returned as it is, with no shuffle.  Pass a plain scan (no shuffle in its
    plan), so that reading its partition count only plans it.
    """
    target = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(target) if scan.rdd.getNumPartitions() < target else scan
