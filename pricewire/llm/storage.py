"""Durable intermediate results and files in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, where one machine holds driver and executors, may
    leave it unset; it then gets a temporary folder of its own.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="pricewire-llm-")
        spark.conf.set("spark.checkpoint.dir", named)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(named)
    return named


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def placed(rows: DataFrame, name: str) -> DataFrame:
    """Add a column that tells rows apart and is the same each time they are read.

    In a stored table it is the row's file and number there, however Spark
    splits the files.  Other rows are numbered and stored once.
    """
    file, row = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    try:
        return rows.withColumn(name, F.struct(file, row))
    except AnalysisException:
        return saved(rows.withColumn(name, F.struct(F.monotonically_increasing_id().alias("row"))))


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder URI under the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Hadoop writes local ones with a single slash."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
