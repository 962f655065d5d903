"""Tables built once per state of their input files and shared by all jobs that need them.

A table is known by its name and by the paths, sizes and times of the files it was built from. Its data are
written first and its entry in the register last, so that a run stopped midway leaves nothing that others would read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.session import job_dir

#: Folders that this process has written for tables and their entries.
_written: list[str] = []


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and modification times of all files under ``paths``; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha256(repr(tuple(files.agg(F.count("*"), F.sum("length"), F.sum(mark)).first())).encode()).hexdigest()[:32]


def _found(spark: SparkSession, entry: str) -> DataFrame | None:
    """The table that an entry names, if both are there."""
    try:
        rows = spark.read.schema("path string").parquet(entry).collect()
        return spark.read.parquet(rows[0]["path"]) if rows else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shared_table(
    spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
) -> DataFrame:
    """The table ``name`` for the present state of the files under ``inputs``.

    ``build`` makes it if no earlier job has written it for the same files. Earlier states stay readable, as results
    may still be read from them; ``remove_shared_tables`` deletes those of this process.
    """
    entry = job_dir(spark, f"register/{name}/{input_state(spark, inputs)}")
    if (known := _found(spark, entry)) is not None:
        return known
    path = job_dir(spark, f"shared/{name}", fresh=True)
    frame = build()
    _written.extend((entry, path))
    if partition_by:
        frame.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        frame.write.parquet(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(entry)
    return spark.read.parquet(path)


def remove_shared_tables(spark: SparkSession) -> int:
    """Delete all shared tables that this process has written, once nothing is read from them any more; returns their number."""
    removed = len(_written) // 2
    while _written:
        path = spark._jvm.org.apache.hadoop.fs.Path(_written[0])
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        del _written[0]
    return removed
