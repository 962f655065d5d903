"""Streaming ingest of domain facts: keyed upserts of the current table and arrival monitoring.

Both jobs are Structured Streaming queries over the fact files with a checkpoint
in the shared folder, so a stopped job resumes where it left off. Results never
depend on arrival order or batch sizes: the current value of a fact is a max
over its revisions (commutative and idempotent), and the counters are sums.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.session import job_dir
from cropledger.sources import staging as stg
from cropledger.sources.tables import SCHEMAS, read_table, table_path

_RANK = ("release", "loaded_at", "value")
#: New files that one micro-batch takes at most.
FILES_PER_BATCH = 256


def _job(spark: SparkSession, name: str, root: str) -> str:
    """A fixed folder per job and input, so a rerun resumes from its own checkpoint."""
    named = root if "://" in root else os.path.abspath(root)
    tag = hashlib.sha1(named.encode()).hexdigest()[:12]
    return job_dir(spark, os.path.join(name, tag))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def _stream(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    """The fact files as a stream: a folder of files, or one file picked from its folder by name."""
    path = table_path(root, "domain_facts")
    reader = spark.readStream.schema(SCHEMAS["domain_facts"]).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stream_fact_upserts(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the fact files into the keyed current table and the quarantine; return the current table.

    Each micro-batch finds the winning revision of its own valid facts (``max``
    over (release, loaded_at, value, ...)) and writes them per batch id,
    overwriting on replay, so a restart neither loses nor doubles a batch and the
    stream keeps no state. The current table takes the same max over all batches,
    in a new folder per run, so results of earlier runs stay readable.
    Invalid rows are appended to the quarantine by a file sink, exactly once.
    """
    base = _job(spark, "fact_stream", root)
    catalog = read_table(spark, root, "catalog")
    codes = F.broadcast(catalog.select(F.col("dataset_code").alias("_code")).distinct())
    raw = _stream(spark, root, files_per_batch)
    classified = raw.join(codes, raw["domain_code"] == codes["_code"], "left").select(
        *stg.FACT_COLUMNS, stg.fact_reason(F.col("_code").isNotNull()).alias("reason")
    )
    bad = (
        classified.filter(F.col("reason").isNotNull())
        .writeStream.format("parquet")
        .option("path", os.path.join(base, "quarantine"))
        .option("checkpointLocation", os.path.join(base, "_ckpt_quarantine"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    rest = stg.tie_fields(stg.FACT_KEY, stg.FACT_COLUMNS)
    updates = os.path.join(base, "updates")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        winner = batch.groupBy(*stg.FACT_KEY).agg(F.max(F.struct(*_RANK, *rest)).alias("_w"))
        winner.write.mode("overwrite").parquet(os.path.join(updates, f"batch={batch_id}"))

    good = (
        classified.filter(F.col("reason").isNull())
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(base, "_ckpt_upserts"))
        .trigger(availableNow=True)
        .start()
    )
    bad.awaitTermination()
    good.awaitTermination()
    emitted = spark.read.parquet(updates)
    current = emitted.groupBy(*stg.FACT_KEY).agg(F.max("_w").alias("_w")).select(
        *[F.col(c) if c in stg.FACT_KEY else F.col(f"_w.{c}").alias(c) for c in stg.FACT_COLUMNS]
    )
    path = job_dir(spark, "streamed_facts", fresh=True)
    current.hint("rebalance", "domain_code", "year").write.partitionBy("domain_code", "year").parquet(path)
    return spark.read.schema(SCHEMAS["domain_facts"]).parquet(path).select(*stg.FACT_COLUMNS)


def stream_late_arrivals(
    spark: SparkSession, root: str, late_days: int = 30, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Rows per domain and arrival day, with late rows (loaded over ``late_days`` after release) and repeats.

    Each micro-batch counts its distinct rows and writes the counts per batch id,
    so the stream keeps no state. The daily report adds up every row's counts
    (repeats are exact copies, so they share domain and day).
    """
    base = _job(spark, "arrival_stream", root)
    updates = os.path.join(base, "updates")

    def emit(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*stg.FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        counted.write.mode("overwrite").parquet(os.path.join(updates, f"batch={batch_id}"))

    q = (
        _stream(spark, root, files_per_batch)
        .writeStream.foreachBatch(emit)
        .option("checkpointLocation", os.path.join(base, "_ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    rows = spark.read.parquet(updates).groupBy(*stg.FACT_COLUMNS).agg(F.sum("copies").alias("copies"))
    deadline = F.col("release").cast("timestamp") + F.make_dt_interval(F.lit(late_days))
    return rows.groupBy("domain_code", F.to_date("loaded_at").alias("day")).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("loaded_at") > deadline, F.col("copies")).otherwise(F.lit(0))).cast("bigint").alias("late"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
    )
