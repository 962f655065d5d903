"""Intermediate tables written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cropledger.session import job_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new folder and read it back.

    The written table cuts the lineage, so a lost executor never repeats the work before it, and
    its known size lets Spark choose between broadcasting and shuffling it.
    """
    spark = frame.sparkSession
    path = job_dir(spark, f"llm/{name}", fresh=True)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
