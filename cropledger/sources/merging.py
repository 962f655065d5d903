"""Current facts kept as partitions by domain and year, of which a merge rewrites only those that change.

A version is a list of partitions, each with the folder that holds it. A merge writes changed partitions to new folders
and then a new list. Readers keep the list they started with, and none of its files is ever touched.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.sources.staging import FACT_COLUMNS, FACT_KEY, tie_fields
from cropledger.sources.tables import SCHEMAS

#: A partition's domain and year.
Partition = tuple[str, int]
PARTS = ("domain_code", "year")
VERSION = "domain_code string, year int, folder string"
CHANGES = "domain_code string, year int, arrived bigint, added bigint, replaced bigint, facts bigint"


def write_partitions(facts: DataFrame, path: str) -> dict[Partition, str]:
    """Write facts by domain and year to a new folder; returns the folder of every partition. There are a few hundred."""
    facts.hint("rebalance", *PARTS).write.partitionBy(*PARTS).parquet(path)
    found = facts.sparkSession.read.schema(SCHEMAS["domain_facts"]).parquet(path).select(*PARTS).distinct().collect()
    return {(r["domain_code"], r["year"]): path for r in found}


def listed(spark: SparkSession, version: Mapping[Partition, str]) -> DataFrame:
    """A version as a table, one row per partition."""
    return spark.createDataFrame([(d, y, path) for (d, y), path in version.items()], VERSION)


def version_of(rows: DataFrame) -> dict[Partition, str]:
    return {(r["domain_code"], r["year"]): r["folder"] for r in rows.collect()}


def read_partitions(spark: SparkSession, version: Mapping[Partition, str]) -> DataFrame:
    """The facts of a version, or of some of its partitions."""
    rows = spark.createDataFrame([], SCHEMAS["domain_facts"])
    for path in sorted({*version.values()}):
        by_domain: dict[str, list[int]] = {}
        for (domain, year), held in version.items():
            if held == path:
                by_domain.setdefault(domain, []).append(year)
        wanted = F.lit(False)
        for domain, years in by_domain.items():
            wanted = wanted | ((F.col("domain_code") == domain) & F.col("year").isin(years))
        rows = rows.unionByName(spark.read.schema(SCHEMAS["domain_facts"]).parquet(path).filter(wanted))
    return rows.select(*FACT_COLUMNS)


def merge_arrivals(
    spark: SparkSession, version: Mapping[Partition, str], arrivals: DataFrame, folder: str
) -> tuple[dict[Partition, str], DataFrame]:
    """Merge valid ``arrivals`` into a version; returns the new version and what changed per partition.

    Only partitions with arrivals are read, and only those with added or replaced facts are written, to a new place under
    ``folder``. An arrival that loses to the stored row, or equals it, changes nothing.
    """
    arrivals = arrivals.select(*FACT_COLUMNS).distinct()
    arrived = arrivals.groupBy(*PARTS).agg(F.count("*").alias("arrived"))
    touched = {(r["domain_code"], r["year"]) for r in arrived.select(*PARTS).collect()}
    if not touched:
        return dict(version), spark.createDataFrame([], CHANGES)

    stored = read_partitions(spark, {part: path for part, path in version.items() if part in touched})
    # The same order of preference among revisions as when all facts are staged at once.
    row = F.struct("release", "loaded_at", "value", *tie_fields(FACT_KEY, FACT_COLUMNS))
    both = stored.withColumn("_stored", F.lit(True)).unionByName(arrivals.withColumn("_stored", F.lit(False)))
    merged = both.groupBy(*FACT_KEY).agg(F.max(row).alias("_w"), F.max(F.when(F.col("_stored"), row)).alias("_old"))
    path = os.path.join(folder, "merged")
    merged.write.parquet(path)
    merged = spark.read.parquet(path)
    counts = merged.groupBy(*PARTS).agg(
        F.count_if(F.col("_old").isNull()).alias("added"),
        F.count_if(F.col("_old").isNotNull() & (F.col("_w") != F.col("_old"))).alias("replaced"),
        F.count("*").alias("facts"),
    )
    changes = arrived.join(counts, [*PARTS]).select(*PARTS, "arrived", "added", "replaced", "facts")
    changes.write.parquet(os.path.join(folder, "changes"))
    changes = spark.read.schema(CHANGES).parquet(os.path.join(folder, "changes"))

    changed = changes.filter("added + replaced > 0").select(*PARTS)
    facts = merged.select(*[F.col(c) if c in FACT_KEY else F.col(f"_w.{c}").alias(c) for c in FACT_COLUMNS])
    new = write_partitions(facts.join(F.broadcast(changed), [*PARTS], "left_semi"), os.path.join(folder, "facts"))
    return {**version, **new}, changes
