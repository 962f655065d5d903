"""Jobs that land raw statistics: validate, quarantine, keep the latest revision, profile."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.plans.context import Sources
from cropledger.session import job_dir
from cropledger.sources import merging as mrg
from cropledger.sources import staging as stg
from cropledger.sources.register import shared_table
from cropledger.sources.tables import SCHEMAS, table_path

QUARANTINE_SCHEMA = SCHEMAS["domain_facts"] + ", reason string"
REPORT_QUARANTINE_SCHEMA = SCHEMAS["trade_matrix"] + ", reason string"


def stage_domain_facts(spark: SparkSession, root: str) -> DataFrame:
    """Write the current facts (partitioned by domain and year) and their quarantine; read them back.

    Every run writes both tables to a new folder, so a rerun after a stop leaves no
    duplicates, the two stay in step, and results of earlier runs remain readable.
    """
    src = Sources(spark, root)
    raw, catalog = src.table("domain_facts"), src.table("catalog")
    out = job_dir(spark, "current_facts", fresh=True)
    cur, _ = stg.write_current(
        stg.current_facts(raw, catalog),
        stg.quarantine_facts(raw, catalog),
        out,
        ("domain_code", "year"),
    )
    return spark.read.schema(SCHEMAS["domain_facts"]).parquet(cur).select(*stg.FACT_COLUMNS)


def refresh_current_facts(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Merge the rows loaded since a time into the stored current facts; one row per domain and year with arrivals.

    ``since`` defaults to midnight UTC of the newest release. The facts as they stood before are shared by later runs over
    the same files. Invalid arrivals go to a quarantine table. Without arrivals nothing is written.
    """
    src = Sources(spark, root)
    raw, catalog = src.table("domain_facts"), src.table("catalog")
    if since is None:
        newest = raw.agg(F.max("release")).first()[0]
        since = dt.datetime.combine(newest, dt.time(), dt.UTC) if newest else dt.datetime.now(dt.UTC)
    new = F.coalesce(F.col("loaded_at") >= F.lit(since), F.lit(False))
    def store() -> DataFrame:
        facts = stg.current_facts(raw.filter(~new), catalog)
        return mrg.listed(spark, mrg.write_partitions(facts, job_dir(spark, "stored_facts", fresh=True)))

    inputs = [table_path(root, t) for t in ("domain_facts", "catalog")]
    stored = mrg.version_of(shared_table(spark, f"facts_before_{since:%Y%m%dT%H%M%S%f}", inputs, store))
    arrivals = raw.filter(new)
    if arrivals.isEmpty():
        return spark.createDataFrame([], mrg.CHANGES)
    folder = job_dir(spark, "refreshed_facts", fresh=True)
    stg.quarantine_facts(arrivals, catalog).write.parquet(os.path.join(folder, "quarantine"))
    merged, changes = mrg.merge_arrivals(spark, stored, stg.valid_facts(arrivals, catalog), folder)
    mrg.listed(spark, merged).coalesce(1).write.parquet(os.path.join(folder, "version"))
    return changes


def quarantine_invalid_facts(spark: SparkSession, root: str) -> DataFrame:
    """Invalid raw domain rows with the first rule each breaks, as written beside the current facts."""
    src = Sources(spark, root)
    raw, catalog = src.table("domain_facts"), src.table("catalog")
    out = job_dir(spark, "current_facts", fresh=True)
    _, bad = stg.write_current(
        stg.current_facts(raw, catalog),
        stg.quarantine_facts(raw, catalog),
        out,
        ("domain_code", "year"),
    )
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(bad)


def stage_trade_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the current trade reports (partitioned by year) and their quarantine; read them back."""
    raw = Sources(spark, root).table("trade_matrix")
    out = job_dir(spark, "current_reports", fresh=True)
    cur, _ = stg.write_current(
        stg.current_reports(raw), stg.quarantine_reports(raw), out, ("year",)
    )
    return spark.read.schema(SCHEMAS["trade_matrix"]).parquet(cur).select(*stg.REPORT_COLUMNS)


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Facts added or changed by the newest release against the one before it.

    Both states come from one grouped aggregate: the winning revision over all
    rows, and over the rows of releases up to the previous one. The two release
    dates are the only values read to the driver.
    """
    src = Sources(spark, root)
    valid = stg.valid_facts(src.table("domain_facts"), src.table("catalog"))
    releases = [r[0] for r in valid.select("release").distinct().orderBy(F.col("release").desc()).limit(2).collect()]
    keys = list(stg.FACT_KEY)
    cols = ["domain_code", "area_code", "item_code", "element_code", "year", "change", "old_value", "new_value"]
    if not releases:
        return spark.createDataFrame([], valid.select(*keys).schema).select(
            *keys, F.lit(None).cast("string").alias("change"),
            F.lit(None).cast("double").alias("old_value"), F.lit(None).cast("double").alias("new_value"),
        )
    r0 = releases[1] if len(releases) > 1 else None
    state = F.struct("release", "loaded_at", "value", "unit", "flag")
    before = F.when(F.col("release") <= F.lit(r0), state) if r0 is not None else F.when(F.lit(False), state)
    agg = valid.groupBy(*keys).agg(F.max(state).alias("_n"), F.max(before).alias("_o"))
    differs = ~(
        F.col("_n.value").eqNullSafe(F.col("_o.value"))
        & F.col("_n.unit").eqNullSafe(F.col("_o.unit"))
        & F.col("_n.flag").eqNullSafe(F.col("_o.flag"))
    )
    change = F.when(F.col("_o").isNull(), F.lit("added")).when(differs, F.lit("changed"))
    return (
        agg.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(
            *keys,
            "change",
            F.col("_o.value").alias("old_value"),
            F.col("_n.value").alias("new_value"),
        )
        .select(*cols)
    )


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Catalog update dates against the newest rows loaded per dataset; stale when the catalog is newer."""
    src = Sources(spark, root)
    loaded = src.table("domain_facts").select(F.col("domain_code").alias("dataset_code"), "loaded_at").unionByName(
        src.table("trade_matrix").select(F.lit("TM").alias("dataset_code"), "loaded_at")
    )
    per = loaded.groupBy("dataset_code").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded")
    )
    cat = src.table("catalog").select("dataset_code", "date_update")
    out = cat.join(per, "dataset_code", "left")
    stale = F.col("last_loaded").isNull() | (F.col("date_update") > F.to_date("last_loaded"))
    return out.select(
        "dataset_code",
        "date_update",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "last_loaded",
        F.coalesce(stale, F.lit(False)).alias("stale"),
    )


def dataset_update_log(spark: SparkSession, root: str) -> DataFrame:
    """Coverage profile of every domain of the current facts, with its catalog name and date."""
    src = Sources(spark, root)
    cf = src.current_facts
    prof = cf.groupBy("domain_code").agg(
        F.countDistinct("area_code").alias("n_areas"),
        F.countDistinct("item_code").alias("n_items"),
        F.countDistinct("year").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("area_code", "item_code", "element_code").alias("_series"),
        F.count("value").alias("_filled"),
    )
    cells = F.col("_series") * F.col("n_years")
    pct = F.bround(F.lit(100.0) * (cells - F.col("_filled")) / cells, 1)
    cat = src.table("catalog").select("dataset_code", "dataset_name", "date_update")
    return prof.join(F.broadcast(cat), prof["domain_code"] == cat["dataset_code"], "left").select(
        "domain_code",
        "dataset_name",
        "date_update",
        F.col("n_areas").cast("bigint").alias("n_areas"),
        F.col("n_items").cast("bigint").alias("n_items"),
        F.col("n_years").cast("bigint").alias("n_years"),
        "first_year",
        "last_year",
        F.when(cells > 0, pct).alias("pct_missing"),
    )
