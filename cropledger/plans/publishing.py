"""Publish all model input tables together: one state of the data, one log, visible only when complete."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.plans import exports
from cropledger.plans.context import Sources
from cropledger.session import job_dir
from cropledger.sources.annotated import write_annotated_csv

LOG_COLUMNS = (
    "table_name", "domain_code", "date_update", "n_areas", "n_items", "n_years", "first_year", "last_year", "pct_missing", "unmapped_areas",
)
LOG_SCHEMA = (
    "run string, published_at timestamp, folder string, table_name string, domain_code string, date_update date, n_areas bigint, "
    "n_items bigint, n_years bigint, first_year int, last_year int, pct_missing double, unmapped_areas bigint"
)


@dataclass(frozen=True)
class InputTable:
    """A year-wide table to publish, the domain it comes from and the columns that hold area codes and names."""

    name: str
    domain: str
    title: str
    units: str
    rows: DataFrame
    keys: Sequence[str]
    area: str = "area_code"
    names: Sequence[str] = ("area",)

    @property
    def years(self) -> list[str]:
        return [c for c in self.rows.columns if c[0] == "y" and c[1:].isdigit()]

    def coverage(self) -> DataFrame:
        """One row: areas, items, the years with any value and the share of empty cells in their columns."""
        items = F.countDistinct("item_code") if "item_code" in self.rows.columns else F.count_distinct(F.lit(1)) * F.sign(F.count("*"))
        filled = F.array(*[F.struct(F.lit(int(y[1:])).alias("year"), F.count(y).alias("n")) for y in self.years])
        row = self.rows.agg(F.countDistinct(self.area).alias("n_areas"), items.cast("bigint").alias("n_items"), F.count("*").alias("rows"), filled.alias("years"))
        row = row.withColumn("years", F.filter("years", lambda y: y["n"] > 0))
        cells = F.col("rows") * F.size("years")
        present = F.aggregate("years", F.lit(0).cast("bigint"), lambda total, y: total + y["n"])
        return row.select(
            F.lit(self.name).alias("table_name"), F.lit(self.domain).alias("domain_code"), "n_areas", "n_items",
            F.size("years").cast("bigint").alias("n_years"),
            F.array_min("years")["year"].alias("first_year"), F.array_max("years")["year"].alias("last_year"),
            F.when(cells > 0, F.bround(100.0 * (cells - present) / cells, 1)).alias("pct_missing"),
        )

    def area_names(self) -> DataFrame:
        return self.rows.select(F.lit(self.name).alias("table_name"), F.explode(F.array(*self.names)).alias("area")).distinct()


def input_tables(src: Sources) -> list[InputTable]:
    """All model input tables, each written once to the shared folder and read back."""
    def staged(frame: DataFrame, name: str) -> DataFrame:
        path = job_dir(src.spark, f"staged/{name}", fresh=True)
        frame.write.parquet(path)
        return src.spark.read.parquet(path)

    production = staged(exports.production_wide(src), "production_wide")
    accounts = staged(exports.accounts_wide(src), "account_tables")
    cell = ("area_code", "item_code")
    return [
        InputTable("deflators", "PD", "GDP deflators, 2015 = 100", "index", staged(exports.deflators_wide(src), "deflators"), ("area_code",)),
        InputTable("producer_prices", "PP", "Producer prices, gaps filled from the price index", "USD per tonne", staged(exports.prices_wide(src), "prices"), cell),
        InputTable(
            "trade_matrix", "TM", "Bilateral trade quantities as reported", "tonnes or head", staged(exports.trade_wide(src), "trade"),
            ("reporter_code", "partner_code", "item_code", "element"), "reporter_code", ("reporter", "partner"),
        ),
        *[
            InputTable(name, "QCL", f"{element} by area and item", units, production.filter(F.col("element") == element), cell)
            for name, element, units in (("production", "Production", "tonnes"), ("area_harvested", "Area harvested", "hectares"), ("stocks", "Stocks", "head"))
        ],
        *[
            InputTable(name, "SCL", title, units, accounts.filter(F.col("dataset") == name).drop("dataset"), cell)
            for name, (title, units) in exports.ACCOUNT_TABLES.items()
        ],
    ]


def published(spark: SparkSession) -> DataFrame | None:
    """The log of the latest complete run, with the folder of every table; None before the first run."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(job_dir(spark, "model_inputs/log"))
        last = log.agg(F.max_by("run", "published_at")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.filter(F.col("run") == last) if last else None


def publish_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Write every model input table from one state of the data and log the coverage of each.

    Facts and trade reports are staged first, and all tables come from them. Tables go to a folder of this run as
    annotated gzip CSV, beside a list of their area names that no region mapping has. The log is written last and is
    what makes a run visible (see ``published``): after a stop midway the earlier set remains the current one.
    """
    src = Sources(spark, root).staged_facts(exports.TRADE_YEARS)
    folder = job_dir(spark, "model_inputs/runs", fresh=True)
    tables = input_tables(src)
    for table in tables:
        files = 1 + table.rows.count() // exports.ROWS_PER_FILE
        write_annotated_csv(table.rows, os.path.join(folder, table.name), table.name, table.title, table.units, exports.SOURCE, table.keys, buckets=files)

    names, coverage = tables[0].area_names(), tables[0].coverage()
    for table in tables[1:]:
        names, coverage = names.unionByName(table.area_names()), coverage.unionByName(table.coverage())
    mapped = src.table("region_map").select(F.trim("country_name").alias("area")).distinct()
    unmapped = os.path.join(folder, "unmapped_areas")
    names.filter("area is not null").join(mapped, "area", "left_anti").write.parquet(unmapped)
    missing = spark.read.schema("table_name string, area string").parquet(unmapped).groupBy("table_name").agg(F.count("*").alias("unmapped_areas"))

    dates = src.table("catalog").select(F.col("dataset_code").alias("domain_code"), "date_update")
    log = coverage.join(missing, "table_name", "left").join(dates, "domain_code", "left").fillna(0, ["unmapped_areas"])
    place = F.concat(F.lit(folder + "/"), F.col("table_name")).alias("folder")
    stamp = (F.lit(os.path.basename(folder)).alias("run"), F.lit(dt.datetime.now(dt.UTC)).alias("published_at"), place)
    log.select(*stamp, *LOG_COLUMNS).coalesce(1).write.mode("append").parquet(job_dir(spark, "model_inputs/log"))
    return published(spark).select(*LOG_COLUMNS)
