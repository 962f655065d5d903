"""Validate raw rows, collapse repeats and keep the latest revision of every fact.

Raw domain rows and trade reports arrive with revisions in later releases, exact
repeats and late loads. The current table holds, per key, the row that wins by
(release, loaded_at, value) with a missing value lowest. The winner is chosen by
one grouped ``max`` over a struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.names import SIGNED_ELEMENTS

FACT_KEY = ("domain_code", "area_code", "item_code", "element_code", "year")
FACT_COLUMNS = (
    "domain_code",
    "area_code",
    "area",
    "item_code",
    "item",
    "element_code",
    "element",
    "year",
    "unit",
    "value",
    "flag",
    "release",
    "loaded_at",
)

REPORT_KEY = ("reporter_code", "partner_code", "item_code", "element_code", "year")
REPORT_COLUMNS = (
    "reporter_code",
    "reporter",
    "partner_code",
    "partner",
    "item_code",
    "item",
    "element_code",
    "element",
    "year",
    "unit",
    "value",
    "flag",
    "release",
    "loaded_at",
)

# Order of preference among revisions: later release, later load, larger value.
# Struct comparison puts NULL lowest; the remaining fields only break exact ties.
_RANK_FIELDS = ("release", "loaded_at", "value")


# Order of the remaining fields for exact ties, codes and units before names, so a
# winner taken over a prefix of them (as the panel does) is the same row's values.
_TIE_FIELDS = ("element", "unit", "flag", "area", "item", "reporter", "partner")


def tie_fields(key: tuple[str, ...], columns: tuple[str, ...]) -> list[str]:
    """Fields after (release, loaded_at, value) in the winner's order of preference."""
    rest = [c for c in _TIE_FIELDS if c in columns and c not in key]
    return rest + [c for c in columns if c not in key and c not in _RANK_FIELDS and c not in rest]


def latest_revision(rows: DataFrame, key: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """One row per key, copied whole from the winning revision.

    Rows are shuffled by key before they are grouped. The struct holds text, so grouping sorts whole rows in memory:
    before the shuffle that would be all that a task reads from well-compressed files, after it one small partition.
    """
    rest = tie_fields(key, columns)
    winner = F.max(F.struct(*_RANK_FIELDS, *rest)).alias("_w")
    return rows.repartition(*key).groupBy(*key).agg(winner).select(
        *[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in columns]
    )


def fact_reason(codes_known: Column) -> Column:
    """First validity rule a domain row breaks, NULL for a valid row."""
    missing_key = (
        F.col("area_code").isNull()
        | F.col("item_code").isNull()
        | F.col("element_code").isNull()
        | F.col("year").isNull()
    )
    negative = (F.col("value") < 0) & ~F.coalesce(
        F.col("element").isin(*SIGNED_ELEMENTS), F.lit(False)
    )
    return (
        F.when(~codes_known, F.lit("unknown_domain"))
        .when(missing_key, F.lit("missing_key"))
        .when(negative, F.lit("negative_value"))
    )


def classify_facts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw domain rows with a ``reason`` column (NULL when valid)."""
    codes = catalog.select(F.col("dataset_code").alias("_code")).distinct()
    joined = raw.join(codes, raw["domain_code"] == codes["_code"], "left")
    return joined.select(*FACT_COLUMNS, fact_reason(F.col("_code").isNotNull()).alias("reason"))


def quarantine_facts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Invalid raw domain rows, each with the first rule it breaks; repeats stay repeated."""
    return classify_facts(raw, catalog).filter(F.col("reason").isNotNull())


def valid_facts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    return classify_facts(raw, catalog).filter(F.col("reason").isNull()).drop("reason")


def current_facts(raw: DataFrame, catalog: DataFrame, columns: tuple[str, ...] = FACT_COLUMNS) -> DataFrame:
    """The current value of every fact: valid rows, latest revision per fact key.

    ``columns`` narrows the result (key, release, loaded_at and value always
    included); the winner is the same as with all columns, and the scan reads
    only what is kept.
    """
    keep = tuple(c for c in FACT_COLUMNS if c in set(columns) | set(FACT_KEY) | set(_RANK_FIELDS))
    return latest_revision(valid_facts(raw, catalog).select(*keep), FACT_KEY, keep)


def report_reason() -> Column:
    missing_key = F.lit(False)
    for c in REPORT_KEY:
        missing_key = missing_key | F.col(c).isNull()
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(F.col("reporter_code") == F.col("partner_code"), F.lit("self_trade"))
        .when(F.col("value") < 0, F.lit("negative_value"))
    )


def classify_reports(raw: DataFrame) -> DataFrame:
    return raw.select(*REPORT_COLUMNS, report_reason().alias("reason"))


def quarantine_reports(raw: DataFrame) -> DataFrame:
    return classify_reports(raw).filter(F.col("reason").isNotNull())


def current_reports(raw: DataFrame, columns: tuple[str, ...] = REPORT_COLUMNS) -> DataFrame:
    """The current trade reports: valid rows, latest revision per report key.

    ``columns`` narrows the result as in ``current_facts``.
    """
    keep = tuple(c for c in REPORT_COLUMNS if c in set(columns) | set(REPORT_KEY) | set(_RANK_FIELDS))
    valid = classify_reports(raw).filter(F.col("reason").isNull()).drop("reason").select(*keep)
    return latest_revision(valid, REPORT_KEY, keep)


def write_current(
    current: DataFrame, quarantine: DataFrame, out_dir: str, partition_by: tuple[str, ...]
) -> tuple[str, str]:
    """Write the current table and its quarantine side by side.

    Both are overwritten as whole tables in the same run, so a rerun after a stop
    replaces any partial output and the two stay in step. The current table is
    partitioned for pruning by the later readers. Before writing, rows are
    rebalanced on the partition columns: adaptive execution gathers each small
    (domain, year) into few files and splits a hot one (a domain may hold a third
    of all rows) over several tasks, instead of every task writing a file into
    every partition.
    """
    cur_path = f"{out_dir}/current"
    bad_path = f"{out_dir}/quarantine"
    quarantine.write.mode("overwrite").parquet(bad_path)
    current.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(cur_path)
    return cur_path, bad_path
