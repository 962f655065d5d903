"""Country names, region mappings and regional roll-ups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropledger.functions.columns import strict_sum
from cropledger.functions.names import BALANCE_COLUMNS, DEMAND_COLUMNS, DISPLAY_ORDER, SUPPLY_COLUMNS
from cropledger.functions.text import fold_accents, fold_name
from cropledger.operators.panel import group_codes

MAP_COLUMNS = ("country_name", "map_id", "iso", "region_id", "region", "priority")


def fold_area_names(areas: DataFrame) -> DataFrame:
    """Every area with its ASCII name (accents folded, apostrophes removed, not trimmed)."""
    return areas.select("area_code", "area", fold_accents("area").alias("folded"))


def first_mapping(region_map: DataFrame) -> DataFrame:
    """One mapping row per trimmed country name: lowest priority, then lowest map_id.

    A grouped ``min`` over a struct picks the whole row with partial aggregation,
    so a name with many rows is reduced before the shuffle.
    """
    best = F.min(F.struct("priority", "map_id", "iso", "region_id", "region")).alias("_b")
    return region_map.groupBy(F.trim("country_name").alias("country_name")).agg(best).select(
        "country_name",
        F.col("_b.map_id").alias("map_id"),
        F.col("_b.iso").alias("iso"),
        F.col("_b.region_id").alias("region_id"),
        F.col("_b.region").alias("region"),
        F.col("_b.priority").alias("priority"),
    )


def area_regions(areas: DataFrame, region_map: DataFrame, independent: Iterable[int] = ()) -> DataFrame:
    """Region of every area, matched on the folded, trimmed name; NULL when unmapped.

    ``independent`` areas form their own region: region_id NULL, region = area name.
    """
    first = first_mapping(region_map).select(
        F.col("country_name").alias("_name"), "region_id", "region"
    )
    named = areas.select("area_code", "area", fold_name("area").alias("_name"))
    out = named.join(first, "_name", "left")
    independent = list(independent)
    if independent:
        own = F.col("area_code").isin(*independent)
        out = out.withColumn("region_id", F.when(own, F.lit(None).cast("int")).otherwise(F.col("region_id")))
        out = out.withColumn("region", F.when(own, F.col("area")).otherwise(F.col("region")))
    return out.select("area_code", "region_id", "region")


def with_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach region_id and region by area_code; areas without a row get NULLs."""
    return df.join(regions, "area_code", "left")


def rollup_regions(
    rows: DataFrame,
    regions: DataFrame,
    value: str = "value",
    out: str = "production",
    keys: tuple[str, ...] = ("item_code", "year"),
) -> DataFrame:
    """Strict regional sums: NULL when any contributing value is NULL."""
    return (
        with_regions(rows, regions)
        .groupBy("region_id", "region", *keys)
        .agg(strict_sum(value).alias(out))
    )


def regional_sums(balance: DataFrame, regions: DataFrame, columns: Iterable[str] = BALANCE_COLUMNS) -> DataFrame:
    """Strict sums of balance columns per (region_id, item_code, year)."""
    columns = list(columns)
    return (
        with_regions(balance, regions.select("area_code", "region_id"))
        .groupBy("region_id", "item_code", "year")
        .agg(*[strict_sum(c).alias(c) for c in columns])
    )


def signed_flows(sums: DataFrame) -> DataFrame:
    """Long rows with supply elements positive and demand elements negative."""
    entries = [
        F.struct(F.lit(c).alias("element"), F.col(c).alias("value")) for c in SUPPLY_COLUMNS
    ] + [F.struct(F.lit(c).alias("element"), (-F.col(c)).alias("value")) for c in DEMAND_COLUMNS]
    return sums.select("region_id", "item_code", "year", F.inline(F.array(*entries)))


def unsigned_flows(sums: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit(c).alias("element"), F.col(c).alias("value"))
        for c in (*SUPPLY_COLUMNS, *DEMAND_COLUMNS)
    ]
    return sums.select("region_id", "item_code", "year", F.inline(F.array(*entries)))


def period_means(
    flows: DataFrame,
    keys: tuple[str, ...] = ("region_id", "item_code", "element"),
    years: Iterable[int] = (2014, 2015, 2016, 2017, 2018),
    scale: float = 1 / 1000,
) -> DataFrame:
    """Mean over a fixed count of years (missing as 0) and over the years present."""
    years = list(years)
    rows = flows.filter(F.col("year").isin(*years))
    return rows.groupBy(*keys).agg(
        (F.coalesce(F.sum("value"), F.lit(0.0)) / len(years) * scale).alias("fixed_mean"),
        (F.avg("value") * scale).alias("present_mean"),
    )


def top_regions(rollup: DataFrame, year: int = 2018, n: int = 5) -> DataFrame:
    """The n regions producing most of each item in one year; ties by region_id.

    The window is partitioned by item and holds one row per region, a bounded set.
    """
    rows = rollup.filter(
        (F.col("year") == year) & F.col("production").isNotNull() & F.col("region_id").isNotNull()
    )
    w = Window.partitionBy("item_code").orderBy(F.col("production").desc(), F.col("region_id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("item_code", "rank", "region_id", "production")
    )


def ordered_report(sums: DataFrame, region_id) -> DataFrame:
    """One region's balance as long rows in display order (years, then element position)."""
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("element"), F.col(c).alias("value"))
        for i, (label, c) in enumerate(DISPLAY_ORDER)
    ]
    rows = sums.filter(F.col("region_id") == region_id) if not isinstance(region_id, DataFrame) else sums
    return (
        rows.select("item_code", "year", F.inline(F.array(*entries)))
        .select("item_code", "year", "position", "element", "value")
        .orderBy("item_code", "year", "position")
    )


def remap_names(
    names: DataFrame,
    region_map: DataFrame,
    drops: Iterable[str] = (),
    renames: Mapping[str, str] | None = None,
    col: str = "partner",
) -> DataFrame:
    """Bring names to the mapping's spelling: fold, trim, drop, rename, then test the match."""
    drops = list(drops)
    name = fold_name(col)
    out = names.select(col, name.alias("name"))
    if drops:
        out = out.filter(~F.col("name").isin(*drops))
    if renames:
        table = F.create_map(*[F.lit(x) for pair in renames.items() for x in pair])
        out = out.withColumn("name", F.trim(F.coalesce(F.try_element_at(table, F.col("name")), F.col("name"))))
    known = region_map.select(F.trim("country_name").alias("name")).distinct().withColumn("_m", F.lit(True))
    return out.join(known, "name", "left").select(
        col, "name", F.coalesce(F.col("_m"), F.lit(False)).alias("mapped")
    )


def partner_names(trade: DataFrame, area_groups: DataFrame) -> DataFrame:
    """Distinct partner names whose code is not an aggregate."""
    return (
        trade.join(group_codes(area_groups).withColumnRenamed("area_code", "partner_code"), "partner_code", "left_anti")
        .select("partner")
        .distinct()
    )
