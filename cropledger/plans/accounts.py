"""Jobs over the long panel: selections, grids, gap filling, stocks, prices and coverage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropledger.functions.columns import ratio
from cropledger.functions.names import (
    BALANCE_YEARS,
    POPULATION_ELEMENT,
    PRICE_ELEMENT,
    PRICE_INDEX_ELEMENT,
)
from cropledger.operators import balance as bal
from cropledger.operators import panel as pnl
from cropledger.operators import series as ser
from cropledger.plans.context import Sources

CELL = ["area_code", "item_code", "year"]


def clean_domain_panel(spark: SparkSession, root: str) -> DataFrame:
    """The long panel: current facts without aggregates or per-capita rows, labels and units unified."""
    return Sources(spark, root).panel


def slice_panel(
    spark: SparkSession,
    root: str,
    domain: str = "SCL",
    years: tuple[int, int] = (2014, 2018),
    items: Iterable[int] | None = None,
    pattern: str | None = "(?i)stock",
    negate: bool = False,
) -> DataFrame:
    """Panel rows of one domain and year range, by item list and element pattern."""
    return pnl.slice_panel(Sources(spark, root).panel, domain, years, items, pattern, negate)


def element_wide_panel(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with one row per area, item and year and one column per element label."""
    src = Sources(spark, root)
    return pnl.element_wide(pnl.domain_rows(src.panel, "SCL"))


def complete_balance_grid(spark: SparkSession, root: str) -> DataFrame:
    """Accounts laid on producing areas x balance years x account items x the 13 input labels."""
    return bal.complete_grid(Sources(spark, root).panel, BALANCE_YEARS)


def fill_account_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The account grid with gaps filled forward then backward per series; stock variation never carried."""
    grid = bal.complete_grid(Sources(spark, root).panel, BALANCE_YEARS)
    grid = grid.withColumn(
        "value",
        F.when(F.col("element") == "Stock Variation", F.coalesce(F.col("value"), F.lit(0.0))).otherwise(
            F.col("value")
        ),
    )
    return ser.fill_gaps(grid, ("area_code", "item_code", "element"), ["value"]).select(
        *CELL, "element", "value"
    )


def _stocks_input(src: Sources) -> DataFrame:
    wide = pnl.element_wide(
        pnl.domain_rows(src.panel, "SCL").filter(F.col("year").isin(*BALANCE_YEARS)),
        labels=("Opening stocks", "Stock Variation"),
    )
    return wide


def backcast_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Opening and closing stocks rebuilt from each series' latest opening stock and variations."""
    out = ser.backcast_stocks(_stocks_input(Sources(spark, root)))
    return out.select(*CELL, "opening_stocks", "closing_stocks")


def lift_negative_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt stocks shifted per series so none is negative, with the shift."""
    back = ser.backcast_stocks(_stocks_input(Sources(spark, root))).select(
        *CELL, "opening_stocks", "closing_stocks"
    )
    return ser.lift_stocks(back).select(*CELL, "opening_stocks", "closing_stocks", "shift")


def zero_fill_observed(spark: SparkSession, root: str) -> DataFrame:
    """Old food balance rows on observed (area, year) x observed (item, element), 0 when missing.

    The result is by definition the product of two distinct key sets; both are
    bounded by the sheets' vocabulary of areas, years, items and elements.
    """
    rows = pnl.domain_rows(Sources(spark, root).panel, "FBSH")
    pairs = rows.select("area_code", "year").distinct()
    combos = rows.select("item_code", "element").distinct()
    grid = pairs.crossJoin(combos)
    vals = rows.select("area_code", "year", "item_code", "element", "value")
    return grid.join(vals, ["area_code", "year", "item_code", "element"], "left").select(
        "area_code", "year", "item_code", "element", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def impute_producer_prices(spark: SparkSession, root: str) -> DataFrame:
    """Producer prices with gaps filled from the index, relative to the series' last priced year."""
    return imputed_prices(Sources(spark, root))


def imputed_prices(src: Sources) -> DataFrame:
    rows = pnl.domain_rows(src.panel, "PP", [PRICE_ELEMENT, PRICE_INDEX_ELEMENT])
    prices = rows.groupBy(*CELL).agg(
        F.max(F.when(F.col("element") == PRICE_ELEMENT, F.col("value"))).alias("price"),
        F.max(F.when(F.col("element") == PRICE_INDEX_ELEMENT, F.col("value"))).alias("price_index"),
    )
    return ser.impute_prices(prices)


def real_producer_prices(spark: SparkSession, root: str, outside: DataFrame | None = None, base_year: int = 2015) -> DataFrame:
    """Gap-filled producer prices in constant dollars of ``base_year``.

    ``outside`` holds deflators from another source (``area_code``, ``year``, ``value``, on any base). They count for an
    area only if it reports none itself: a series is taken whole from one source, as two bases can't be mixed.
    """
    src = Sources(spark, root)
    deflators = pnl.domain_rows(src.panel, "PD").groupBy("area_code", "year").agg(F.max("value").alias("value"))
    if outside is not None:
        others = outside.groupBy("area_code", "year").agg(F.max("value").alias("value"))
        deflators = deflators.unionByName(others.join(deflators.select("area_code").distinct(), "area_code", "left_anti"))
    index = ser.rebase_index(deflators, ("area_code",), base_year).select("area_code", "year", F.col("index").alias("deflator"))
    prices = imputed_prices(src).filter(F.col("price").isNotNull()).join(index, ["area_code", "year"], "left")
    return prices.select(*CELL, "price", "imputed", "deflator", ratio(F.col("price") * 100, "deflator").alias("real_price"))


def find_series_gaps(
    spark: SparkSession, root: str, exempt: Iterable[int] = ()
) -> DataFrame:
    """Missing years 1973-2018 inside every production-domain series that has values there."""
    rows = pnl.domain_rows(Sources(spark, root).panel, "QCL")
    return ser.find_gaps(rows, exempt=exempt).select("area_code", "item_code", "element", "year")


def priority_union_sources(spark: SparkSession, root: str, scale: float = 1.0) -> DataFrame:
    """New food balances, plus old-sheet rows of items the new sheets never report."""
    return pnl.priority_union(Sources(spark, root).panel, "FBS", "FBSH", scale).select(
        "area_code", "item_code", "element", "year", "value", "source"
    )


def merge_element_sources(spark: SparkSession, root: str) -> DataFrame:
    """The account grid with each element taken from its designated source."""
    src = Sources(spark, root)
    return bal.merge_element_sources(src.panel, src.gross, BALANCE_YEARS)


def compare_production_sources(spark: SparkSession, root: str) -> DataFrame:
    """Production-domain and account production side by side, 2010-2020, with the difference."""
    return pnl.compare_production_sources(Sources(spark, root).panel, (2010, 2020))


def world_totals(spark: SparkSession, root: str) -> DataFrame:
    """World totals of account elements per item, one column per balance year."""
    rows = pnl.domain_rows(Sources(spark, root).panel, "SCL")
    return rows.groupBy("item_code", "element").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in BALANCE_YEARS]
    )


def check_signs(spark: SparkSession, root: str) -> DataFrame:
    """Account cells that are missing or negative, outside stock variation and residuals."""
    rows = pnl.domain_rows(Sources(spark, root).panel, "SCL").filter(
        ~F.col("element").isin("Stock Variation", "Residuals")
        & (F.col("value").isNull() | (F.col("value") < 0))
    )
    return rows.select(
        *CELL,
        "element",
        "value",
        F.when(F.col("value").isNull(), F.lit("missing")).otherwise(F.lit("negative")).alias("problem"),
    )


def classify_primary_items(
    spark: SparkSession, root: str, extra: Iterable[int] = (), processed_names: str | None = None
) -> DataFrame:
    """Production items classed as primary when any area harvests them (or listed as extra).

    With ``processed_names``, a pattern such as ``juice|dried``, items whose name does not match are primary too.
    """
    src = Sources(spark, root)
    return pnl.classify_primary(src.panel, src.table("commodities"), processed_names, extra)


def livestock_inventory(spark: SparkSession, root: str, units_per_head: Mapping[int, float] | None = None) -> DataFrame:
    """World head counts per animal and year, and human population in persons.

    ``units_per_head`` gives livestock units per item code, to add up animals of different size.
    """
    panel = Sources(spark, root).panel
    animals = pnl.convert_units(pnl.domain_rows(panel, "QCL", ["Stocks"]), units_per_head or {})
    people = pnl.convert_units(pnl.domain_rows(panel, "OA", [POPULATION_ELEMENT]), {}, default=1000)
    return (
        animals.unionByName(people)
        .groupBy("item_code", "year")
        .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("head"))
    )


def period_change(
    spark: SparkSession, root: str, start: int = 2000, end: int = 2018, floor: float = 0.0
) -> DataFrame:
    """Items ranked by the change of world production between two years.

    The rank is a window over all items: one row per item of the product
    outline, a fixed vocabulary, so it fits one task.
    """
    rows = pnl.domain_rows(Sources(spark, root).panel, "QCL", ["Production"]).filter(
        F.col("year").isin(start, end)
    )
    agg = rows.groupBy("item_code").agg(
        F.coalesce(F.sum(F.when(F.col("year") == start, F.col("value"))), F.lit(0.0)).alias("start_value"),
        F.coalesce(F.sum(F.when(F.col("year") == end, F.col("value"))), F.lit(0.0)).alias("end_value"),
    ).filter(F.col("end_value") > floor)
    w = Window.orderBy(F.col("difference").desc(), F.col("item_code").asc())
    return (
        agg.withColumn("difference", F.col("end_value") - F.col("start_value"))
        .withColumn("ratio", ratio("end_value", "start_value"))
        .withColumn("rank", F.row_number().over(w))
        .select("item_code", "start_value", "end_value", "difference", "ratio", "rank")
    )


def item_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which sources report each item, their count and whether the outline lists it."""
    src = Sources(spark, root)
    panel = src.panel
    tagged = (
        pnl.domain_rows(panel, "QCL", ["Production"]).select("item_code", F.lit(0).alias("s"))
        .unionByName(pnl.domain_rows(panel, "SCL").select("item_code", F.lit(1).alias("s")))
        .unionByName(pnl.domain_rows(panel, "TCL").select("item_code", F.lit(2).alias("s")))
        .unionByName(src.report_values.select("item_code", F.lit(3).alias("s")))
    )
    names = ["in_production", "in_accounts", "in_gross_trade", "in_bilateral"]
    flags = tagged.groupBy("item_code").agg(
        *[F.max(F.col("s") == i).alias(n) for i, n in enumerate(names)]
    )
    outline = src.table("commodities").select("item_code", F.lit(True).alias("in_outline")).distinct()
    n = sum(F.col(c).cast("int") for c in names)
    return flags.join(F.broadcast(outline), "item_code", "left").select(
        "item_code",
        *names,
        n.cast("int").alias("n_sources"),
        F.coalesce(F.col("in_outline"), F.lit(False)).alias("in_outline"),
    )
