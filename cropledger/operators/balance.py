"""Supply-utilization balances: closing, adjusting, tiers, co-products and the full build.

Balances are kept element-wide (one row per area, item and year, one column per
element): identities that would need self-joins of long rows become column
arithmetic, and a series (area, item) is the only window partition, holding one
row per balance year.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropledger.functions.columns import ratio, zero
from cropledger.functions.names import (
    ACCOUNT_COLUMNS,
    ACCOUNT_LABELS,
    BALANCE_COLUMNS,
    BALANCE_YEARS,
)
from cropledger.operators.panel import domain_rows, element_wide
from cropledger.operators.series import backcast_stocks, lift_stocks

SERIES = ("area_code", "item_code")
CELL = ("area_code", "item_code", "year")


def supply(df_cols: Mapping[str, Column] | None = None) -> Column:
    c = (lambda n: df_cols[n]) if df_cols else F.col
    return c("opening_stocks") + c("production") + c("import")


def demand() -> Column:
    c = F.col
    return (
        c("export")
        + c("feed")
        + c("food")
        + c("loss")
        + c("processed")
        + c("seed")
        + c("other_uses")
        + c("closing_stocks")
    )


def close(df: DataFrame) -> DataFrame:
    """Recompute regional supply, regional demand and residuals (reported residuals ignored)."""
    return (
        df.withColumn("regional_supply", supply())
        .withColumn("regional_demand", demand())
        .withColumn("residuals", F.col("regional_supply") - F.col("regional_demand"))
    )


def close_balance(accounts: DataFrame) -> DataFrame:
    """Supply, demand, closing stock and residual of every reported account cell, in panel units."""
    wide = element_wide(accounts)
    v = {c: zero(c) for c in ACCOUNT_COLUMNS}
    closing = v["opening_stocks"] + v["stock_variation"]
    sup = v["opening_stocks"] + v["production"] + v["import"]
    dem = (
        v["export"] + v["feed"] + v["food"] + v["loss"] + v["processed"] + v["seed"] + v["other_uses"] + closing
    )
    return wide.select(
        *CELL,
        sup.alias("supply"),
        dem.alias("demand"),
        closing.alias("closing_stocks"),
        (sup - dem).alias("residual"),
    )


def series_years(
    rows: DataFrame,
    years: Iterable[int] = BALANCE_YEARS,
    labels: Iterable[str] = ACCOUNT_LABELS,
    keys: tuple[str, ...] = SERIES,
) -> DataFrame:
    """Element-wide rows for every year of every series that has a row in ``years``.

    One aggregate per series gathers each (label, year) cell as its own column and
    the years are then exploded, so the dense grid costs a single shuffle on the
    series key, the same partitioning the stock windows use afterwards.
    """
    years, labels = list(years), list(labels)
    rows = rows.filter(F.col("year").isin(*years))
    names = [ACCOUNT_COLUMNS[ACCOUNT_LABELS.index(x)] for x in labels]
    aggs = []
    for y in years:
        for lab, name in zip(labels, names):
            cond = (F.col("year") == y) & (F.col("element") == lab)
            aggs.append(F.max(F.when(cond, F.col("value"))).alias(f"{name}__{y}"))
    wide = rows.groupBy(*keys).agg(*aggs)
    per_year = F.array(
        *[
            F.struct(F.lit(y).alias("year"), *[F.col(f"{n}__{y}").alias(n) for n in names])
            for y in years
        ]
    )
    return wide.select(*keys, F.inline(per_year))


def adjust_balance(
    wide: DataFrame,
    last_year: int = BALANCE_YEARS[-1],
    keys: tuple[str, ...] = SERIES,
    subtract_variation_in_food: bool = False,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Reported accounts (tonnes, 13 account columns) -> consistent 16-element balances.

    In order: thousands with missing as 0, tourist consumption into food, stocks
    rebuilt backwards from the last year's opening stock, lifted so none is
    negative, processed clamped at 0, food as apparent consumption when production
    is the only reported flow, food clamped at 0, and the balance closed.
    ``subtract_variation_in_food`` corrects the sign of the stock variation in the
    food fallback; the default adds it.
    """
    cols = {c: (zero(c) / 1000) for c in ACCOUNT_COLUMNS if c != "residuals"}
    cols["food"] = cols["food"] + cols.pop("tourist_consumption")
    staged = wide.select(*keys, "year", *keep, *[v.alias(k) for k, v in cols.items()])
    staged = backcast_stocks(staged, keys=keys, last_year=last_year)
    staged = lift_stocks(staged, keys=keys, shift_col=None)
    staged = staged.withColumn("processed", F.greatest(F.col("processed"), F.lit(0.0)))
    uses_zero = (
        (F.col("food") == 0)
        & (F.col("feed") == 0)
        & (F.col("processed") == 0)
        & (F.col("seed") == 0)
        & (F.col("other_uses") == 0)
    )
    sv = -F.col("stock_variation") if subtract_variation_in_food else F.col("stock_variation")
    apparent = F.col("production") + F.col("import") - F.col("export") + sv
    staged = staged.withColumn(
        "food", F.when((F.col("production") > 0) & uses_zero, apparent).otherwise(F.col("food"))
    )
    staged = staged.withColumn("food", F.greatest(F.col("food"), F.lit(0.0)))
    return close(staged).select(*keys, "year", *keep, *BALANCE_COLUMNS)


def adjusted_accounts(panel: DataFrame, years: Iterable[int] = BALANCE_YEARS) -> DataFrame:
    """adjust_balance over the reported accounts (SCL) of the balance years."""
    years = list(years)
    wide = series_years(domain_rows(panel, "SCL"), years)
    return adjust_balance(wide, last_year=years[-1])


# ---------------------------------------------------------------- item tiers


def item_tiers(panel: DataFrame, flows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Class items into tiers 1-6 by the sources that report them.

    The five key sets are tagged and unioned, then one aggregate per item turns
    them into membership flags, instead of a chain of set operations.
    """
    tagged = (
        domain_rows(panel, "SCL").select("item_code", F.lit("A").alias("s"))
        .unionByName(flows.select("item_code", F.lit("B").alias("s")))
        .unionByName(domain_rows(panel, "QCL", ["Production"]).select("item_code", F.lit("P").alias("s")))
        .unionByName(pairs.select(F.col("cake_code").alias("item_code"), F.lit("C").alias("s")))
        .unionByName(domain_rows(panel, "QCL", ["Stocks"]).select("item_code", F.lit("S").alias("s")))
    )
    flags = tagged.groupBy("item_code").agg(
        *[F.max((F.col("s") == k).cast("int")).cast("boolean").alias(k) for k in "ABPCS"]
    )
    a, b, p, c, s = (F.col(k) for k in "ABPCS")
    tier = (
        F.when(c, 5)
        .when(a & b & p, 1)
        .when(a & b & ~p, 2)
        .when(a & p & ~b, 3)
        .when(a & ~b & ~p, 4)
        .when(p & ~a & ~s, 6)
    )
    return flags.select("item_code", tier.alias("tier")).filter(F.col("tier").isNotNull())


# ---------------------------------------------------------------- co-products


def coproduct_rates(
    production: DataFrame, pairs: DataFrame, years: tuple[int, int] = (2011, 2013)
) -> DataFrame:
    """Cake-to-oil production ratio per pair and area, with the pair's world ratio as fallback.

    ``production``: QCL Production rows (area_code, item_code, year, value). Rows
    are matched to pairs by an equi-join on the oil or the cake code; the pair
    table is a fixed recipe list.
    """
    prod = production.filter(F.col("year").between(years[0], years[1]))
    oil = prod.join(pairs.select("pair_no", F.col("oil_code").alias("item_code")), "item_code").select(
        "pair_no", "area_code", "year", F.col("value").alias("_oil"), F.lit(None).cast("double").alias("_cake")
    )
    cake = prod.join(pairs.select("pair_no", F.col("cake_code").alias("item_code")), "item_code").select(
        "pair_no", "area_code", "year", F.lit(None).cast("double").alias("_oil"), F.col("value").alias("_cake")
    )
    per_year = oil.unionByName(cake).groupBy("pair_no", "area_code", "year").agg(
        F.sum("_oil").alias("oil"), F.sum("_cake").alias("cake")
    )
    both = (zero("oil") * zero("cake")) > 0
    world = per_year.groupBy("pair_no").agg(
        ratio(F.sum(F.when(both, zero("cake"))), F.sum(F.when(both, zero("oil")))).alias("world_rate")
    )
    area = per_year.groupBy("pair_no", "area_code").agg(
        F.sum(zero("cake")).alias("_c"), F.sum(zero("oil")).alias("_o")
    )
    area_rate = ratio("_c", "_o")
    usable = area_rate.isNotNull() & (area_rate != 0)
    return area.join(world, "pair_no", "left").select(
        "pair_no",
        "area_code",
        F.when(usable, area_rate).otherwise(F.col("world_rate")).alias("rate"),
        "world_rate",
    )


def derive_coproducts(
    production: DataFrame,
    pairs: DataFrame,
    rates: DataFrame,
    years: Iterable[int] = BALANCE_YEARS,
) -> DataFrame:
    """Cake production = oil production x the area's rate, else the pair's world rate."""
    years = list(years)
    oil = production.filter(F.col("year").isin(*years) & F.col("value").isNotNull()).join(
        pairs.select("pair_no", F.col("oil_code").alias("item_code"), "cake_code"), "item_code"
    )
    world = rates.groupBy("pair_no").agg(F.max("world_rate").alias("_w"))
    out = oil.join(rates.select("pair_no", "area_code", "rate"), ["pair_no", "area_code"], "left").join(
        world, "pair_no", "left"
    )
    r = F.when(F.col("rate").isNotNull(), F.col("rate")).otherwise(F.col("_w"))
    return out.select(
        "pair_no", "cake_code", "area_code", "year", (F.col("value") * r).alias("production")
    )


def allocate_use(production: Column, imports: Column, exports: Column) -> Column:
    """Apparent consumption: max(0, production + import - export), missing figures counting 0."""
    return F.greatest(F.lit(0.0), zero(production) + zero(imports) - zero(exports))


def use_label(use_by_item: Mapping[int, str] | None, default: str = "Other uses") -> Column:
    out = F.lit(default)
    for item, label in (use_by_item or {}).items():
        out = F.when(F.col("item_code") == F.lit(item), F.lit(label)).otherwise(out)
    return out


# ---------------------------------------------------------------- the full build

USE_COLUMN = {"Food": "food", "Processed": "processed", "Other uses": "other_uses"}


def production_areas(panel: DataFrame) -> DataFrame:
    return domain_rows(panel, "QCL", ["Production"]).select("area_code").distinct()


def balance_grid(areas: DataFrame, items: DataFrame, years: Iterable[int]) -> DataFrame:
    """Producing areas x items x years.

    The grid is the product of two key sets by definition; the item side is a
    bounded vocabulary (products of the outline), and the years are exploded per
    row rather than joined.
    """
    years = list(years)
    return areas.crossJoin(items).withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))


def build_balances(
    panel: DataFrame,
    gross: DataFrame,
    tiers: DataFrame,
    cakes: DataFrame,
    years: Iterable[int] = BALANCE_YEARS,
    min_ratio: float = 0.01,
    use_by_item: Mapping[int, str] | None = None,
    stored: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Closed balances of every tiered item on the grid of producing areas and balance years.

    All sources are tagged, unioned and spread to one row per (area, item, year)
    by one aggregate; each tier then takes its elements from its own sources with
    column expressions. Gap filling, stock rebuilding and lifting share one window
    partitioning by series. World trade scaling joins back only (item, year)
    aggregates.

    ``cakes``: derived cake production (cake_code, area_code, year, production). ``stored`` writes a table and reads it
    back: trade scaling reads its rows three times, and without it everything before is worked out each time.
    """
    years = list(years)
    yr = F.col("year").isin(*years)
    src = []
    scl = domain_rows(panel, "SCL").filter(yr)
    keys_by_label = F.create_map(*[F.lit(x) for lab, name in zip(ACCOUNT_LABELS, ACCOUNT_COLUMNS) for x in (lab, f"scl_{name}")])
    src.append(scl.filter(F.col("element").isin(*ACCOUNT_LABELS)).select(*CELL, keys_by_label[F.col("element")].alias("k"), "value"))
    qcl = domain_rows(panel, "QCL").filter(yr)
    src.append(qcl.filter(F.col("element") == "Production").select(*CELL, F.lit("qcl_production").alias("k"), "value"))
    src.append(qcl.filter(F.col("element") == "Area harvested").select(*CELL, F.lit("qcl_area").alias("k"), "value"))
    tcl = domain_rows(panel, "TCL", ["Export", "Import"]).filter(yr)
    src.append(tcl.select(*CELL, F.concat(F.lit("tcl_"), F.lower("element")).alias("k"), "value"))
    src.append(gross.filter(yr).select(*CELL, F.concat(F.lit("bil_"), F.lower("element")).alias("k"), "value"))
    src.append(
        cakes.filter(yr)
        .groupBy(F.col("cake_code").alias("item_code"), "area_code", "year")
        .agg(F.sum("production").alias("value"))
        .select(*CELL, F.lit("cake_production").alias("k"), "value")
    )
    longs = src[0]
    for s in src[1:]:
        longs = longs.unionByName(s)
    keys = [f"scl_{n}" for n in ACCOUNT_COLUMNS] + [
        "qcl_production",
        "qcl_area",
        "tcl_export",
        "tcl_import",
        "bil_export",
        "bil_import",
        "cake_production",
    ]
    spread = longs.groupBy(*CELL).agg(
        *[F.max(F.when(F.col("k") == k, F.col("value"))).alias(k) for k in keys]
    )
    grid = balance_grid(production_areas(panel), tiers, years)
    g = grid.join(spread, list(CELL), "left")

    t = F.col("tier")
    scl_c = {n: F.col(f"scl_{n}") for n in ACCOUNT_COLUMNS}
    none = F.lit(None).cast("double")
    zero_d = F.lit(0.0)
    reported = t.isin(3, 4)
    bilateral = t.isin(1, 2, 5, 6)

    def pick(tier_values: dict, default: Column) -> Column:
        out = default
        for tiers_, v in tier_values.items():
            out = F.when(t.isin(*tiers_), v).otherwise(out)
        return out

    prod = pick({(1, 6): F.col("qcl_production"), (2, 4): scl_c["production"], (3,): scl_c["production"],
                 (5,): F.col("cake_production")}, none)
    area_h = pick({(1, 3, 6): F.col("qcl_area"), (2, 5): zero_d}, none)
    exp_ = F.when(t == 6, F.coalesce(F.col("bil_export"), F.col("tcl_export"))).when(
        bilateral, F.col("bil_export")).when(reported, scl_c["export"])
    imp_ = F.when(t == 6, F.coalesce(F.col("bil_import"), F.col("tcl_import"))).when(
        bilateral, F.col("bil_import")).when(reported, scl_c["import"])
    no_stocks = t.isin(5, 6)
    cols = {}
    for n in ACCOUNT_COLUMNS:
        cols[n] = F.when(no_stocks, none).otherwise(scl_c[n])
    cols["production"] = prod
    cols["export"] = exp_
    cols["import"] = imp_
    staged = g.select("area_code", "item_code", "year", "tier", area_h.alias("area_harvested"),
                      *[v.alias(k) for k, v in cols.items()], F.col("qcl_production"))

    # Tiers 3, 4 and 6 fill gaps from neighbouring years; stock variation is never carried.
    filled_tiers = F.col("tier").isin(3, 4, 6)
    staged = staged.withColumn(
        "stock_variation",
        F.when(filled_tiers & ~no_stocks, zero("stock_variation")).otherwise(F.col("stock_variation")),
    )
    fill_cols = [c for c in ACCOUNT_COLUMNS if c != "stock_variation"] + ["area_harvested"]
    staged = _fill_selected(staged, fill_cols, filled_tiers)

    # World trade scaling for tiers 3, 4 and 6.
    staged = _scale_trade(stored(staged), F.col("tier").isin(3, 4, 6), min_ratio)
    # Tier 3 takes production and harvested area from the production domain after scaling.
    staged = staged.withColumn(
        "production", F.when(F.col("tier") == 3, F.col("qcl_production")).otherwise(F.col("production"))
    )
    # Tiers 5 and 6 put apparent consumption into one use.
    consumed = allocate_use(F.col("production"), F.col("import"), F.col("export"))
    label6 = use_label(use_by_item)
    for use_label_, col_name in USE_COLUMN.items():
        staged = staged.withColumn(
            col_name,
            F.when((F.col("tier") == 6) & (label6 == use_label_), consumed)
            .when(F.col("tier") == 6, F.lit(0.0))
            .otherwise(F.col(col_name)),
        )
    staged = staged.withColumn(
        "feed", F.when(F.col("tier") == 5, consumed).when(F.col("tier") == 6, F.lit(0.0)).otherwise(F.col("feed"))
    )
    for c in ("food", "processed", "other_uses", "seed", "loss"):
        staged = staged.withColumn(c, F.when(F.col("tier") == 5, F.lit(0.0)).otherwise(F.col(c)))
    staged = staged.withColumn(
        "area_harvested", F.coalesce(F.col("area_harvested"), F.lit(0.0)) / 1000
    )
    out = adjust_balance(staged, last_year=years[-1], keep=("tier", "area_harvested"))
    return out.select("area_code", "item_code", "year", "tier", "area_harvested", *BALANCE_COLUMNS)


def _fill_selected(staged: DataFrame, fill_cols: list[str], which: Column) -> DataFrame:
    """Gap-fill ``fill_cols`` only on rows where ``which`` holds (one shared window)."""
    before = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    out = staged
    for c in fill_cols:
        filled = F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(after))
        out = out.withColumn(c, F.when(which, filled).otherwise(F.col(c)))
    return out


def _scale_trade(df: DataFrame, which: Column, min_ratio: float) -> DataFrame:
    """World trade scaling (as balance_world_trade) applied in place on selected rows."""
    sel = df.filter(which)
    world = sel.groupBy("item_code", "year").agg(F.sum("export").alias("_x"), F.sum("import").alias("_i"))
    item = sel.groupBy("item_code").agg(
        F.sum("export").alias("_sx"), F.sum("import").alias("_si"), F.sum("production").alias("_sp")
    )
    out = df.join(world, ["item_code", "year"], "left").join(item, "item_code", "left")
    sp = F.col("_sp")
    tiny = (ratio("_sx", sp) < min_ratio) & (ratio("_si", sp) < min_ratio)
    # A side without figures counts as 0, which halves the other.
    tot = F.coalesce("_x", F.lit(0.0)) + F.coalesce("_i", F.lit(0.0))

    def scaled(c: str, f: Column) -> Column:
        v = F.when(sp.isNull() | (sp == 0), F.lit(None).cast("double")).when(tiny, F.lit(0.0)).otherwise(
            F.col(c) * f
        )
        return F.when(which, v).otherwise(F.col(c))

    out = out.withColumn("export", scaled("export", ratio(tot, 2 * F.col("_x")))).withColumn(
        "import", scaled("import", ratio(tot, 2 * F.col("_i")))
    )
    return out.drop("_x", "_i", "_sx", "_si", "_sp")


# ---------------------------------------------------------------- account grids


def account_grid(panel: DataFrame, years: Iterable[int] = BALANCE_YEARS) -> DataFrame:
    """Producing areas x balance years x account items x the 13 account labels."""
    items = domain_rows(panel, "SCL").select("item_code").distinct()
    grid = balance_grid(production_areas(panel), items, years)
    return grid.withColumn("element", F.explode(F.array(*[F.lit(x) for x in ACCOUNT_LABELS])))


def complete_grid(panel: DataFrame, years: Iterable[int] = BALANCE_YEARS) -> DataFrame:
    """Reported accounts laid on the full grid; absent cells NULL, rows outside dropped."""
    scl = domain_rows(panel, "SCL").select(*CELL, "element", "value")
    return account_grid(panel, years).join(scl, [*CELL, "element"], "left").select(
        *CELL, "element", "value"
    )


def merge_element_sources(panel: DataFrame, gross: DataFrame, years: Iterable[int] = BALANCE_YEARS) -> DataFrame:
    """Account grid whose cells each come from their designated source.

    Production from the production domain; Export and Import from bilateral flows,
    else gross trade; everything else from the accounts. No other fallback.
    """
    years = list(years)
    yr = F.col("year").isin(*years)
    cand = (
        domain_rows(panel, "QCL", ["Production"]).filter(yr).select(*CELL, "element", "value", F.lit("QCL").alias("source"), F.lit(1).alias("rank"))
        .unionByName(gross.filter(yr).select(*CELL, "element", "value", F.lit("bilateral").alias("source"), F.lit(1).alias("rank")))
        .unionByName(domain_rows(panel, "TCL", ["Export", "Import"]).filter(yr).select(*CELL, "element", "value", F.lit("TCL").alias("source"), F.lit(2).alias("rank")))
        .unionByName(
            domain_rows(panel, "SCL").filter(yr & ~F.col("element").isin("Production", "Export", "Import"))
            .select(*CELL, "element", "value", F.lit("SCL").alias("source"), F.lit(1).alias("rank"))
        )
        .filter(F.col("value").isNotNull())
    )
    best = cand.groupBy(*CELL, "element").agg(F.min(F.struct("rank", "source", "value")).alias("_b"))
    return account_grid(panel, years).join(best, [*CELL, "element"], "left").select(
        *CELL, "element", F.col("_b.value").alias("value"), F.col("_b.source").alias("source")
    )
