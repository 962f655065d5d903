"""Jobs that convert processed goods to primary equivalents and compare them with other figures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropledger.functions.columns import ratio, strict_sum
from cropledger.functions.names import BALANCE_COLUMNS, BALANCE_YEARS
from cropledger.operators import equivalents as eq
from cropledger.operators import panel as pnl
from cropledger.operators.balance import close
from cropledger.operators.series import backcast_stocks
from cropledger.plans.context import Sources
from cropledger.session import job_dir

CELL = ["area_code", "item_code", "year"]


def z(c: str) -> F.Column:
    """A column with missing as 0."""
    return F.coalesce(F.col(c), F.lit(0.0))


LONG = ["area_code", "item_code", "year", "element", "value"]
HISTORY_SECTORS = ("Maize", "Wheat", "Sugar crops", "Oil palm")


# ---------------------------------------------------------------- recipe parameters


def fold_groups(steps: Sequence[dict]) -> list[tuple[str, int, int, list[int]]]:
    """Fold groups (sector, step_no, source, sinks) in recipe order."""
    groups: dict[tuple[str, int, int], list[int]] = {}
    for s in steps:
        if s["action"] == "fold" and s["input_code"] is not None:
            groups.setdefault((s["sector"], s["step_no"], s["target_code"]), []).append(int(s["input_code"]))
    return [(k[0], k[1], int(k[2]), sorted(set(v))) for k, v in sorted(groups.items())]


#: Sector and step of the fold that single-step jobs convert unless they are given items: a plain one, and one with an oil.
DEFAULT_FOLD = ("Other grains", 5)
DEFAULT_OIL_FOLD = ("Nuts and seeds", 6)


def default_fold(steps: Sequence[dict], step: tuple[str, int] = DEFAULT_FOLD) -> tuple[int, list[int]]:
    """Source and sinks of a recipe step, whatever data there are."""
    return next((source, sinks) for sector, step_no, source, sinks in fold_groups(steps) if (sector, step_no) == step)


def default_oil_fold(steps: Sequence[dict]) -> tuple[int, list[int], int, float]:
    """Source, sinks, oil and oil share of the default oil step; its oil is the sink that a 'feed' step names."""
    source, sinks = default_fold(steps, DEFAULT_OIL_FOLD)
    shares = {int(s["target_code"]): float(s["share"]) for s in steps if s["action"] == "feed"}
    oil = next(k for k in sinks if k in shares)
    return source, sinks, oil, shares[oil]


# ---------------------------------------------------------------- single steps


def _adjusted(src: Sources) -> DataFrame:
    return src.adjusted


def scale_to_primary(
    spark: SparkSession, root: str, source: int | None = None, sinks: Sequence[int] | None = None
) -> DataFrame:
    """Sinks of one fold step divided by the world extraction rate, with their pooled sum.

    Without items, the step ``DEFAULT_FOLD`` of the recipes is converted.
    """
    src = Sources(spark, root)
    if source is None:
        source, sinks = default_fold(src.steps())
    adj = _adjusted(src)
    totals = eq.world_totals(adj, [source, *sinks])
    out = sum(totals.get(k, (0.0, 0.0))[0] for k in sinks)
    inp = totals.get(source, (0.0, 0.0))[1]
    return eq.scale_to_primary(adj, source, list(sinks), eq.inverse_rate(out, inp))


def _fold(src: Sources, sources: Sequence[int], sinks: Sequence[int]) -> DataFrame:
    adj = _adjusted(src).filter(F.col("item_code").isin(*sources, *sinks))
    totals = eq.world_totals(adj)
    weights = eq.weights_frame(src.spark, eq.fold_weights(list(sources), list(sinks), totals))
    folded = eq.apply_weights(adj, weights)
    return eq.to_long(folded, CELL).select(*LONG)


def fold_into_source(
    spark: SparkSession, root: str, source: int | None = None, sinks: Sequence[int] | None = None
) -> DataFrame:
    """One fold step: sinks as primary equivalents added to their source, balance re-closed."""
    src = Sources(spark, root)
    if source is None:
        source, sinks = default_fold(src.steps())
    return _fold(src, [source], sinks)


def fold_into_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every joint step on its own: its products folded into several sources by their world shares of processing."""
    src = Sources(spark, root)
    steps: dict[tuple[str, int], tuple[set[int], set[int]]] = {}
    for r in src.table("joint_steps").collect():
        sources, sinks = steps.setdefault((r["sector"], r["step_no"]), (set(), set()))
        sources.add(r["target_code"])
        sinks.add(r["input_code"])
    adj = _adjusted(src)
    totals = eq.world_totals(adj, set().union(*[a | b for a, b in steps.values()]))
    rows = []
    for (sector, step_no), (sources, sinks) in sorted(steps.items()):
        rows += eq.joint_fold(sorted(sources), sorted(sinks), totals).rows(f"{step_no} {sector}")
    long = eq.to_long(eq.apply_weights(adj, eq.weights_frame(spark, rows)), ("sector", *CELL))
    label = F.split("sector", " ", 2)
    return long.select(label[1].alias("sector"), label[0].cast("int").alias("step_no"), *LONG)


def net_own_production(spark: SparkSession, root: str) -> DataFrame:
    """Items of 'net' steps with their own production taken out of processing."""
    src = Sources(spark, root)
    steps = src.table("process_steps").filter(F.col("action") == "net").select(F.col("target_code").alias("item_code")).distinct()
    adj = _adjusted(src).join(F.broadcast(steps), "item_code", "left_semi")
    return eq.net_own_production(adj)


def add_coproduct(spark: SparkSession, root: str, share_of: str = "main") -> DataFrame:
    """Items of 'feed' and 'other' steps with their unreported co-product added.

    The recipe's share is that of the ``main`` product, or with ``share_of="coproduct"`` that of the co-product.
    """
    src = Sources(spark, root)
    shares = (
        src.table("process_steps")
        .filter(F.col("action").isin("feed", "other"))
        .groupBy(F.col("target_code").alias("item_code"))
        .agg(F.min(F.struct("sector", "step_no", "share", "action")).alias("_s"))
        .select("item_code", F.col("_s.share").alias("share"), F.col("_s.action").alias("action"))
    )
    return eq.add_coproduct(_adjusted(src), shares, share_of)


def scale_local(
    spark: SparkSession, root: str, source: int | None = None, sinks: Sequence[int] | None = None
) -> DataFrame:
    """Earlier conversion of one fold group with a rate per area and year."""
    src = Sources(spark, root)
    if source is None:
        source, sinks = default_fold(src.steps())
    out = eq.scale_local(_adjusted(src), source, list(sinks))
    return eq.to_long(out, CELL).select(*LONG)


def scale_local_oil(
    spark: SparkSession,
    root: str,
    source: int | None = None,
    sinks: Sequence[int] | None = None,
    oil: int | None = None,
    oil_share: float | None = None,
) -> DataFrame:
    """Earlier oilseed conversion: missing cake imputed as feed of the oil, then local rates."""
    src = Sources(spark, root)
    if source is None:
        source, sinks, oil, oil_share = default_oil_fold(src.steps())
    out = eq.scale_local(_adjusted(src), source, list(sinks), oil=oil, oil_share=oil_share)
    return eq.to_long(out, CELL).select(*LONG)


#: The primary item that the old food balance sheets lack.
INJECTED_ITEM = "Oil palm fruit"


def inject_primary(
    spark: SparkSession, root: str, item_code: int | None = None, group_code: int | None = None
) -> DataFrame:
    """Rows of a primary item added to every (area, year) of the old sheets that lack its group.

    By default the oil palm fruit and its product group. Values are tonnes, like the sheets.
    """
    src = Sources(spark, root)
    panel = src.panel
    fbsh = pnl.domain_rows(panel, "FBSH")
    if item_code is None:
        outline = src.table("commodities").withColumn("fbs_code", F.last("fbs_code", ignorenulls=True).over(Window.orderBy("row_no")))
        head = outline.filter(F.col("item") == INJECTED_ITEM).select("fbs_code", "item_code").first()
        group_code, item_code = head["fbs_code"], head["item_code"]
    have = fbsh.filter(F.col("item_code") == group_code).select("area_code", "year").distinct()
    cells = fbsh.select("area_code", "year").distinct().join(have, ["area_code", "year"], "left_anti")
    labels = fbsh.select("element").distinct()
    prod = (
        pnl.domain_rows(panel, "QCL", ["Production"])
        .filter(F.col("item_code") == item_code)
        .groupBy("area_code", "year")
        .agg(F.sum("value").alias("_p"))
    )
    amount = F.coalesce(F.col("_p"), F.lit(0.0))
    rows = cells.join(prod, ["area_code", "year"], "left").crossJoin(F.broadcast(labels))
    value = F.when(F.col("element").isin("Production", "Processed"), amount).otherwise(F.lit(0.0))
    return rows.select("area_code", F.lit(group_code).cast("bigint").alias("item_code"), "year", "element", value.alias("value"))


# ---------------------------------------------------------------- sector recipes


def staged_balances(spark: SparkSession, root: str) -> DataFrame:
    """The balances of all tiers, shared by all jobs until an input file changes."""
    return Sources(spark, root).shared_balances()


@dataclass(frozen=True)
class Recipe:
    """One sector's steps, the items they and the outline name, and what its items are made of in the end."""

    sector: str
    items: frozenset[int]
    inputs: frozenset[int]
    walk: eq.RecipeWalk


def sector_recipes(src: Sources, balances: DataFrame) -> list[Recipe]:
    """Every sector's recipe, walked over world totals of the balances. Recipes are configuration of a fixed size."""
    steps, joint = src.steps(), [r.asDict() for r in src.table("joint_steps").collect()]
    items: dict[str, set[int]] = {}
    inputs: dict[str, set[int]] = {}
    for r in src.sector_items().collect():
        items.setdefault(r["sector"], set()).add(int(r["item_code"]))
    for s in (*steps, *joint):
        action = s.get("action", "fold")
        named = {s["input_code"], None if action == "pool" else s["target_code"]} - {None}
        items.setdefault(s["sector"], set()).update(named)
        if action == "fold":
            inputs.setdefault(s["sector"], set()).update({s["input_code"]} - {None})
    totals = eq.world_totals(balances, set().union(*items.values()))
    return [
        Recipe(
            sector, frozenset(mine), frozenset(inputs.get(sector, ())),
            eq.walk_recipe([s for s in steps if s["sector"] == sector], mine, totals, [s for s in joint if s["sector"] == sector]),
        )
        for sector, mine in sorted(items.items())
    ]


def sector_weights(src: Sources, balances: DataFrame) -> DataFrame:
    """Weights of every sector's recipe, per item left at its end."""
    return eq.weights_frame(src.spark, [row for recipe in sector_recipes(src, balances) for row in recipe.walk.rows(recipe.sector)])


def recipe_series(recipes: Sequence[Recipe]) -> list[tuple]:
    """Weights that turn balances into two series per sector, labelled "APE sector" and "Primary sector".

    APE sums all that is left at the end of the recipe; Primary sums the items that no step folds into another. Every item
    of the sector has a row, so that areas with nothing but folded items get a row of zeros.
    """
    rows = []
    for recipe in recipes:
        left = {item: [0.0] * 5 for item in recipe.items}
        for parts in recipe.walk.comp.values():
            for item, weights in parts.items():
                left[item] = [a + b for a, b in zip(left[item], weights, strict=True)]
        rows += [(f"APE {recipe.sector}", 0, item, *weights) for item, weights in sorted(left.items())]
        rows += [(f"Primary {recipe.sector}", 0, item, *[float(item not in recipe.inputs)] * 2, 0.0, 0.0, 0.0) for item in sorted(recipe.items)]
    return rows


def sector_items_converted(spark: SparkSession, root: str) -> tuple[Sources, DataFrame, DataFrame]:
    """The inputs, the staged balances, and those balances as primary equivalents."""
    src = Sources(spark, root)
    balances = staged_balances(spark, root)
    weights = sector_weights(src, balances)
    return src, balances, eq.apply_weights(balances, weights)


def sector_primary_equivalents(spark: SparkSession, root: str) -> DataFrame:
    """Every sector's recipe run over the balances: its primary equivalents (APE) and its primary items, per area and year.

    Items that a recipe names but no balance holds are written to the table ``recipe_items_without_balance`` in the shared folder.
    """
    src = Sources(spark, root)
    balances = src.shared_balances()
    recipes = sector_recipes(src, balances)
    named = spark.createDataFrame([(r.sector, i) for r in recipes for i in sorted(r.items)], "sector string, item_code bigint")
    named.join(balances, "item_code", "left_anti").write.parquet(job_dir(spark, "recipe_items_without_balance", fresh=True))
    series = eq.apply_weights(balances, eq.weights_frame(spark, recipe_series(recipes)), also=("area_harvested",))
    label = F.split("sector", " ", 2)
    return series.select(label[1].alias("sector"), label[0].alias("series"), "area_code", "year", "area_harvested", *BALANCE_COLUMNS)


def primary_items(src: Sources) -> DataFrame:
    """Primary items per sector: harvested somewhere, or a recipe root (never folded into another item)."""
    harvested = (
        pnl.domain_rows(src.panel, "QCL", ["Area harvested"])
        .groupBy("item_code")
        .agg(F.sum("value").alias("_h"))
        .filter(F.col("_h") > 0)
        .select("item_code")
    )
    steps = src.table("process_steps")
    folds = steps.filter(F.col("action") == "fold")
    roots = folds.select(F.col("target_code").alias("item_code")).distinct().join(
        folds.select(F.col("input_code").alias("item_code")), "item_code", "left_anti"
    )
    prim = harvested.unionByName(roots).distinct()
    return src.sector_items().join(prim, "item_code", "left_semi")


def aggregate_equivalents(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's primary-equivalent (APE) and primary-only series by model region.

    APE sums every converted item of the sector but takes its production from the
    primary series, so processed goods are not counted twice.
    """
    src, balances, items = sector_items_converted(spark, root)
    prim = balances.join(F.broadcast(primary_items(src)), "item_code")
    regions = src.regions.select("area_code", "region_id")

    def regional(df: DataFrame) -> DataFrame:
        return (
            df.join(regions, "area_code", "left")
            .groupBy("sector", "region_id", "year")
            .agg(*[F.sum(c).alias(c) for c in BALANCE_COLUMNS])
        )

    ape = regional(items)
    primary = regional(prim)
    own = primary.select(
        F.col("sector").alias("_s"), F.col("region_id").alias("_r"), F.col("year").alias("_y"), F.col("production").alias("_pp")
    )
    # Areas without a region form a group of their own, with a null region.
    same = (F.col("sector") == F.col("_s")) & F.col("region_id").eqNullSafe(F.col("_r")) & (F.col("year") == F.col("_y"))
    ape = ape.join(own, same, "left").withColumn("production", F.coalesce(F.col("_pp"), F.lit(0.0)))
    ape = ape.drop("_s", "_r", "_y", "_pp")
    ape = close(ape)
    both = ape.select("sector", F.lit("APE").alias("series"), "region_id", "year", *BALANCE_COLUMNS).unionByName(
        primary.select("sector", F.lit("Primary").alias("series"), "region_id", "year", *BALANCE_COLUMNS)
    )
    return both.unpivot(["sector", "series", "region_id", "year"], list(BALANCE_COLUMNS), "element", "value")


# Balance columns against the published food balance labels of the panel.
PUBLISHED_LABELS = (
    ("production", "Production"),
    ("import", "Import"),
    ("export", "Export"),
    ("processed", "Processed"),
    ("food", "Food"),
    ("feed", "Feed"),
    ("seed", "Seed"),
    ("other_uses", "Other uses"),
    ("loss", "Loss"),
    ("stock_variation", "Stock Variation"),
    ("residuals", "Residuals"),
)


def compare_to_published(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's APE and primary series beside published food balance totals, by region and year.

    Published totals are the new food balances of the sector's product groups, in
    thousand tonnes like the balances.
    """
    series = aggregate_equivalents(spark, root)
    src = Sources(spark, root)
    crosswalk = item_crosswalk_groups(src)
    fbs = pnl.domain_rows(src.panel, "FBS").filter(F.col("year").isin(*BALANCE_YEARS))
    label_to_col = F.create_map(*[x for col, lab in PUBLISHED_LABELS for x in (F.lit(lab), F.lit(col))])
    pub = (
        fbs.join(F.broadcast(crosswalk), fbs["item_code"] == crosswalk["fbs_code"])
        .join(src.regions.select("area_code", "region_id"), "area_code", "left")
        .groupBy("sector", "region_id", "year", label_to_col[F.col("element")].alias("element"))
        .agg((F.sum("value") / 1000).alias("published"))
        .filter(F.col("element").isNotNull())
    )
    wide = series.groupBy("sector", "region_id", "year", "element").agg(
        F.max(F.when(F.col("series") == "APE", F.col("value"))).alias("ape"),
        F.max(F.when(F.col("series") == "Primary", F.col("value"))).alias("primary"),
    )
    keys = ["sector", "region_id", "year", "element"]
    # Grouping, unlike a join, brings the null regions of both sides together.
    both = wide.unionByName(pub, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("ape", "primary", "published")])


def item_crosswalk_groups(src: Sources) -> DataFrame:
    """Distinct (fbs_code, sector) of the outline with group codes filled down."""
    w = Window.orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    outline = src.table("commodities").select(
        "sector", F.last("fbs_code", ignorenulls=True).over(w).alias("fbs_code")
    )
    return outline.filter(F.col("sector").isNotNull() & F.col("fbs_code").isNotNull()).distinct()


# Model baseline columns and the balance elements they stand for.
BASELINE_ELEMENTS = (
    ("prod_mt", "Production"),
    ("food_mt", "Food"),
    ("feed_mt", "Feed"),
    ("grossexp_mt", "Export"),
    ("grossimp_mt", "Import"),
)


def harmonize_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The model baseline in long form with balance element names, million tonnes."""
    base = Sources(spark, root).table("model_baseline").filter(
        F.col("grossexp_mt").isNotNull() & F.col("grossimp_mt").isNotNull()
    )
    other = F.when(
        F.col("biofuels_mt").isNull() & F.col("otheruses_mt").isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce("biofuels_mt", F.lit(0.0)) + F.coalesce("otheruses_mt", F.lit(0.0)))
    entries = [F.struct(F.lit(e).alias("element"), F.col(c).alias("value")) for c, e in BASELINE_ELEMENTS]
    entries.insert(3, F.struct(F.lit("Other uses").alias("element"), other.alias("value")))
    return base.select("region_id", "sector", "year", F.inline(F.array(*entries))).select(
        "region_id", "sector", "year", "element", "value"
    )


# New balance columns and the comparison element each goes to; the rest is 'Others'.
COMPARED = (
    ("production", "Production"),
    ("food", "Food"),
    ("feed", "Feed"),
    ("other_uses", "Other uses"),
    ("export", "Export"),
    ("import", "Import"),
    ("seed", "Others"),
    ("loss", "Others"),
    ("processed", "Others"),
)


def compare_to_baseline(spark: SparkSession, root: str, baseline_year: int = 2015) -> DataFrame:
    """Five-year means of the new APE series against the older model baseline, million tonnes.

    New is the 2014-2018 sum divided by 5, per region, sector and element, minor
    uses merged as 'Others'; Old is the baseline year, missing as 0.
    """
    series = aggregate_equivalents(spark, root).filter(F.col("series") == "APE")
    to_elem = F.create_map(*[x for c, e in COMPARED for x in (F.lit(c), F.lit(e))])
    new = (
        series.filter(F.col("year").isin(*BALANCE_YEARS))
        .withColumn("element", to_elem[F.col("element")])
        .filter(F.col("element").isNotNull())
        .groupBy("region_id", "sector", "element")
        .agg((F.coalesce(F.sum("value"), F.lit(0.0)) / len(BALANCE_YEARS) / 1000).alias("new"))
    )
    old = (
        harmonize_baseline(spark, root)
        .filter(F.col("year") == baseline_year)
        .groupBy("region_id", "sector", "element")
        .agg(F.sum("value").alias("old"))
    )
    keys = ["region_id", "sector", "element"]
    out = new.join(old, keys, "left").withColumn("old", F.coalesce(F.col("old"), F.lit(0.0)))
    return out.select(*keys, "new", "old", (F.col("new") - F.col("old")).alias("difference"))


def sector_report(spark: SparkSession, root: str, sectors: Sequence[str] | None = None) -> DataFrame:
    """Several sectors' regional APE series stacked under their labels, years as columns, with period means."""
    series = aggregate_equivalents(spark, root).filter(F.col("series") == "APE")
    if sectors:
        series = series.filter(F.col("sector").isin(*sectors))
    rows = series.filter(F.col("year").isin(*BALANCE_YEARS)).groupBy(
        F.col("sector").alias("label"), "region_id", "element"
    ).agg(
        *[F.max(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in BALANCE_YEARS],
        (F.coalesce(F.sum("value"), F.lit(0.0)) / len(BALANCE_YEARS)).alias("fixed_mean"),
        F.avg("value").alias("present_mean"),
    )
    return rows


# ---------------------------------------------------------------- processing depth


def recipe_processing_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every recipe item below its primary roots, and how many roots it reaches.

    Resolved layer by layer: an item is placed once all its parents are placed,
    one step deeper than the deepest of them (longest path). Items on a cycle, or
    below one, are never placed and get NULL. Each layer is a join over the
    edges; the placed set is checkpointed to the shared folder so lineage stays short.
    """
    from cropledger.session import shared_dir

    shared_dir(spark)
    steps = Sources(spark, root).table("process_steps")
    edges = (
        steps.filter((F.col("action") == "fold") & F.col("input_code").isNotNull())
        .select(F.col("input_code").alias("child"), F.col("target_code").alias("parent"))
        .distinct()
    )
    items = edges.select(F.col("child").alias("item_code")).unionByName(
        edges.select(F.col("parent").alias("item_code"))
    ).distinct()
    n_parents = edges.groupBy("child").agg(F.count(F.lit(1)).alias("_np"))
    placed = items.join(edges.withColumnRenamed("child", "item_code"), "item_code", "left_anti").select(
        "item_code", F.lit(0).alias("depth"), F.array(F.col("item_code")).alias("roots")
    ).checkpoint()
    while True:
        reach = edges.join(placed.withColumnRenamed("item_code", "parent"), "parent")
        ready = (
            reach.groupBy("child")
            .agg(
                F.count(F.lit(1)).alias("_nr"),
                F.max("depth").alias("_d"),
                F.array_distinct(F.flatten(F.collect_list("roots"))).alias("roots"),
            )
            .join(n_parents, "child")
            .filter(F.col("_nr") == F.col("_np"))
            .select(F.col("child").alias("item_code"), (F.col("_d") + 1).alias("depth"), "roots")
            .join(placed.select("item_code"), "item_code", "left_anti")
        ).checkpoint()
        if ready.isEmpty():
            break
        placed = placed.unionByName(ready).checkpoint()
    return items.join(placed, "item_code", "left").select(
        "item_code",
        F.col("depth").cast("int").alias("depth"),
        F.size("roots").cast("int").alias("root_count"),
    ).withColumn("root_count", F.when(F.col("depth").isNotNull(), F.col("root_count")))


def scale_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Per sector, area and year: convert by processing depth with compounded local rates.

    Level k items are divided by r1 x ... x rk, where rk is the production of
    level k over the processing of level k - 1 in that area and year (1 when
    undefined, infinite or 0). The levels are summed, processed loses the
    non-primary production, only primary production is kept, and the gap between
    supply and reported uses is returned.
    """
    src = Sources(spark, root)
    depth = recipe_processing_depth(spark, root).filter(F.col("depth").isNotNull())
    steps = src.table("process_steps").filter(F.col("action") == "fold")
    sector_of = (
        steps.select("sector", F.col("target_code").alias("item_code"))
        .unionByName(steps.select("sector", F.col("input_code").alias("item_code")))
        .filter(F.col("item_code").isNotNull())
        .distinct()
    )
    levels = sector_of.join(depth, "item_code").select("sector", "item_code", F.col("depth").alias("level"))
    bal = src.adjusted.join(F.broadcast(levels), "item_code")
    per_level = bal.groupBy("sector", "area_code", "year", "level").agg(
        F.sum("production").alias("_p"), F.sum("processed").alias("_q")
    )
    cell = Window.partitionBy("sector", "area_code", "year").orderBy("level")
    # A level without rows has no processing, so the one after it keeps rate 1.
    prev_q = F.when(F.lag("level").over(cell) == F.col("level") - 1, F.lag("_q").over(cell))
    r = F.when(
        F.col("_p").isNotNull() & prev_q.isNotNull() & (F.col("_p") != 0) & (prev_q != 0), F.col("_p") / prev_q
    ).otherwise(F.lit(1.0))
    staged = per_level.withColumn("_r", F.when(F.col("level") == 0, F.lit(1.0)).otherwise(r))
    # Compounded factor of a level: the product of the rates from level 1 down to it.
    staged = staged.withColumn(
        "_f",
        F.aggregate(
            F.collect_list("_r").over(cell.rowsBetween(Window.unboundedPreceding, 0)),
            F.lit(1.0),
            lambda acc, x: acc * x,
        ),
    ).select("sector", "area_code", "year", "level", "_f")
    scaled = bal.join(staged, ["sector", "area_code", "year", "level"])
    flows = [c for c in eq.CARRIED]
    uses = ("food", "feed", "seed", "other_uses", "loss")
    sums = scaled.groupBy("sector", "area_code", "year").agg(
        *[F.sum(F.col(c) / F.col("_f")).alias(c) for c in flows if c != "production"],
        F.sum(F.when(F.col("level") == 0, F.col("production"))).alias("production"),
        F.sum(F.when(F.col("level") > 0, F.col("production") / F.col("_f"))).alias("_nonprimary"),
        F.sum("residuals").alias("reported_residuals"),
    )
    sums = sums.withColumn("processed", F.col("processed") - F.coalesce(F.col("_nonprimary"), F.lit(0.0)))
    gap = (z("opening_stocks") + z("production") - z("export") + z("import")) - (
        z("closing_stocks") + z("processed") + sum(z(u) for u in uses) + z("reported_residuals")
    )
    return sums.select(
        "sector", "area_code", "year", *[c for c in flows], "reported_residuals", gap.alias("gap")
    )


# ---------------------------------------------------------------- long history


def splice_eras(new: DataFrame, old: DataFrame) -> DataFrame:
    """Join two statistical eras (thousand tonnes, wide) into one series with a net identity.

    The old era's stock variation has the opposite sign and is negated. Supply is
    production - export + import; demand the domestic uses plus stock variation.
    Stocks are rebuilt backwards from the latest opening stock (missing as 0).
    """
    both = new.unionByName(old.withColumn("stock_variation", -F.col("stock_variation")))
    both = both.withColumn("supply", z("production") - z("export") + z("import")).withColumn(
        "demand", z("feed") + z("food") + z("loss") + z("processed") + z("seed") + z("other_uses") + z("stock_variation")
    ).withColumn("residual", F.col("supply") - F.col("demand"))
    keys = [c for c in ("sector", "area_code", "item_code") if c in both.columns]
    return backcast_stocks(both, keys=tuple(keys))


ERA_LABELS = {
    "Production": "production",
    "Import": "import",
    "Export": "export",
    "Processed": "processed",
    "Food": "food",
    "Tourist consumption": "food",
    "Feed": "feed",
    "Seed": "seed",
    "Other uses": "other_uses",
    "Loss": "loss",
    "Stock Variation": "stock_variation",
    "Opening stocks": "opening_stocks",
}


def _sheet_wide(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[
            (F.sum(F.when(F.col("element").isin(*[lab for lab, to in ERA_LABELS.items() if to == c]), F.col("value"))) / 1000).alias(c)
            for c in dict.fromkeys(ERA_LABELS.values())
        ]
    )


def splice_history(spark: SparkSession, root: str, split_year: int = 2014, first_year: int = 1974) -> DataFrame:
    """New and old food balances of each product group spliced into one long series.

    Years from ``split_year`` come from the new sheets, earlier years from the old
    ones; both in thousand tonnes, one sign convention, stocks rebuilt.
    """
    panel = Sources(spark, root).panel
    keys = ["area_code", "item_code", "year"]
    new = _sheet_wide(pnl.domain_rows(panel, "FBS").filter(F.col("year") >= split_year), keys)
    old = _sheet_wide(
        pnl.domain_rows(panel, "FBSH").filter(F.col("year").between(first_year, split_year - 1)), keys
    )
    new = new.withColumn("era", F.lit("new"))
    old = old.withColumn("era", F.lit("old"))
    return splice_eras(new, old)


def history_primary_equivalents(spark: SparkSession, root: str, sectors: Sequence[str] = HISTORY_SECTORS) -> DataFrame:
    """Long-history primary equivalents for four crops: earlier conversion of the accounts spliced to the old sheets.

    From 2014 the adjusted accounts of the sector's items pass through its recipe in
    step order with local rates and are summed, production taken from the primary items. Before
    2014 the old sheets' product groups of the sector already are primary
    equivalents. The eras are spliced per sector and area.
    """
    src = Sources(spark, root)
    steps = src.steps()
    outline = src.sector_items().filter(F.col("sector").isin(*sectors)).collect()
    items, rates = [], []
    for sector in sectors:
        members = [r["item_code"] for r in outline if r["sector"] == sector]
        walked = eq.walk_local(sector, [s for s in steps if s["sector"] == sector], members)
        items += walked[0]
        rates += walked[1]
    path = job_dir(spark, "history_accounts", fresh=True)
    src.adjusted.filter(F.col("item_code").isin([i[1] for i in items])).write.parquet(path)
    prim = primary_items(src).select("item_code", F.lit(True).alias("_prim"))
    conv = eq.convert_local(spark.read.parquet(path), items, rates)
    conv = conv.join(F.broadcast(prim), "item_code", "left")
    era_cols = list(dict.fromkeys(ERA_LABELS.values()))
    new = conv.groupBy("sector", "area_code", "year").agg(
        *[F.sum(c).alias(c) for c in era_cols if c != "production"],
        F.sum(F.when(F.col("_prim"), F.col("production"))).alias("production"),
    )
    groups = item_crosswalk_groups(src).filter(F.col("sector").isin(*sectors))
    old_rows = pnl.domain_rows(src.panel, "FBSH").filter(F.col("year").between(1974, 2013))
    old_rows = old_rows.join(F.broadcast(groups), old_rows["item_code"] == groups["fbs_code"])
    old = _sheet_wide(old_rows, ["sector", "area_code", "year"])
    new = new.select("sector", "area_code", "year", *era_cols).withColumn("era", F.lit("new"))
    old = old.select("sector", "area_code", "year", *era_cols).withColumn("era", F.lit("old"))
    return splice_eras(new, old)
