"""Annual series: gap filling, stock rebuilding, price imputation and rebasing.

Every window here is partitioned by a series key (area, item[, element]); a series
holds at most one row per year, so no partition grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropledger.functions.columns import ratio


def fill_gaps(
    df: DataFrame,
    keys: tuple[str, ...],
    columns: Iterable[str],
    order: str = "year",
    forward_first: bool = True,
) -> DataFrame:
    """Fill NULLs from neighbouring rows of each series: forward then backward (or reverse)."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy(order).rowsBetween(0, Window.unboundedFollowing)
    out = df
    for c in columns:
        fwd = F.last(c, ignorenulls=True).over(before)
        bwd = F.first(c, ignorenulls=True).over(after)
        filled = F.coalesce(F.col(c), fwd, bwd) if forward_first else F.coalesce(F.col(c), bwd, fwd)
        out = out.withColumn(c, filled)
    return out


def backcast_stocks(
    df: DataFrame,
    keys: tuple[str, ...] = ("area_code", "item_code"),
    opening: str = "opening_stocks",
    variation: str = "stock_variation",
    last_year: int | None = None,
) -> DataFrame:
    """Rebuild opening and closing stocks from the latest opening stock and the variations.

    With T the series' latest year (or ``last_year``):
    opening(t) = opening(T) - sum of variation(y) for t <= y < T, and
    closing = opening + variation. Missing values count as 0.
    """
    whole = Window.partitionBy(*keys)
    down = Window.partitionBy(*keys).orderBy(F.col("year").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    o = F.coalesce(F.col(opening), F.lit(0.0))
    v = F.coalesce(F.col(variation), F.lit(0.0))
    t = F.lit(last_year) if last_year is not None else F.max("year").over(whole)
    staged = df.withColumn("_o", o).withColumn("_v", v).withColumn("_t", t)
    open_t = F.max(F.when(F.col("year") == F.col("_t"), F.col("_o"))).over(whole)
    later = F.sum(F.when(F.col("year") < F.col("_t"), F.col("_v")).otherwise(F.lit(0.0))).over(down)
    staged = staged.withColumn(opening, open_t - later)
    return staged.withColumn("closing_stocks", F.col(opening) + F.col("_v")).drop("_o", "_v", "_t")


def lift_stocks(
    df: DataFrame,
    keys: tuple[str, ...] = ("area_code", "item_code"),
    opening: str = "opening_stocks",
    closing: str = "closing_stocks",
    shift_col: str | None = "shift",
) -> DataFrame:
    """Shift each stock series up just enough that no opening or closing stock is negative."""
    whole = Window.partitionBy(*keys)
    low = F.least(F.min(opening).over(whole), F.min(closing).over(whole))
    shift = F.greatest(F.lit(0.0), -low)
    out = df.withColumn("_shift", shift)
    out = out.withColumn(opening, F.col(opening) + F.col("_shift")).withColumn(
        closing, F.col(closing) + F.col("_shift")
    )
    if shift_col:
        return out.withColumnRenamed("_shift", shift_col)
    return out.drop("_shift")


def impute_prices(prices: DataFrame, keys: tuple[str, ...] = ("area_code", "item_code")) -> DataFrame:
    """Fill missing prices as base price x index / base index.

    ``prices``: keys, year, price, price_index. The base is the series' latest
    year with a price (not the nearest one): ``max_by`` over the series picks
    that year's price and index in one pass.
    """
    whole = Window.partitionBy(*keys)
    base = F.max_by(
        F.struct(F.col("price").alias("p"), F.col("price_index").alias("i")),
        F.when(F.col("price").isNotNull(), F.col("year")),
    ).over(whole)
    out = prices.withColumn("_b", base)
    filled = ratio(F.col("_b.p") * F.col("price_index"), F.col("_b.i"))
    filled = F.when(
        F.col("price_index").isNotNull() & F.col("_b.i").isNotNull() & (F.col("_b.i") != 0), filled
    )
    return out.select(
        *keys,
        "year",
        F.coalesce(F.col("price"), filled).alias("price"),
        (F.col("price").isNull() & filled.isNotNull()).alias("imputed"),
    )


def rebase_index(
    df: DataFrame, keys: tuple[str, ...], base_year: int, value: str = "value", digits: int = 2
) -> DataFrame:
    """100 x value / the base year's value, rounded half to even; NULL without a base."""
    whole = Window.partitionBy(*keys)
    base = F.max(F.when(F.col("year") == base_year, F.col(value))).over(whole)
    return df.withColumn("index", F.bround(100 * ratio(F.col(value), base), digits))


def find_gaps(
    rows: DataFrame,
    keys: tuple[str, ...] = ("area_code", "item_code", "element"),
    first_year: int = 1973,
    last_year: int = 2018,
    exempt: Iterable[int] = (),
    exempt_col: str = "area_code",
) -> DataFrame:
    """Missing years inside [first_year, last_year] of every series that has a value there.

    Each series gathers its own years (at most one per year of the span, so the
    group is bounded) and the difference with the full span is exploded.
    """
    present = rows.filter(F.col("value").isNotNull() & F.col("year").between(first_year, last_year))
    exempt = list(exempt)
    if exempt:
        present = present.filter(~F.col(exempt_col).isin(*exempt))
    years = present.groupBy(*keys).agg(F.collect_set("year").alias("_y"))
    span = F.sequence(F.lit(first_year), F.lit(last_year))
    return years.select(*keys, F.explode(F.array_except(span, F.col("_y"))).alias("year"))
