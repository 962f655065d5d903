"""The long panel every balance job starts from, and simple selections over it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropledger.functions.names import ACCOUNT_COLUMNS, ACCOUNT_LABELS, LABEL_RECODES, THOUSAND_UNITS

PANEL_COLUMNS = ("domain_code", "area_code", "item_code", "element", "year", "value")


def group_codes(area_groups: DataFrame) -> DataFrame:
    """Aggregate area codes (World, continents, groupings) as a one-column key set."""
    return area_groups.select(F.col("group_code").alias("area_code")).distinct()


def recode_label(element: Column) -> Column:
    """Trimmed element label with the published variants unified."""
    trimmed = F.trim(element)
    out = trimmed
    for published, unified in reversed(list(LABEL_RECODES.items())):
        out = F.when(trimmed == F.lit(published), F.lit(unified)).otherwise(out)
    return out


def clean_domain_panel(facts: DataFrame, area_groups: DataFrame) -> DataFrame:
    """Current facts -> panel: no aggregates, unified labels, values in whole units.

    Drops aggregate areas, the food balance subtotal items (2501 and 2900 up) and
    per-capita elements (codes below 5000). Values in thousands are scaled up.
    Rows that end with the same label for one domain, area, item and year are
    summed; the sum is NULL only when every value is NULL.
    """
    fbs = F.col("domain_code").isin("FBS", "FBSH")
    subtotal = (F.col("item_code") == 2501) | (F.col("item_code") >= 2900)
    kept = facts.filter(~(fbs & subtotal) & (F.col("element_code") >= 5000)).join(
        group_codes(area_groups), "area_code", "left_anti"
    )
    value = F.when(F.col("unit").isin(*THOUSAND_UNITS), F.col("value") * 1000).otherwise(
        F.col("value")
    )
    return (
        kept.select(
            "domain_code",
            "area_code",
            "item_code",
            recode_label(F.col("element")).alias("element"),
            "year",
            value.alias("value"),
        )
        .groupBy("domain_code", "area_code", "item_code", "element", "year")
        .agg(F.sum("value").alias("value"))
        .select(*PANEL_COLUMNS)
    )


def convert_units(rows: DataFrame, factors: Mapping[int, float], default: float = 1.0) -> DataFrame:
    """``rows`` with ``value`` multiplied by the factor of its item, or by ``default`` for items without one."""
    factor = F.lit(float(default))
    if factors:
        listed = F.create_map(*[F.lit(x) for item, by in factors.items() for x in (int(item), float(by))])
        factor = F.coalesce(F.try_element_at(listed, F.col("item_code").cast("int")), factor)
    return rows.withColumn("value", F.col("value") * factor)


def classify_primary(
    panel: DataFrame, outline: DataFrame | None = None, processed_names: str | None = None, extra: Iterable[int] = ()
) -> DataFrame:
    """Production items with their harvested area and whether they are primary.

    An item is primary if any area harvests it or if ``extra`` lists it. With the pattern ``processed_names``, items
    whose name in ``outline`` does not match it are primary too; items without a name there are not.
    """
    area = F.when(F.col("element") == "Area harvested", F.col("value"))
    items = domain_rows(panel, "QCL").groupBy("item_code").agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("harvested"))
    primary = (F.col("harvested") > 0) | F.col("item_code").isin(*extra)
    if processed_names is not None:
        items = items.join(outline.select("item_code", "item"), "item_code", "left")
        primary = primary | F.coalesce(~F.col("item").rlike(processed_names), F.lit(False))
    return items.select("item_code", "harvested", primary.alias("primary"))


def domain_rows(panel: DataFrame, domain: str, elements: Iterable[str] | None = None) -> DataFrame:
    rows = panel.filter(F.col("domain_code") == domain)
    if elements is not None:
        rows = rows.filter(F.col("element").isin(*list(elements)))
    return rows


def slice_panel(
    panel: DataFrame,
    domain: str = "SCL",
    years: tuple[int, int] = (2014, 2018),
    items: Iterable[int] | None = None,
    pattern: str | None = "(?i)stock",
    negate: bool = False,
) -> DataFrame:
    """Rows of one domain and year range, optionally by item list and element regex."""
    rows = panel.filter(
        (F.col("domain_code") == domain) & F.col("year").between(years[0], years[1])
    )
    if items is not None:
        rows = rows.filter(F.col("item_code").isin(*list(items)))
    if pattern is not None:
        match = F.col("element").rlike(pattern)
        rows = rows.filter(~match if negate else match)
    return rows.select("area_code", "item_code", "element", "year", "value")


def element_wide(
    rows: DataFrame,
    keys: tuple[str, ...] = ("area_code", "item_code", "year"),
    labels: Iterable[str] = ACCOUNT_LABELS,
) -> DataFrame:
    """One row per key, one column per element label (conditional aggregates).

    The panel holds at most one row per label and key, so ``max`` only selects.
    Written as conditional aggregates rather than ``pivot`` to skip pivot's extra
    pass over the data for the distinct values.
    """
    labels = list(labels)
    aggs = [
        F.max(F.when(F.col("element") == F.lit(lab), F.col("value"))).alias(
            ACCOUNT_COLUMNS[ACCOUNT_LABELS.index(lab)] if lab in ACCOUNT_LABELS else lab
        )
        for lab in labels
    ]
    return rows.groupBy(*keys).agg(*aggs)


def priority_union(panel: DataFrame, first: str = "FBS", second: str = "FBSH", scale: float = 1.0):
    """All rows of ``first``, plus rows of ``second`` for items ``first`` never reports."""
    cols = ("area_code", "item_code", "element", "year", "value")
    a = domain_rows(panel, first).select(*cols).withColumn("source", F.lit(first))
    b = domain_rows(panel, second)
    seen = a.select("item_code").distinct()
    b = (
        b.join(seen, "item_code", "left_anti")
        .withColumn("value", F.col("value") * F.lit(float(scale)))
        .select(*cols)
        .withColumn("source", F.lit(second))
    )
    return a.unionByName(b)


def compare_production_sources(panel: DataFrame, years: tuple[int, int] = (2010, 2020)) -> DataFrame:
    """Production of the production domain and of the accounts side by side.

    One conditional aggregate over both domains replaces a full outer join.
    """
    rows = panel.filter(
        F.col("domain_code").isin("QCL", "SCL")
        & (F.col("element") == "Production")
        & F.col("year").between(years[0], years[1])
    )
    out = rows.groupBy("area_code", "item_code", "year").agg(
        F.max(F.when(F.col("domain_code") == "QCL", F.col("value"))).alias("qcl"),
        F.max(F.when(F.col("domain_code") == "SCL", F.col("value"))).alias("scl"),
    )
    return out.withColumn("diff", F.col("scl") - F.col("qcl"))
