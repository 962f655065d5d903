"""Bilateral trade: reconcile the two reports of a flow, derive gross trade, scale world trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropledger.functions.columns import ratio
from cropledger.functions.names import EXPORT_QUANTITY, EXPORT_VALUE, IMPORT_QUANTITY, IMPORT_VALUE
from cropledger.operators.panel import domain_rows, group_codes

FLOW_KEY = ("exporter_code", "importer_code", "item_code", "year", "measure")


def country_codes(areas: DataFrame, area_groups: DataFrame) -> DataFrame:
    """Codes of real areas: listed in ``areas`` and not an aggregate."""
    return areas.select("area_code").distinct().join(group_codes(area_groups), "area_code", "left_anti")


def oriented_reports(reports: DataFrame, areas: DataFrame, area_groups: DataFrame) -> DataFrame:
    """Each report as a flow whose ends are both real areas: the flow key, ``_export`` (the exporter reports it) and ``value``.

    The exporter's report names the importer as partner and vice versa.
    """
    rows = reports.filter(
        F.col("element").isin(EXPORT_QUANTITY, EXPORT_VALUE, IMPORT_QUANTITY, IMPORT_VALUE)
    )
    is_export = F.col("element").startswith("Export")
    oriented = rows.select(
        F.when(is_export, F.col("reporter_code")).otherwise(F.col("partner_code")).alias("exporter_code"),
        F.when(is_export, F.col("partner_code")).otherwise(F.col("reporter_code")).alias("importer_code"),
        "item_code",
        "year",
        F.when(F.col("element").endswith("Quantity"), F.lit("quantity"))
        .otherwise(F.lit("value"))
        .alias("measure"),
        is_export.alias("_export"),
        "value",
    )
    codes = country_codes(areas, area_groups)
    return oriented.join(
        codes.withColumnRenamed("area_code", "exporter_code"), "exporter_code", "left_semi"
    ).join(codes.withColumnRenamed("area_code", "importer_code"), "importer_code", "left_semi")


def reconcile_trade(reports: DataFrame, areas: DataFrame, area_groups: DataFrame) -> DataFrame:
    """One agreed figure per (exporter, importer, item, year, measure).

    One grouped aggregate over the flow key puts the two reports of a flow side by side: the
    exporter's figure wins unless missing or 0, then the importer's, then 0.
    """
    flows = oriented_reports(reports, areas, area_groups).groupBy(*FLOW_KEY).agg(
        F.max(F.when(F.col("_export"), F.col("value"))).alias("_x"),
        F.max(F.when(~F.col("_export"), F.col("value"))).alias("_m"),
    )
    agreed = F.when(F.col("_x").isNotNull() & (F.col("_x") != 0), F.col("_x")).otherwise(
        F.coalesce(F.col("_m"), F.lit(0.0))
    )
    return flows.select(*FLOW_KEY, agreed.alias("value"))


def regional_trade(flows: DataFrame, regions: DataFrame) -> DataFrame:
    """Flows between model regions per item and year, with the number of area pairs that trade.

    Areas without a region have a null one and form a group. Flows are first gathered per pair of areas, so that an
    exporter with many flows is spread over tasks and each pair counts once without a distinct count per region.
    """
    amount = {m: F.sum(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("quantity", "value")}
    pairs = flows.groupBy("exporter_code", "importer_code", "item_code", "year").agg(*amount.values())
    region = regions.select("area_code", "region_id")
    for end in ("exporter", "importer"):
        pairs = pairs.join(region.withColumnsRenamed({"area_code": f"{end}_code", "region_id": f"{end}_region_id"}), f"{end}_code", "left")
    keys = ["exporter_region_id", "importer_region_id", "item_code", "year"]
    trades = F.coalesce(F.greatest("quantity", "value") > 0, F.lit(False))
    return pairs.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
        F.count_if(trades).alias("n_pairs"),
    ).withColumn("internal", F.coalesce(F.col("exporter_region_id") == F.col("importer_region_id"), F.lit(False)))


def reporter_agreement(reports: DataFrame, areas: DataFrame, area_groups: DataFrame) -> DataFrame:
    """How far each area's reported trade values agree with its partners' reports, per side and year.

    Every flow counts once for its exporter (side 'Export') and once for its importer. ``gap`` is the sum of differences
    over the sum of the larger figures, 0 for reports that agree in full.
    """
    rows = oriented_reports(reports.filter(F.col("value") > 0), areas, area_groups).filter(F.col("measure") == "value")
    flows = rows.groupBy("exporter_code", "importer_code", "item_code", "year").agg(
        F.max(F.when(F.col("_export"), F.col("value"))).alias("x"), F.max(F.when(~F.col("_export"), F.col("value"))).alias("m")
    )

    def end(side: str, area: str, own: str, partner: str) -> F.Column:
        return F.struct(F.lit(side).alias("side"), F.col(area).alias("area_code"), F.col(own).alias("own"), F.col(partner).alias("partner"))

    ends = flows.select("year", F.inline(F.array(end("Export", "exporter_code", "x", "m"), end("Import", "importer_code", "m", "x"))))
    both = F.col("own").isNotNull() & F.col("partner").isNotNull()
    return ends.groupBy("area_code", "side", "year").agg(
        F.count_if(both).alias("n_both"),
        F.count_if(F.col("partner").isNull()).alias("n_own_only"),
        F.count_if(F.col("own").isNull()).alias("n_partner_only"),
        F.sum(F.when(both, F.col("own"))).alias("own_value"),
        F.sum(F.when(both, F.col("partner"))).alias("partner_value"),
        ratio(F.sum(F.abs(F.col("own") - F.col("partner"))), F.sum(F.when(both, F.greatest("own", "partner")))).alias("gap"),
    )


def gross_trade(flows: DataFrame) -> DataFrame:
    """Import per importer and Export per exporter of the same quantity flows.

    Each flow is emitted twice (once per end) and summed in one aggregate, so
    world imports equal world exports by construction.
    """
    q = flows.filter(F.col("measure") == "quantity")
    ends = q.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("importer_code").alias("area_code"),
                    F.lit("Import").alias("element"),
                    F.col("value").alias("value"),
                ),
                F.struct(
                    F.col("exporter_code").alias("area_code"),
                    F.lit("Export").alias("element"),
                    F.col("value").alias("value"),
                ),
            )
        ),
        "item_code",
        "year",
    )
    return ends.groupBy("area_code", "item_code", "year", "element").agg(F.sum("value").alias("value")).select(
        "area_code", "item_code", "year", "element", "value"
    )


def balance_world_trade(
    trade: DataFrame, production: DataFrame, min_ratio: float = 0.01
) -> DataFrame:
    """Scale exports and imports so world exports equal world imports.

    ``trade``: (area_code, item_code, year, element in Export/Import, value).
    ``production``: (area_code, item_code, year, value). Per (item, year) the world
    totals X and I give factors (X + I) / 2X and (X + I) / 2I. Items whose world
    exports and imports, over all years, are both below ``min_ratio`` of world
    production are zeroed; items with no production get NULL. Only aggregates of
    (item, year) and item size are joined back, never the facts themselves.
    """
    world = trade.groupBy("item_code", "year").agg(
        F.sum(F.when(F.col("element") == "Export", F.col("value"))).alias("_x"),
        F.sum(F.when(F.col("element") == "Import", F.col("value"))).alias("_i"),
    )
    per_item = world.groupBy("item_code").agg(F.sum("_x").alias("_sx"), F.sum("_i").alias("_si"))
    prod = production.groupBy("item_code").agg(F.sum("value").alias("_sp"))
    item = per_item.join(prod, "item_code", "left")
    out = trade.join(world, ["item_code", "year"], "left").join(item, "item_code", "left")
    sp = F.col("_sp")
    tiny = (ratio("_sx", sp) < min_ratio) & (ratio("_si", sp) < min_ratio)
    export_f = ratio(F.col("_x") + F.col("_i"), 2 * F.col("_x"))
    import_f = ratio(F.col("_x") + F.col("_i"), 2 * F.col("_i"))
    factor = F.when(F.col("element") == "Export", export_f).otherwise(import_f)
    value = (
        F.when(sp.isNull() | (sp == 0), F.lit(None).cast("double"))
        .when(tiny, F.lit(0.0))
        .otherwise(F.col("value") * factor)
    )
    return out.select("area_code", "item_code", "year", "element", value.alias("value"))


def world_trade_sources(panel: DataFrame, gross: DataFrame) -> DataFrame:
    """World quantities from gross trade and from bilateral flows, for items both report."""
    g = domain_rows(panel, "TCL", ["Export", "Import"]).select(
        "item_code", "year", "element", "value", F.lit(True).alias("_g")
    )
    b = gross.select("item_code", "year", "element", "value", F.lit(False).alias("_g"))
    both = g.unionByName(b)
    items = (
        both.groupBy("item_code")
        .agg(F.max(F.col("_g").cast("int")).alias("_hg"), F.min(F.col("_g").cast("int")).alias("_hb"))
        .filter((F.col("_hg") == 1) & (F.col("_hb") == 0))
        .select("item_code")
    )
    agg = both.join(items, "item_code", "left_semi").groupBy("item_code", "year", "element").agg(
        F.sum(F.when(F.col("_g"), F.col("value"))).alias("gross"),
        F.sum(F.when(~F.col("_g"), F.col("value"))).alias("bilateral"),
    )
    return agg.withColumn("diff", F.col("gross") - F.col("bilateral"))


def unit_value_quantiles(reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of export unit values (value / quantity) per item and year.

    Each reporter's value and quantity of one flow are paired by a grouped
    aggregate, not a self-join. ``percentile_approx`` keeps a bounded sketch per
    group, so a hot item-year does not gather its rows in memory; its rank error
    is at most n / accuracy.
    """
    rows = reports.filter(F.col("element").isin(EXPORT_VALUE, EXPORT_QUANTITY))
    pairs = rows.groupBy("reporter_code", "partner_code", "item_code", "year").agg(
        F.max(F.when(F.col("element") == EXPORT_VALUE, F.col("value"))).alias("_v"),
        F.max(F.when(F.col("element") == EXPORT_QUANTITY, F.col("value"))).alias("_q"),
    )
    uv = pairs.filter(F.col("_v").isNotNull() & F.col("_q").isNotNull() & (F.col("_q") > 0)).select(
        "item_code", "year", (F.col("_v") / F.col("_q")).alias("uv")
    )
    q = F.percentile_approx("uv", [0.25, 0.5, 0.75], accuracy)
    return (
        uv.groupBy("item_code", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "item_code",
            "year",
            "n",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def approx_partner_counts(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct partners per reporter and year, with exact row counts."""
    rows = reports.filter(F.col("value").isNotNull())
    return rows.groupBy("reporter_code", "year").agg(
        F.approx_count_distinct("partner_code", rsd).cast("bigint").alias("partners"),
        F.count(F.lit(1)).alias("reports"),
    )
