"""Operators on small hand-built rows, checked against worked examples of each formula."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cropledger.functions.names import ACCOUNT_COLUMNS
from cropledger.functions.text import fold_text
from cropledger.operators import balance as bal
from cropledger.operators import series as ser
from cropledger.operators import trade as trd
from cropledger.operators.panel import classify_primary, convert_units
from cropledger.operators.regions import fold_area_names


def close_to(a, b, tol=1e-9):
    return a is not None and abs(a - b) <= tol


def test_reconcile_prefers_exporter_unless_missing_or_zero(spark):
    reports = spark.createDataFrame(
        [
            (1, 2, 7, 2000, "Export Quantity", 10.0),
            (2, 1, 7, 2000, "Import Quantity", 12.0),
            (1, 3, 7, 2000, "Export Quantity", 0.0),
            (3, 1, 7, 2000, "Import Quantity", 7.0),
            (2, 3, 7, 2000, "Export Quantity", None),
            (3, 2, 7, 2000, "Import Quantity", 5.0),
            (3, 1, 8, 2000, "Export Quantity", 4.0),
            (2, 1, 8, 2000, "Export Quantity", 0.0),
            (1, 5000, 7, 2000, "Export Quantity", 99.0),
        ],
        "reporter_code bigint, partner_code bigint, item_code bigint, year int, element string, value double",
    )
    areas = spark.createDataFrame([(1,), (2,), (3,), (5000,)], "area_code bigint")
    groups = spark.createDataFrame([(5000, 1)], "group_code bigint, area_code bigint")
    got = {
        (r["exporter_code"], r["importer_code"], r["item_code"]): r["value"]
        for r in trd.reconcile_trade(reports, areas, groups).collect()
    }
    assert got == {(1, 2, 7): 10.0, (1, 3, 7): 7.0, (2, 3, 7): 5.0, (3, 1, 8): 4.0, (2, 1, 8): 0.0}


def test_gross_trade_world_totals_agree(spark):
    flows = spark.createDataFrame(
        [(1, 2, 7, 2000, "quantity", 10.0), (2, 1, 7, 2000, "quantity", 3.0), (1, 3, 7, 2000, "quantity", 4.0)],
        "exporter_code bigint, importer_code bigint, item_code bigint, year int, measure string, value double",
    )
    g = trd.gross_trade(flows)
    tot = {r["element"]: r["v"] for r in g.groupBy("element").agg(F.sum("value").alias("v")).collect()}
    assert tot["Import"] == tot["Export"] == 17.0


@pytest.mark.parametrize("forward, want", [(True, [3, 3, 3, 5, 5]), (False, [3, 3, 5, 5, 5])])
def test_fill_gaps(spark, forward, want):
    df = spark.createDataFrame(
        [(1, y, v) for y, v in zip(range(2014, 2019), [None, 3.0, None, 5.0, None])],
        "area_code bigint, year int, value double",
    )
    out = ser.fill_gaps(df, ("area_code",), ["value"], forward_first=forward).orderBy("year").collect()
    assert [r["value"] for r in out] == want


def test_backcast_and_lift_stocks(spark):
    df = spark.createDataFrame(
        [(1, 1, 2016, 9.0, -1.0), (1, 1, 2017, 9.0, 5.0), (1, 1, 2018, 2.0, 1.0)],
        "area_code bigint, item_code bigint, year int, opening_stocks double, stock_variation double",
    )
    back = ser.backcast_stocks(df).orderBy("year")
    rows = back.collect()
    assert [r["opening_stocks"] for r in rows] == [-2.0, -3.0, 2.0]
    assert [r["closing_stocks"] for r in rows] == [-3.0, 2.0, 3.0]
    lifted = ser.lift_stocks(back).orderBy("year").collect()
    assert [r["shift"] for r in lifted] == [3.0, 3.0, 3.0]
    assert [r["opening_stocks"] for r in lifted] == [1.0, 0.0, 5.0]
    assert [r["closing_stocks"] for r in lifted] == [0.0, 5.0, 6.0]


def test_rebase_index(spark):
    df = spark.createDataFrame([(1, 2014, 80.0), (1, 2015, 120.0), (1, 2016, 150.0)], "a bigint, year int, value double")
    out = ser.rebase_index(df, ("a",), 2015).orderBy("year").collect()
    assert [r["index"] for r in out] == [66.67, 100.0, 125.0]


def test_impute_prices_from_last_priced_year(spark):
    df = spark.createDataFrame(
        [(1, 1, 2014, 10.0, 50.0), (1, 1, 2015, None, 60.0), (1, 1, 2016, 30.0, 100.0), (1, 1, 2017, None, 110.0)],
        "area_code bigint, item_code bigint, year int, price double, price_index double",
    )
    out = ser.impute_prices(df).orderBy("year").collect()
    assert [r["price"] for r in out] == [10.0, 18.0, 30.0, 33.0]
    assert [r["imputed"] for r in out] == [False, True, False, True]


@pytest.mark.parametrize("production, want", [(1000.0, [75.0, 25.0, 25.0, 75.0]), (100000.0, [0.0, 0.0, 0.0, 0.0])])
def test_balance_world_trade(spark, production, want):
    trade = spark.createDataFrame(
        [(1, 7, 2000, "Export", 60.0), (2, 7, 2000, "Export", 20.0), (1, 7, 2000, "Import", 30.0), (2, 7, 2000, "Import", 90.0)],
        "area_code bigint, item_code bigint, year int, element string, value double",
    )
    prod = spark.createDataFrame([(1, 7, 2000, production)], "area_code bigint, item_code bigint, year int, value double")
    out = trd.balance_world_trade(trade, prod).orderBy("element", "area_code").collect()
    assert [r["value"] for r in out] == want


def test_adjust_balance_food_fallback(spark):
    vals = {c: 0.0 for c in ACCOUNT_COLUMNS}
    vals.update(production=10000.0, import_=0.0)
    vals["import"] = 2000.0
    vals["export"] = 1000.0
    vals["stock_variation"] = 500.0
    vals["loss"] = 300.0
    vals.pop("import_", None)
    schema = "area_code bigint, item_code bigint, year int, " + ", ".join(f"{c} double" for c in ACCOUNT_COLUMNS)
    wide = spark.createDataFrame([(1, 1, 2018, *[vals[c] for c in ACCOUNT_COLUMNS])], schema)
    r = bal.adjust_balance(wide, last_year=2018).collect()[0]
    assert close_to(r["food"], 11.5) and close_to(r["closing_stocks"], 0.5)
    assert close_to(r["regional_supply"], 12.0) and close_to(r["regional_demand"], 13.3)
    assert close_to(r["residuals"], -1.3)


def test_coproduct_rates_world_fallback(spark):
    prod = spark.createDataFrame(
        [
            (1, 10, 2012, 10.0), (1, 20, 2012, 40.0),
            (2, 10, 2012, 10.0), (2, 20, 2012, 20.0),
            (3, 10, 2012, 5.0), (3, 20, 2012, 0.0),
            (4, 10, 2012, 0.0), (4, 20, 2012, 8.0),
        ],
        "area_code bigint, item_code bigint, year int, value double",
    )
    pairs = spark.createDataFrame([(1, 10, 20)], "pair_no int, oil_code bigint, cake_code bigint")
    out = {r["area_code"]: (r["rate"], r["world_rate"]) for r in bal.coproduct_rates(prod, pairs).collect()}
    assert out == {1: (4.0, 3.0), 2: (2.0, 3.0), 3: (3.0, 3.0), 4: (3.0, 3.0)}


PANEL = "domain_code string, area_code bigint, item_code bigint, year int, element string, value double"


def test_units_are_converted_per_item(spark):
    rows = spark.createDataFrame([("QCL", 1, i, 2015, "Stocks", v) for i, v in [(1, 10.0), (2, 10.0), (3, None)]], PANEL)
    got = {r["item_code"]: r["value"] for r in convert_units(rows, {1: 0.1, 3: 2}, default=5).collect()}
    assert got == {1: 1.0, 2: 50.0, 3: None}
    assert [r["value"] for r in convert_units(rows, {}).collect()] == [10.0, 10.0, None]


def test_primary_items_by_area_list_or_name(spark):
    cells = [(1, "Area harvested", 5.0), (2, "Production", 5.0), (3, "Production", 5.0), (4, "Production", 5.0), (5, "Area harvested", None)]
    panel = spark.createDataFrame([("QCL", 1, i, 2015, e, v) for i, e, v in cells], PANEL)
    names = spark.createDataFrame([(1, "Apple juice"), (2, "Apple juice"), (3, "Figs"), (5, "Dried figs")], "item_code bigint, item string")

    def primary(**options):
        return {r["item_code"] for r in classify_primary(panel, names, **options).collect() if r["primary"]}

    assert primary() == {1}
    assert primary(extra=[4]) == {1, 4}
    assert primary(processed_names="juice|Dried") == {1, 3}


def test_coproducts_follow_oil_at_local_or_world_rates(spark):
    oil = spark.createDataFrame(
        [(1, 10, 2015, 100.0), (9, 10, 2015, 10.0), (1, 10, 2010, 7.0), (1, 10, 2016, None), (1, 11, 2015, 5.0)],
        "area_code bigint, item_code bigint, year int, value double",
    )
    pairs = spark.createDataFrame([(1, 10, 20), (2, 10, 21)], "pair_no int, oil_code bigint, cake_code bigint")
    rates = spark.createDataFrame(
        [(1, 1, 4.0, 3.0), (2, 1, 0.5, 2.0)], "pair_no int, area_code bigint, rate double, world_rate double"
    )
    got = {(r["cake_code"], r["area_code"], r["year"]): r["production"] for r in bal.derive_coproducts(oil, pairs, rates).collect()}
    assert got == {(20, 1, 2015): 400.0, (21, 1, 2015): 50.0, (20, 9, 2015): 30.0, (21, 9, 2015): 20.0}


def test_consumption_counts_missing_trade_as_none(spark):
    rows = spark.createDataFrame(
        [(1, 10.0, 5.0, 3.0), (2, 10.0, None, 3.0), (3, 10.0, 5.0, None), (4, None, None, 3.0)],
        "id int, production double, import double, export double",
    )
    amount = bal.allocate_use(F.col("production"), F.col("import"), F.col("export"))
    assert {r["id"]: r["v"] for r in rows.select("id", amount.alias("v")).collect()} == {1: 12.0, 2: 7.0, 3: 15.0, 4: 0.0}


def test_each_element_comes_from_its_own_source(spark):
    panel = spark.createDataFrame(
        [
            ("QCL", 1, 7, 2015, "Production", 10.0),
            ("SCL", 1, 7, 2015, "Production", 99.0),
            ("SCL", 1, 7, 2015, "Food", 6.0),
            ("SCL", 1, 7, 2015, "Import", 98.0),
            ("TCL", 1, 7, 2015, "Export", 3.0),
            ("TCL", 1, 7, 2015, "Import", 4.0),
            ("SCL", 1, 7, 2015, "Seed", None),
        ],
        "domain_code string, area_code bigint, item_code bigint, year int, element string, value double",
    )
    gross = spark.createDataFrame(
        [(1, 7, 2015, "Import", 5.0)], "area_code bigint, item_code bigint, year int, element string, value double"
    )
    rows = bal.merge_element_sources(panel, gross, [2015]).collect()
    assert len(rows) == len({r["element"] for r in rows})
    assert {r["element"]: (r["value"], r["source"]) for r in rows if r["source"]} == {
        "Production": (10.0, "QCL"), "Import": (5.0, "bilateral"), "Export": (3.0, "TCL"), "Food": (6.0, "SCL"),
    }


# Grain (1) processed into flour (2) in two areas.
E2_INPUT = [
    (1, 1, {"production": 100.0, "processed": 80.0, "food": 20.0}),
    (1, 2, {"production": 50.0, "export": 10.0, "food": 40.0}),
    (2, 1, {"production": 20.0, "processed": 20.0}),
    (2, 2, {"production": 30.0, "import": 10.0, "food": 40.0}),
]


def with_balance_columns(df):
    for c in ("regional_supply", "regional_demand", "residuals"):
        df = df.withColumn(c, F.lit(0.0))
    return df


def test_fold_accents(spark):
    # A made-up area name with an accent and an apostrophe.
    df = spark.createDataFrame([(1, "Côte d'Arrin")], "area_code bigint, area string")
    r = fold_area_names(df).collect()[0]
    assert r["folded"] == "Cote dArrin"
    assert fold_text(fold_text("Ñandú Ørsted")) == fold_text("Ñandú Ørsted") == "Nandu Orsted"
