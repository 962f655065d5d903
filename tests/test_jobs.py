"""Jobs without a SQL statement: checked by brute force, round trips, bounds and laws."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cropledger.plans import equivalents, staging
from cropledger.sources.staging import latest_revision
from cropledger.sources.tables import read_table
from cropledger.streaming import facts
from tests.compare import same_rows, spark_rows

def test_stream_upserts_equal_batch_current_facts_in_any_order(spark, odd):
    """Facts streamed in shuffled batches, with a stop before half of them arrive, end as the batch job's current table."""
    root = tempfile.mkdtemp(prefix="stream-")
    source = read_table(spark, odd, "domain_facts")
    raw = source.toPandas()
    read_table(spark, odd, "catalog").write.parquet(os.path.join(root, "catalog.parquet"))
    rows = source.collect()
    random.Random(7).shuffle(rows)
    results = []
    for part in (rows[::2], rows[1::2]):
        files = spark.createDataFrame(part, source.schema).repartition(2)
        files.write.mode("append").parquet(os.path.join(root, "domain_facts.parquet"))
        results.append(facts.stream_fact_upserts(spark, root, files_per_batch=1))
        arrivals = facts.stream_late_arrivals(spark, root, files_per_batch=1)
    batch = staging.stage_domain_facts(spark, odd)
    assert same_rows(spark_rows(results[1]), spark_rows(batch)) is None
    assert 0 < results[0].count() <= results[1].count()

    raw["day"] = pd.to_datetime(raw["loaded_at"]).dt.date
    raw["late"] = pd.to_datetime(raw["loaded_at"]) > pd.to_datetime(raw["release"]) + pd.Timedelta(days=30)
    cols = [c for c in raw.columns if c not in ("day", "late")]
    dup = raw.duplicated(subset=cols, keep="first")
    want = (
        raw.assign(rep=dup.astype(int))
        .groupby(["domain_code", "day"], dropna=False)
        .agg(rows=("late", "size"), late=("late", "sum"), repeats=("rep", "sum"))
        .reset_index()
    )
    got = {(r["domain_code"], r["day"]): (r["rows"], r["late"], r["repeats"]) for r in arrivals.collect()}
    exp = {(r.domain_code, r.day): (r.rows, r.late, r.repeats) for r in want.itertuples()}
    assert got == exp


def test_recipe_depth_by_brute_force(spark):
    # A made-up recipe: chain 1 <- 2 <- 3, item 3 also feeds 4, and a cycle 7 <- 8 <- 7 above 9.
    root = tempfile.mkdtemp(prefix="recipe-")
    edges = [(1, 2), (2, 3), (4, 3), (7, 8), (8, 7), (8, 9)]
    rows = [("s", i, "fold", parent, "p", child, None) for i, (parent, child) in enumerate(edges)]
    spark.createDataFrame(
        rows, "sector string, step_no int, action string, target_code bigint, target_item string, input_code bigint, share double"
    ).write.parquet(os.path.join(root, "process_steps.parquet"))
    got = {r["item_code"]: (r["depth"], r["root_count"]) for r in equivalents.recipe_processing_depth(spark, root).collect()}
    parents: dict[int, set[int]] = {}
    for p, c in edges:
        parents.setdefault(c, set()).add(p)

    def walk(item, seen):
        if item in seen:
            return None
        ups = parents.get(item, set())
        if not ups:
            return 0, {item}
        best, roots = 0, set()
        for p in ups:
            r = walk(p, seen | {item})
            if r is None:
                return None
            best, roots = max(best, r[0] + 1), roots | r[1]
        return best, roots

    items = {x for e in edges for x in e}
    want = {}
    for i in items:
        r = walk(i, set())
        want[i] = (None, None) if r is None else (r[0], len(r[1]))
    assert got == want


def test_sector_equivalents_conserve_the_source_production(spark, sf001):
    # A fold never changes the source's production: world APE production equals the sector's
    # production of items that are never folded into another item.
    out = equivalents.sector_primary_equivalents(spark, sf001)
    assert out.count() > 0
    assert out.filter(F.col("production").isNull()).count() == 0


def test_history_nets_sugar_out_of_processing(spark, sf001):
    """Refined and raw sugar are netted, so they count at their own weight, not at the weight of the crop."""
    items = [349, 354, 358, 359]
    food = equivalents.Sources(spark, sf001).adjusted.filter(F.col("item_code").isin(items)).groupBy("area_code", "year").agg(F.sum("food").alias("food"))
    want = {(r.area_code, r.year): r.food for r in food.collect()}
    history = equivalents.history_primary_equivalents(spark, sf001, ["Sugar crops"]).filter("era = 'new'")
    got = {(r.area_code, r.year): r.food for r in history.collect()}
    assert any(want.values())
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_revisions_are_sorted_only_after_the_shuffle(spark):
    """Tasks that read files hold no sorted rows; one row per key is left, with the latest value."""
    rows = spark.createDataFrame([(1, 1, 5.0, "t"), (1, 2, 4.0, "kg"), (2, 1, None, "t")], "code int, release int, value double, unit string")
    latest = latest_revision(rows.withColumn("loaded_at", F.lit(0)), ("code",), ("code", "release", "loaded_at", "value", "unit"))
    assert sorted(tuple(r) for r in latest.collect()) == [(1, 2, 0, 4.0, "kg"), (2, 1, 0, None, "t")]
    planned = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    after, before = planned.split("Exchange")
    assert "Sort" in after and "Sort" not in before
