"""Tables kept from run to run: shared balances, revisions, merged facts and published model inputs."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from cropledger.functions.names import BALANCE_YEARS
from cropledger.operators import balance as bal
from cropledger.plans import  staging
from cropledger.plans.context import Sources
from cropledger.sources import merging, register
from cropledger.sources.staging import current_facts, valid_facts
from tests.compare import same_rows, spark_rows


@pytest.fixture
def copied(sf001, tmp_path) -> str:
    """A copy of the input tables that a test may change."""
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(sf001):
        if name.removesuffix(".parquet") in ("areas", "area_groups", "catalog", "commodities", "coproduct_pairs", "domain_facts", "joint_steps", "process_steps", "region_map", "trade_matrix"):
            source = os.path.join(sf001, name)
            if os.path.isdir(source):
                shutil.copytree(source, root / name, copy_function=shutil.copyfile)
                os.chmod(root / name, 0o755)
            else:
                shutil.copyfile(source, root / name)
    return str(root)


def test_balance_inputs_hold_balance_years_and_items_traded_earlier_keep_their_tier(spark, copied):
    path = f"{copied}/trade_matrix.parquet"
    rows = spark.read.parquet(path).toPandas()
    item = int(Sources(spark, copied).flows.filter(F.col("year") < BALANCE_YEARS[0]).agg(F.min("item_code")).first()[0])
    if os.path.isdir(path):
        shutil.rmtree(path)
    rows[(rows.item_code != item) | (rows.year < BALANCE_YEARS[0])].to_parquet(path, index=False, coerce_timestamps="us")
    src = Sources(spark, copied)
    staged = src.staged()
    assert {r.year for r in staged.flows.select("year").distinct().collect()} <= {*BALANCE_YEARS}
    assert staged.flows.filter(F.col("item_code") == item).count() == 0
    assert {tuple(r) for r in staged.tiers.collect()} == {tuple(r) for r in src.tiers.collect()}


def test_rows_before_trade_scaling_are_stored_once(spark, copied):
    src, kept = Sources(spark, copied).staged(), []
    bal.build_balances(src.panel, src.gross, src.tiers, src.cakes, stored=lambda rows: kept.append(rows) or rows)
    assert len(kept) == 1 and {"tier", "export", "import"} <= {*kept[0].columns}


def test_shared_tables_are_removed_on_request(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(5).write.parquet(source)
    made = []

    def build():
        made.append(1)
        return spark.range(7).toDF("n")

    assert register.shared_table(spark, "numbers", [source], build).count() == register.shared_table(spark, "numbers", [source], build).count() == 7
    assert len(made) == 1
    assert register.remove_shared_tables(spark) >= 1
    register.shared_table(spark, "numbers", [source], build)
    assert len(made) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_facts_equal_all_facts_staged_at_once(spark, folder, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    src = Sources(spark, root)
    raw, catalog = src.table("domain_facts"), src.table("catalog")
    late = F.col("loaded_at") >= F.lit(dt.datetime(2022, 1, 1, tzinfo=dt.UTC))
    first = merging.write_partitions(current_facts(raw.filter(~late), catalog), str(tmp_path / "first"))
    before = merging.read_partitions(spark, first)
    count = before.count()
    arrivals = valid_facts(raw.filter(late), catalog)
    second, changes = merging.merge_arrivals(spark, first, arrivals, str(tmp_path / "second"))
    assert same_rows(spark_rows(merging.read_partitions(spark, second)), spark_rows(current_facts(raw, catalog))) is None
    assert before.count() == count
    total = changes.agg(F.sum("added"), F.sum("replaced"), F.min("arrived")).first()
    assert total[0] > 0 and total[1] > 0 and total[2] > 0

    third, repeated = merging.merge_arrivals(spark, second, arrivals, str(tmp_path / "third"))
    assert repeated.agg(F.sum("added") + F.sum("replaced")).first()[0] == 0 and third == second
    kept = {part for part in first if first[part] == second[part]}
    assert all((r.domain_code, r.year) not in kept for r in changes.filter("added + replaced > 0").collect())


def test_refresh_without_arrivals_does_nothing(spark, sf001):
    assert staging.refresh_current_facts(spark, sf001, dt.datetime(2100, 1, 1, tzinfo=dt.UTC)).count() == 0
    assert staging.refresh_current_facts(spark, sf001).agg(F.sum("arrived")).first()[0] > 0
