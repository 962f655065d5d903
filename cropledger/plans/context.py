"""Inputs of the jobs: the raw tables of one data folder and the frames derived from them.

Every derived frame is a lazy plan over the raw tables, so a job only scans the
columns and rows its own result needs; Catalyst pushes each job's domain and
year filters down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.functions.names import BALANCE_YEARS
from cropledger.operators import balance as bal
from cropledger.operators import panel as pnl
from cropledger.operators import regions as reg
from cropledger.operators import trade as trd
from cropledger.sources.staging import current_facts, current_reports
from cropledger.session import job_dir
from cropledger.sources.register import shared_table
from cropledger.sources.tables import read_table, table_path


class Sources:
    """Raw tables under ``root`` and the shared derived frames."""

    def __init__(self, spark: SparkSession, root: str, last_release: dt.date | None = None):
        """``last_release`` leaves out all that was published later, to see the tables as of that release."""
        self.spark = spark
        self.root = root
        self.last_release = last_release
        self.state = f"_{last_release}" if last_release else ""

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.root, name)
        return rows.filter(F.col("release") <= F.lit(self.last_release)) if self.last_release and "release" in rows.columns else rows

    @cached_property
    def current_facts(self) -> DataFrame:
        return current_facts(self.table("domain_facts"), self.table("catalog"))

    @cached_property
    def panel(self) -> DataFrame:
        facts = current_facts(
            self.table("domain_facts"), self.table("catalog"), ("element", "unit", "value")
        )
        return pnl.clean_domain_panel(facts, self.table("area_groups"))

    @cached_property
    def reports(self) -> DataFrame:
        return current_reports(self.table("trade_matrix"))

    @cached_property
    def report_values(self) -> DataFrame:
        """Current reports without the name columns, for jobs that use codes and values only."""
        return current_reports(self.table("trade_matrix"), ("element", "unit", "value"))

    @cached_property
    def flows(self) -> DataFrame:
        return trd.reconcile_trade(self.report_values, self.table("areas"), self.table("area_groups"))

    @cached_property
    def gross(self) -> DataFrame:
        return trd.gross_trade(self.flows)

    @cached_property
    def adjusted(self) -> DataFrame:
        return bal.adjusted_accounts(self.panel, BALANCE_YEARS)

    @cached_property
    def regions(self) -> DataFrame:
        return reg.area_regions(self.table("areas"), self.table("region_map"))

    @cached_property
    def tiers(self) -> DataFrame:
        return bal.item_tiers(self.panel, self.flows, self.table("coproduct_pairs"))

    def stored(self, frame: DataFrame, name: str, *parts: str) -> DataFrame:
        """``frame`` written to a new folder, partitioned by ``parts``, and read back; earlier results stay readable."""
        path = job_dir(self.spark, f"staged/{name}", fresh=True)
        frame.write.partitionBy(*parts).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path).select(*frame.columns)

    def staged(self) -> Sources:
        """The inputs of the balance build, each written once and read back.

        The build reads them many times, so it scans compact tables instead of deriving them from the raw rows per branch.
        Rows that no balance uses are left out before their revisions are compared: other domains, gross trade and bilateral
        reports of other years. Those reports only tell that an item is traded at all, and are read for items without
        a flow in the balance years.
        """
        out = Sources(self.spark, self.root, self.last_release)
        recent = F.col("year").isin(*BALANCE_YEARS)
        used = F.col("domain_code").isin("SCL", "QCL") | ((F.col("domain_code") == "TCL") & recent)
        panel = out.__dict__["panel"] = self.stored(self.panel.filter(used), "panel", "domain_code")

        def flows(reports: DataFrame) -> DataFrame:
            current = current_reports(reports, ("element", "unit", "value"))
            return trd.reconcile_trade(current, self.table("areas"), self.table("area_groups"))

        reports = self.table("trade_matrix")
        latest = out.__dict__["flows"] = self.stored(flows(reports.filter(recent)), "flows", "measure")
        seen = latest.select("item_code").distinct()
        earlier = flows(reports.filter(~recent).join(F.broadcast(seen), "item_code", "left_anti"))
        traded = seen.unionByName(earlier.select("item_code"))
        out.__dict__["gross"] = self.stored(trd.gross_trade(latest), "gross")
        out.__dict__["tiers"] = self.stored(bal.item_tiers(panel, traded, self.table("coproduct_pairs")), "tiers")
        return out

    def staged_facts(self, report_years: range) -> Sources:
        """The same inputs with the current facts, and the trade reports of ``report_years``, written once as one state for many tables."""
        out = Sources(self.spark, self.root, self.last_release)
        out.__dict__["current_facts"] = self.stored(self.current_facts, "current_facts", "domain_code")
        reports = current_reports(self.table("trade_matrix").filter(F.col("year").between(report_years[0], report_years[-1])))
        out.__dict__["reports"] = self.stored(reports, "reports", "element")
        out.__dict__["panel"] = pnl.clean_domain_panel(out.current_facts, self.table("area_groups"))
        return out

    def production(self) -> DataFrame:
        """QCL Production rows of the panel: (area_code, item_code, year, value)."""
        return pnl.domain_rows(self.panel, "QCL", ["Production"]).select(
            "area_code", "item_code", "year", "value"
        )

    @cached_property
    def cakes(self) -> DataFrame:
        pairs = self.table("coproduct_pairs")
        rates = bal.coproduct_rates(self.production(), pairs)
        return bal.derive_coproducts(self.production(), pairs, rates)

    @cached_property
    def balances(self) -> DataFrame:
        """Closed balances of all six tiers (the full build)."""
        return self.tier_balances()

    def shared_balances(self) -> DataFrame:
        """The full build as a written table, made anew only when a file of its inputs has changed."""
        inputs = [table_path(self.root, t) for t in ("domain_facts", "trade_matrix", "coproduct_pairs", "area_groups", "areas", "catalog")]
        return shared_table(self.spark, f"balances{self.state}", inputs, lambda: self.staged().balances, ("year",))

    def tier_balances(self, *only: int, use_by_item: Mapping[int, str] | None = None) -> DataFrame:
        """Closed balances of the tiers in ``only`` (default all); other items never enter the build.

        ``use_by_item`` names the use that takes the supply of a production-only item.
        """
        tiers = self.tiers.filter(F.col("tier").isin(*only)) if only else self.tiers
        return bal.build_balances(
            self.panel, self.gross, tiers, self.cakes, use_by_item=use_by_item, stored=lambda rows: self.stored(rows, "unscaled")
        )

    def area_names(self) -> DataFrame:
        """Folded, trimmed area name per area code."""
        from cropledger.functions.text import fold_name

        return self.table("areas").select("area_code", fold_name("area").alias("area"))

    def steps(self) -> list[dict]:
        """The processing recipes as plain rows, in (sector, step_no) order.

        Recipes are configuration with a few hundred rows, read on the driver to
        plan the folds; the facts never are.
        """
        rows = self.table("process_steps").orderBy("sector", "step_no", "target_code", "input_code").collect()
        return [r.asDict() for r in rows]

    def sector_items(self) -> DataFrame:
        return self.table("commodities").filter(F.col("sector").isNotNull()).select("item_code", "sector")
