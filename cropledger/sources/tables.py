"""Declared schemas of the raw input tables and a reader that enforces them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "areas": (
        "area_code bigint, area string, m49_code string, iso2_code string, iso3_code string, "
        "start_year int, end_year int"
    ),
    "area_groups": "group_code bigint, group_name string, area_code bigint, area string",
    "region_map": (
        "map_id bigint, country_name string, iso string, region_id int, region string, priority int"
    ),
    "commodities": (
        "row_no bigint, fbs_code int, fbs_label string, cpc_code string, item_code bigint, "
        "item string, sector string"
    ),
    "process_steps": (
        "sector string, step_no int, action string, target_code bigint, target_item string, "
        "input_code bigint, share double"
    ),
    "joint_steps": "sector string, step_no int, target_code bigint, target_item string, input_code bigint",
    "coproduct_pairs": "pair_no int, oil_code bigint, cake_code bigint",
    "catalog": (
        "dataset_code string, dataset_name string, topic string, date_update date, "
        "file_size string, file_location string"
    ),
    "model_baseline": (
        "region_id int, sector string, year int, prod_mt double, food_mt double, feed_mt double, "
        "biofuels_mt double, otheruses_mt double, grossexp_mt double, grossimp_mt double"
    ),
    "domain_facts": (
        "domain_code string, area_code bigint, area string, item_code bigint, item string, "
        "element_code bigint, element string, year int, unit string, value double, flag string, "
        "release date, loaded_at timestamp"
    ),
    "trade_matrix": (
        "reporter_code bigint, reporter string, partner_code bigint, partner string, "
        "item_code bigint, item string, element_code bigint, element string, year int, "
        "unit string, value double, flag string, release date, loaded_at timestamp"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
