"""Rings of retailers linked, directly or transitively, by shared payer mobile numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.config import UNKNOWN_MOBILE
from tallyhouse.functions.money import total
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.components import find_components_by_shared_key
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reuse import materialize
from tallyhouse.sources.feeds import bank_credits, read_bank


def find_payer_rings(bank: DataFrame) -> DataFrame:
    """Return one row per retailer in a connected component of two or more, with its lowest retailer id as `ring_id`."""
    mobile = col("mobile_num")
    edges = materialize(
        bank_credits(bank)
        .where(
            is_non_empty("aggent_id")
            & (mobile != UNKNOWN_MOBILE)
            & mobile.rlike(r"^[0-9]{10}\z")
        )
        .groupBy("aggent_id", "mobile_num")
        .agg(F.sum("amount").alias("amount"))
    )
    members = find_components_by_shared_key(edges, "aggent_id", "mobile_num").toDF(
        "aggent_id", "component"
    )
    funding_totals = (
        skew_join(edges, members, ["aggent_id"])
        .groupBy("component")
        .agg(
            count_distinct("mobile_num").alias("ring_mobiles"),
            total("amount").alias("ring_amount"),
        )
    )
    rings = members.groupBy("component").agg(
        F.min("aggent_id").alias("ring_id"), count("*").alias("ring_agents")
    )
    return skew_join(
        members, rings.join(funding_totals, "component"), ["component"]
    ).drop("component")


def payer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of retailers that are funded from shared payer mobile numbers."""
    return find_payer_rings(read_bank(spark, data_dir))


PAYER_RINGS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT aggent_id, mobile_num, sum(amount) AS amount FROM ra_bank_statement
    WHERE drcr_flag = 'C' AND aggent_id <> ''
        AND mobile_num SIMILAR TO '[0-9]{{10}}' AND mobile_num <> '{UNKNOWN_MOBILE}'
    GROUP BY ALL),
reached(origin, aggent_id) AS (
    SELECT aggent_id, aggent_id FROM links
    UNION
    SELECT origin, b.aggent_id FROM reached JOIN links a USING (aggent_id) JOIN links b USING (mobile_num)),
members AS (SELECT aggent_id, min(origin) AS ring_id FROM reached GROUP BY 1),
rings AS (
    SELECT ring_id, count(DISTINCT aggent_id) AS ring_agents, count(DISTINCT mobile_num) AS ring_mobiles,
        coalesce(sum(amount), 0) AS ring_amount
    FROM links JOIN members USING (aggent_id) GROUP BY 1)
SELECT * FROM members JOIN rings USING (ring_id) WHERE ring_agents > 1"""
