"""FIFO allocation of each retailer's bank credits to its gateway credits, without using references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, when

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.books import get_dated_credits, get_dated_postings
from tallyhouse.sources.feeds import bank_credits, read_bank, read_gateway


def allocate_fifo(gateway: DataFrame, bank: DataFrame) -> DataFrame:
    """Return the amount allocated from each `settled_day` to each `credited_day`. A null day means unallocated.

    Compute each retailer's running totals of daily demand (gateway) and supply (bank). Every running total is a
    breakpoint, and the interval below it is assigned to the earliest demand day and supply day whose running totals
    reach it. This avoids a join between days, and each window partition has at most two rows per calendar day.
    """
    columns = "client_id", "day", "amount", "is_demand"
    all_credits = union_by_name(
        get_dated_credits(gateway)
        .selectExpr("client_id", "recon_date", "transfer_amt", "true")
        .toDF(*columns),
        bank_credits(get_dated_postings(bank))
        .selectExpr("aggent_id", "recon_date", "amount", "false")
        .toDF(*columns),
    )
    daily_totals = (
        all_credits.where("client_id IS NOT NULL AND amount > 0")
        .groupBy("client_id", "is_demand", "day")
        .agg(F.sum("amount").alias("amount"))
        .repartition("client_id")
    )
    running_totals = daily_totals.withColumn(
        "cut",
        F.sum("amount").over(
            Window.partitionBy("client_id", "is_demand").orderBy("day")
        ),
    )
    descending_window = Window.partitionBy("client_id").orderBy(desc("cut"))
    day, is_demand = col("day"), col("is_demand")
    return running_totals.select(
        "client_id",
        F.min(when(is_demand, day)).over(descending_window).alias("credited_day"),
        F.min(when(~is_demand, day)).over(descending_window).alias("settled_day"),
        (col("cut") - lead("cut", 1, 0).over(descending_window))
        .cast(TOTAL_TYPE)
        .alias("amount"),
    ).where("amount > 0")


def fifo_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each retailer's bank credits to its gateway credits, oldest first, to show what is funded."""
    return allocate_fifo(read_gateway(spark, data_dir), read_bank(spark, data_dir))


FIFO_SETTLEMENT_SQL = """
WITH demand AS (
    SELECT *, sum(size) OVER (PARTITION BY client_id ORDER BY credited_day) AS top
    FROM (SELECT client_id, transfer_timestamp::DATE AS credited_day, sum(transfer_amt) AS size FROM ec_notify_request
          WHERE status = 'CREDITED' AND transfer_amt > 0 AND client_id IS NOT NULL AND credited_day IS NOT NULL
          GROUP BY ALL)),
supply AS (
    SELECT *, sum(size) OVER (PARTITION BY client_id ORDER BY settled_day) AS top
    FROM (SELECT aggent_id AS client_id, value_date AS settled_day, sum(amount) AS size FROM ra_bank_statement
          WHERE drcr_flag = 'C' AND amount > 0 AND client_id IS NOT NULL AND settled_day IS NOT NULL GROUP BY ALL)),
covered AS (
    SELECT client_id, credited_day, settled_day,
        least(d.top, s.top) - greatest(d.top - d.size, s.top - s.size) AS amount
    FROM demand d JOIN supply s USING (client_id) WHERE amount > 0)
SELECT * FROM covered
UNION ALL
SELECT client_id, credited_day, NULL, size - coalesce(sum(amount), 0) AS rest
FROM demand LEFT JOIN covered USING (client_id, credited_day) GROUP BY client_id, credited_day, size HAVING rest > 0
UNION ALL
SELECT client_id, NULL, settled_day, size - coalesce(sum(amount), 0) AS rest
FROM supply LEFT JOIN covered USING (client_id, settled_day) GROUP BY client_id, settled_day, size HAVING rest > 0"""
