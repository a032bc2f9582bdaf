"""Approximate metrics from fixed-size sketches, for when an exact result does not justify a full-table shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    when,
    xxhash64,
)

from tallyhouse.config import UNKNOWN_MOBILE
from tallyhouse.functions.money import AMOUNT
from tallyhouse.functions.times import month_of
from tallyhouse.reports.books import get_dated_credits
from tallyhouse.reports.limits import filter_valid_credits
from tallyhouse.session import get_target_parallelism
from tallyhouse.sources.feeds import (
    bank_credits,
    filter_not_null,
    read_bank,
    read_gateway,
    read_ledger,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.002

# A KLL sketch of this size has a normalized rank error of about 0.0007 at 99% confidence.
_KLL_SIZE = 4096
# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
_HLL_BITS = 15


def estimate_quantiles(gateway: DataFrame) -> DataFrame:
    """Estimate daily and monthly quantiles of credited amounts per transfer type.

    Monthly sketches are merged from the daily ones, so the gateway log is scanned once. Amounts are sketched as
    integer minor units (hundredths), so every quantile is an amount that occurs in the data.
    """
    daily_sketches = (
        filter_valid_credits(get_dated_credits(gateway))
        .groupBy(col("recon_date").alias("day"), "transfer_type")
        .agg(
            kll_sketch_agg_bigint(expr("bigint(transfer_amt * 100)"), _KLL_SIZE).alias(
                "sketch"
            )
        )
    )
    return (
        daily_sketches.selectExpr(
            "*",
            "stack(2, 'DAY', day, 'MONTH', trunc(day, 'month')) AS (period, period_start)",
        )
        .groupBy("period", "period_start", "transfer_type")
        .agg(kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"))
        .selectExpr(
            "period",
            "period_start",
            "transfer_type",
            "kll_sketch_get_n_bigint(sketch) AS notifications",
            *(
                f"cast(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {AMOUNT}) AS {name}"
                for name, rank in QUANTILES.items()
            ),
        )
    )


def estimate_payers(bank: DataFrame) -> DataFrame:
    """Estimate distinct payers and retailers per value date, and month to date by merging the daily sketches."""
    id_hashes = {
        "payers": when(
            ~col("mobile_num").isin("", UNKNOWN_MOBILE), xxhash64("mobile_num")
        ),
        "agents": when(col("aggent_id") != "", xxhash64("aggent_id")),
    }
    sketch_aggs = (
        hll_sketch_agg(id_hash, _HLL_BITS).alias(name)
        for name, id_hash in id_hashes.items()
    )
    daily_sketches = (
        filter_not_null(bank_credits(bank), "value_date")
        .groupBy("value_date")
        .agg(count("*").alias("credits"), *sketch_aggs)
    )
    mtd_window = Window.partitionBy(month_of("value_date")).orderBy("value_date")
    return daily_sketches.select(
        "value_date",
        "credits",
        *(hll_sketch_estimate(name).alias(name) for name in id_hashes),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(mtd_window)).alias(
                f"{name}_mtd"
            )
            for name in id_hashes
        ),
    )


def find_heavy_hitter_wallets(
    ledger: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the wallets that account for more than `share` of all entries.

    A frequent-items sketch yields at most 2 / `share` candidates with no false negatives. A second pass counts each
    candidate and groups all other wallets together, giving exact counts without shuffling the full set of wallets.
    """
    wallet_column = "retailer_wallet_id"
    entries = filter_not_null(ledger, wallet_column).select(wallet_column)
    # Coalesce to build one sketch per core rather than per file, since a single task has to merge them.
    coalesced = entries.coalesce(get_target_parallelism(ledger.sparkSession))
    candidates = coalesced.freqItems([wallet_column], share / 2).select(
        explode(f"{wallet_column}_freqItems").alias("candidate")
    )
    tagged_entries = entries.join(
        broadcast(candidates), col(wallet_column) == col("candidate"), "left"
    )
    counts = (
        tagged_entries.groupBy("candidate")
        .count()
        .withColumn("total_entries", F.sum("count").over(Window.partitionBy()))
    )
    heavy_hitters = filter_not_null(counts, "candidate").where(
        col("count") > col("total_entries") * share
    )
    return heavy_hitters.toDF(wallet_column, "estimated_entries", "total_entries")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of credited amounts per transfer type for each day and month."""
    return estimate_quantiles(read_gateway(spark, data_dir))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and month-to-date distinct counts of active payers and retailers."""
    return estimate_payers(read_bank(spark, data_dir))


def approx_heavy_wallets(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter wallets, which account for a disproportionate share of ledger entries."""
    return find_heavy_hitter_wallets(read_ledger(spark, data_dir), share)


HEAVY_WALLETS_SQL = f"""
SELECT retailer_wallet_id, count(*) AS estimated_entries, (sum(count(*)) OVER ())::BIGINT AS total_entries
FROM cme_wallet WHERE retailer_wallet_id IS NOT NULL GROUP BY 1
QUALIFY estimated_entries > {HEAVY_HITTER_SHARE} * total_entries"""
