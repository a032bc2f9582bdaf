"""Transfers that the gateway reported as credited more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, when

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.sources.feeds import credited, filter_not_null, read_gateway

_TRANSFER_KEY = "transfer_unique_no"


def find_duplicates(gateway: DataFrame) -> DataFrame:
    """Return one row per duplicated transfer, with the duplicate type and the overstated amount (sum minus max).

    Distinct counts multiply the number of shuffled rows, so they are computed only after filtering down to the few
    duplicated transfers.
    """
    credits = filter_not_null(credited(gateway), _TRANSFER_KEY).select(
        _TRANSFER_KEY, "request_id", "transfer_amt", "loaded_at"
    )
    duplicates = with_group_aggregates(
        credits, _TRANSFER_KEY, {"count": count("*")}
    ).where("count > 1")
    distinct_requests = count_distinct("request_id")
    distinct_amounts = count_distinct("transfer_amt")
    duplicate_type = (
        when(distinct_requests > 1, "SEVERAL_REQUESTS")
        .when(distinct_amounts > 1, "AMOUNT_CONFLICT")
        .otherwise("REPEAT")
    )
    return duplicates.groupBy(_TRANSFER_KEY).agg(
        count("*").alias("notifications"),
        distinct_requests.alias("requests"),
        distinct_amounts.alias("amounts"),
        duplicate_type.alias("kind"),
        zero_if_null(F.sum("transfer_amt") - F.max("transfer_amt")).alias(
            "overstated_amount"
        ),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def duplicate_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transfers that the gateway reported as credited more than once, with the overstated amount."""
    return find_duplicates(read_gateway(spark, data_dir))


DUPLICATE_NOTIFICATIONS_SQL = """
SELECT transfer_unique_no, count(*) AS notifications, count(DISTINCT request_id) AS requests,
    count(DISTINCT transfer_amt) AS amounts,
    CASE WHEN requests > 1 THEN 'SEVERAL_REQUESTS' WHEN amounts > 1 THEN 'AMOUNT_CONFLICT' ELSE 'REPEAT' END AS kind,
    coalesce(sum(transfer_amt) - max(transfer_amt), 0) AS overstated_amount,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM ec_notify_request WHERE status = 'CREDITED' AND transfer_unique_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
