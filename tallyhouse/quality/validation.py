"""Row-level validation rules for the three warehouse feeds, checked before reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, expr, when
from pyspark.sql.types import StructType

from tallyhouse.config import CREDIT, DEBIT, GATEWAY_STATUSES, TRANSFER_TYPES
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.feeds import (
    BANK,
    GATEWAY,
    LEDGER,
    SCHEMAS,
    read_with_inferred_schema,
)
from tallyhouse.sources.tables import publish

FINDINGS_TABLE = "validation_findings"
RULES = ("missing_key", "missing_date", "bad_amount", "bad_code")

# The predicate a row must satisfy to pass each rule. A null result counts as a failure.
RULE_PREDICATES = {
    LEDGER: {
        "missing_key": "unique_identification_no <> '' AND retailer_wallet_id <> ''",
        "missing_date": "transfer_date IS NOT NULL",
        "bad_amount": "amount_transferred <> 0",
        "bad_code": "comments IS NOT NULL",
    },
    GATEWAY: {
        "missing_key": "request_id <> '' AND transfer_unique_no <> ''",
        "missing_date": "transfer_timestamp IS NOT NULL",
        "bad_amount": "transfer_amt > 0",
        "bad_code": f"status IN {GATEWAY_STATUSES} AND transfer_type IN {TRANSFER_TYPES}",
    },
    BANK: {
        "missing_key": "rrn_num <> ''",
        "missing_date": "value_date IS NOT NULL",
        "bad_amount": "amount > 0",
        "bad_code": f"drcr_flag IN {(CREDIT, DEBIT)}",
    },
}


class SchemaError(ValueError):
    """Raised when an expected column is missing from a feed or has the wrong type."""


def check_schema(table: str, feed: DataFrame) -> None:
    actual_types = dict(feed.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[table])
    }
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _evaluate_rules(table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    failure_flags = (
        f"({RULE_PREDICATES[table][rule]}) IS NOT TRUE AS {rule}" for rule in RULES
    )
    return df.selectExpr(
        f"'{table}' AS table_name",
        "date(loaded_at) AS load_day",
        *failure_flags,
        *extra_columns,
    )


def find_invalid_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each invalid row as JSON in `record`, with its failed rules in `rules`."""
    rule_results = union_by_name(
        *(
            _evaluate_rules(table, feed, "to_json(struct(*)) AS record")
            for table, feed in feeds.items()
        )
    )
    failed_rules = array_compact(array(*(when(col(rule), rule) for rule in RULES)))
    return rule_results.where(" OR ".join(RULES)).select(
        "table_name", "load_day", failed_rules.alias("rules"), "record"
    )


def count_failures(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, failures by rule, rows failing any rule and exact duplicates per feed and load day."""
    rule_results = union_by_name(
        *(
            _evaluate_rules(table, feed.groupBy(*feed.columns).count(), "count")
            for table, feed in feeds.items()
        )
    )
    conditions = {**{rule: rule for rule in RULES}, "failed_rows": " OR ".join(RULES)}
    return rule_results.groupBy("table_name", "load_day").agg(
        F.sum("count").alias("total_rows"),
        *(
            expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        ),
        expr("sum(count - 1) AS repeated_rows"),
    )


def input_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the three feeds' schemas, write invalid rows to the findings table, and count failures per day."""
    feeds = {
        table: read_with_inferred_schema(spark, data_dir, table)
        for table in RULE_PREDICATES
    }
    for table, feed in feeds.items():
        check_schema(table, feed)
    publish(find_invalid_rows(feeds), output_dir, FINDINGS_TABLE)
    return count_failures(feeds)


INPUT_VALIDATION_SQL = f"""
WITH judged AS (
    SELECT 'cme_wallet' AS table_name, loaded_at, to_json(t) AS record,
        coalesce(unique_identification_no, '') = '' OR coalesce(retailer_wallet_id, '') = '' AS k,
        transfer_date IS NULL AS d, coalesce(amount_transferred, 0) = 0 AS a, comments IS NULL AS c
    FROM cme_wallet t
    UNION ALL
    SELECT 'ec_notify_request', loaded_at, to_json(t),
        coalesce(request_id, '') = '' OR coalesce(transfer_unique_no, '') = '', transfer_timestamp IS NULL,
        coalesce(transfer_amt, 0) <= 0,
        coalesce(status, '') NOT IN {GATEWAY_STATUSES} OR coalesce(transfer_type, '') NOT IN {TRANSFER_TYPES}
    FROM ec_notify_request t
    UNION ALL
    SELECT 'ra_bank_statement', loaded_at, to_json(t), coalesce(rrn_num, '') = '', value_date IS NULL,
        coalesce(amount, 0) <= 0, coalesce(drcr_flag, '') NOT IN ('C', 'D')
    FROM ra_bank_statement t)
SELECT table_name, loaded_at::DATE AS load_day, count(*) AS total_rows, count(*) FILTER (k) AS missing_key,
    count(*) FILTER (d) AS missing_date, count(*) FILTER (a) AS bad_amount, count(*) FILTER (c) AS bad_code,
    count(*) FILTER (k OR d OR a OR c) AS failed_rows, count(*) - count(DISTINCT record) AS repeated_rows
FROM judged GROUP BY ALL"""
