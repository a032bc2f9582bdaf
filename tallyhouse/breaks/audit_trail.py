"""Audit trail for each top-up request, combining records from all four sources in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.joins import skew_join, union_by_name
from tallyhouse.operators.reuse import materialize
from tallyhouse.operators.running import with_row_numbers
from tallyhouse.sources.feeds import (
    read_bank,
    read_gateway,
    read_ledger,
    read_statement_lines,
)
from tallyhouse.sources.folders import resolve_output_dir, scratch_scope
from tallyhouse.sources.tables import publish
from tallyhouse.statements.records import RECORDS_SQL, good_records

_EVIDENCE_COLUMNS = ("known_at", "source", "reference", "event", "amount")
_STEP_COLUMNS = (*_EVIDENCE_COLUMNS, "file_path", "line_no")


def build_audit_trails(
    gateway: DataFrame, ledger: DataFrame, bank: DataFrame, statement_lines: DataFrame
) -> DataFrame:
    """Return one row per gateway request and distinct evidence record, with its `step_no` and row count (`copies`).

    Ledger entries are joined on request id. Bank postings and valid statement records are joined to every request
    with a gateway notification for their reference. Null and empty join keys never match.
    """
    gateway_evidence = _count_evidence_copies(
        gateway.where(is_non_empty("request_id")),
        ["loaded_at", "'GATEWAY'", "transfer_unique_no", "status", "transfer_amt"],
        request_id="request_id",
    )
    ledger_evidence = _count_evidence_copies(
        ledger,
        [
            "loaded_at",
            "'LEDGER'",
            "retailer_wallet_id",
            "comments",
            "amount_transferred",
        ],
        request_id="unique_identification_no",
    )
    bank_evidence = _count_evidence_copies(
        bank, ["loaded_at", "'BANK'", "rrn_num", "drcr_flag", "amount"]
    )
    statement_evidence = _count_evidence_copies(
        good_records(statement_lines),
        ["delivered_at", "'STATEMENT'", "rrn_num", "drcr_flag", "amount"],
        file_path="file_path",
        line_no="line_no",
    )
    gateway_evidence = materialize(gateway_evidence)
    request_ids = gateway_evidence.select("request_id").distinct()
    request_references = (
        gateway_evidence.where(is_non_empty("reference"))
        .select("request_id", "reference")
        .distinct()
    )
    evidence = union_by_name(
        gateway_evidence,
        skew_join(ledger_evidence, request_ids, ["request_id"], "semi"),
        skew_join(
            union_by_name(bank_evidence, statement_evidence),
            request_references,
            ["reference"],
        ),
    )
    steps = with_row_numbers(
        materialize(evidence), ["request_id"], _STEP_COLUMNS, "step_no"
    )
    return steps.select("request_id", "step_no", *_STEP_COLUMNS, "copies")


def request_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each request's notifications, ledger entries, bank postings and statement lines, in order of arrival."""
    feeds = (
        reader(spark, data_dir)
        for reader in (read_gateway, read_ledger, read_bank, read_statement_lines)
    )
    target_dir = resolve_output_dir(spark, output_dir)
    with scratch_scope():
        return publish(build_audit_trails(*feeds), target_dir, "request_audit_trail")


def _count_evidence_copies(
    df: DataFrame, evidence_exprs: list[str], **extra_exprs: str
) -> DataFrame:
    """Project to `_EVIDENCE_COLUMNS` plus any extra columns and deduplicate, counting occurrences in `copies`."""
    df = df.selectExpr(*evidence_exprs, *extra_exprs.values()).toDF(
        *_EVIDENCE_COLUMNS, *extra_exprs
    )
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


REQUEST_AUDIT_TRAIL_SQL = f"""
WITH {RECORDS_SQL},
notified AS (FROM ec_notify_request WHERE request_id <> ''),
transfers AS (SELECT DISTINCT request_id, transfer_unique_no AS rrn_num FROM notified WHERE transfer_unique_no <> ''),
evidence (request_id, {", ".join(_STEP_COLUMNS)}) AS (
    SELECT request_id, loaded_at, 'GATEWAY', transfer_unique_no, status, transfer_amt, NULL, NULL FROM notified
    UNION ALL
    SELECT unique_identification_no, loaded_at, 'LEDGER', retailer_wallet_id, comments, amount_transferred, NULL, NULL
    FROM cme_wallet WHERE unique_identification_no IN (SELECT request_id FROM notified)
    UNION ALL
    SELECT request_id, loaded_at, 'BANK', rrn_num, drcr_flag, amount, NULL, NULL
    FROM ra_bank_statement JOIN transfers USING (rrn_num)
    UNION ALL
    SELECT request_id, delivered_at, 'STATEMENT', rrn_num, drcr_flag, amount, file_path, line_no
    FROM good_records JOIN transfers USING (rrn_num))
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY {" NULLS FIRST, ".join(_STEP_COLUMNS)} NULLS FIRST) AS step_no,
    * EXCLUDE (request_id)
FROM (SELECT *, count(*) AS copies FROM evidence GROUP BY ALL)"""
