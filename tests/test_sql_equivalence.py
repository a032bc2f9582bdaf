"""Every job with a SQL equivalent returns exactly the same rows as that query on sample, edge-case and empty data."""

from __future__ import annotations

import pytest

from tallyhouse.analytics import (
    audit_sample,
    estimates,
    extremes,
    outliers,
    positions,
    posting_lag,
    rings,
    rollup,
    velocity,
)
from tallyhouse.breaks import (
    amounts,
    audit_trail,
    balances,
    beneficiaries,
    bridge,
    by_request,
    returns,
    reversals,
    unapplied,
)
from tallyhouse.breaks import summary as break_summary
from tallyhouse.cli import discover_batch_jobs
from tallyhouse.matching import bulk, cross_day, fifo, fuzzy, groups, normalized
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import ROWS_PER_TASK
from tallyhouse.plans import (
    backfill,
    daily_run,
    export,
    month_end,
    publication,
    report_history,
    restatement,
)
from tallyhouse.quality import (
    comments,
    completeness,
    control_totals,
    day_boundary,
    duplicates,
    validation,
)
from tallyhouse.registers import gateway_status, open_items, postings, wallet_owners
from tallyhouse.reports import books, limits, summary, three_way, tracker
from tallyhouse.statements import (
    balance_check,
    daily_totals,
    feed_comparison,
    file_audit,
    history,
    ingest,
    quarantine,
    records,
)
from tests.awkward import generate_edge_case_feeds
from tests.support import assert_matches_sql, entry, notification, posting, write_feeds

SQL_BY_JOB = {
    audit_sample.audit_sample: audit_sample.AUDIT_SAMPLE_SQL,
    estimates.approx_heavy_wallets: estimates.HEAVY_WALLETS_SQL,
    extremes.extreme_transfers: extremes.EXTREME_TRANSFERS_SQL,
    extremes.limit_breaches: extremes.LIMIT_BREACHES_SQL,
    outliers.amount_outliers: outliers.AMOUNT_OUTLIERS_SQL,
    positions.retailer_daily_position: positions.RETAILER_DAILY_POSITION_SQL,
    positions.wallet_running_total: positions.WALLET_RUNNING_TOTAL_SQL,
    posting_lag.posting_lag: posting_lag.POSTING_LAG_SQL,
    rings.payer_rings: rings.PAYER_RINGS_SQL,
    rollup.collection_rollup: rollup.COLLECTION_ROLLUP_SQL,
    velocity.client_velocity: velocity.CLIENT_VELOCITY_SQL,
    amounts.amount_breaks: amounts.AMOUNT_BREAKS_SQL,
    audit_trail.request_audit_trail: audit_trail.REQUEST_AUDIT_TRAIL_SQL,
    balances.open_break_ageing: balances.OPEN_BREAK_AGEING_SQL,
    beneficiaries.beneficiary_mismatch: beneficiaries.BENEFICIARY_MISMATCH_SQL,
    bridge.tracker_difference_bridge: bridge.TRACKER_DIFFERENCE_BRIDGE_SQL,
    by_request.recon_by_request: by_request.RECON_BY_REQUEST_SQL,
    by_request.unfunded_recharges: by_request.UNFUNDED_RECHARGES_SQL,
    returns.bank_returns: returns.BANK_RETURNS_SQL,
    reversals.reversal_pairing: reversals.REVERSAL_PAIRING_SQL,
    break_summary.recon_break_summary: break_summary.RECON_BREAK_SUMMARY_SQL,
    unapplied.unapplied_receipts: unapplied.UNAPPLIED_RECEIPTS_SQL,
    bulk.bulk_credit_matches: bulk.BULK_CREDIT_MATCHES_SQL,
    cross_day.cross_day_matches: cross_day.CROSS_DAY_MATCHES_SQL,
    fifo.fifo_settlement: fifo.FIFO_SETTLEMENT_SQL,
    fuzzy.fuzzy_reference_matches: fuzzy.FUZZY_REFERENCE_MATCHES_SQL,
    groups.match_groups: groups.MATCH_GROUPS_SQL,
    normalized.normalized_reference_matches: normalized.NORMALIZED_REFERENCE_MATCHES_SQL,
    backfill.recon_backfill: backfill.RECON_BACKFILL_SQL,
    daily_run.daily_run: daily_run.DAILY_RUN_SQL,
    daily_run.daily_run_restart: daily_run.DAILY_RUN_RESTART_SQL,
    export.break_export: export.UNBALANCED_ROWS_SQL,
    month_end.month_end_close: month_end.MONTHLY_BALANCES_SQL,
    publication.scheduled_publication: publication.SCHEDULED_PUBLICATION_SQL,
    report_history.report_history_append: report_history.REPORT_HISTORY_TOTALS_SQL,
    restatement.recon_late_restatement: restatement.RECON_LATE_RESTATEMENT_SQL,
    comments.comment_variants: comments.COMMENT_VARIANTS_SQL,
    completeness.feed_completeness: completeness.FEED_COMPLETENESS_SQL,
    control_totals.recon_control_totals: control_totals.RECON_CONTROL_TOTALS_SQL,
    control_totals.wallet_mapping_faults: control_totals.WALLET_MAPPING_FAULTS_SQL,
    day_boundary.day_boundary_shift: day_boundary.DAY_BOUNDARY_SHIFT_SQL,
    duplicates.duplicate_notifications: duplicates.DUPLICATE_NOTIFICATIONS_SQL,
    validation.input_validation: validation.INPUT_VALIDATION_SQL,
    gateway_status.gateway_status_upsert: gateway_status.CURRENT_GATEWAY_STATUS_SQL,
    open_items.open_items_merge: open_items.OPEN_ITEMS_SQL,
    postings.statement_merge: postings.MERGED_POSTINGS_SQL,
    wallet_owners.wallet_owner_history: wallet_owners.WALLET_OWNER_HISTORY_SQL,
    books.reconciled_entries: books.RECONCILABLE_ENTRIES_SQL,
    books.credited_notifications: books.CREDITED_NOTIFICATIONS_SQL,
    limits.limit_format: limits.LIMIT_FORMAT_SQL,
    limits.type_min_max: limits.TYPE_MIN_MAX_SQL,
    limits.type_arg_max: limits.TYPE_ARG_MAX_SQL,
    limits.type_arg_min: limits.TYPE_ARG_MIN_SQL,
    limits.type_pair_rank: limits.TYPE_PAIR_RANK_SQL,
    limits.limit_month_to_date: limits.LIMIT_MONTH_TO_DATE_SQL,
    summary.statement_summary: summary.STATEMENT_SUMMARY_SQL,
    summary.debit_by_timestamp: summary.DEBIT_BY_TIMESTAMP_SQL,
    summary.credit_by_day: summary.CREDIT_BY_DAY_SQL,
    three_way.recon_three_way: three_way.RECON_THREE_WAY_SQL,
    three_way.ledger_client_join: three_way.LEDGER_CLIENT_JOIN_SQL,
    three_way.ledger_by_request: three_way.LEDGER_BY_REQUEST_SQL,
    three_way.gateway_by_transfer: three_way.GATEWAY_BY_TRANSFER_SQL,
    three_way.bank_by_reference: three_way.BANK_BY_REFERENCE_SQL,
    three_way.recon_ledger_gateway: three_way.RECON_LEDGER_GATEWAY_SQL,
    tracker.control_tracker: tracker.CONTROL_TRACKER_SQL,
    tracker.ledger_count_by_day: tracker.LEDGER_COUNT_BY_DAY_SQL,
    tracker.ledger_counts: tracker.LEDGER_COUNTS_SQL,
    tracker.ledger_sums: tracker.LEDGER_SUMS_SQL,
    tracker.gateway_pivot: tracker.GATEWAY_PIVOT_SQL,
    tracker.gateway_total: tracker.GATEWAY_TOTAL_SQL,
    tracker.bank_credit_total: tracker.BANK_CREDIT_TOTAL_SQL,
    tracker.tracker_by_day: tracker.TRACKER_BY_DAY_SQL,
    tracker.tracker_month_to_date: tracker.TRACKER_MONTH_TO_DATE_SQL,
    balance_check.statement_balance_check: balance_check.STATEMENT_BALANCE_CHECK_SQL,
    daily_totals.statement_daily_totals: daily_totals.STATEMENT_DAILY_TOTALS_SQL,
    feed_comparison.statement_feed_comparison: feed_comparison.STATEMENT_FEED_COMPARISON_SQL,
    file_audit.statement_file_audit: file_audit.STATEMENT_FILE_AUDIT_SQL,
    history.statement_history_append: history.STATEMENT_HISTORY_SQL,
    ingest.statement_ingest: ingest.STATEMENT_INGEST_SQL,
    ingest.statement_log: ingest.STATEMENT_LOG_SQL,
    quarantine.statement_quarantine: quarantine.STATEMENT_QUARANTINE_SQL,
    quarantine.quarantine_replay: quarantine.QUARANTINE_REPLAY_SQL,
    records.narration_split: records.NARRATION_SPLIT_SQL,
}

# These are tested against brute force, stated error bounds or held-out data instead.
JOBS_WITHOUT_SQL = {
    "amount_time_matching",
    "match_waterfall",
    "residual_group_matching",
    "approx_amount_quantiles",
    "approx_distinct_payers",
    "break_cause_model",
    "late_settlement_model",
    "collection_forecast",
    "retailer_segments",
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dirs, job):
    assert_matches_sql(spark, job, SQL_BY_JOB[job], data_dirs)


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    """Write the edge-case feeds with enough duplicate ledger, gateway and bank rows to create hot keys."""
    feeds = generate_edge_case_feeds(seed=2)
    num_copies = 2 * ROWS_PER_TASK
    feeds["ledger"] += [entry("copied")] * num_copies
    feeds["gateway"] += [notification("copied", request="copied")] * num_copies
    feeds["bank"] += [posting("copied"), posting(None)] * num_copies
    return write_feeds(tmp_path_factory.mktemp("copies"), **feeds)


@pytest.mark.parametrize(
    "job",
    [
        three_way.recon_three_way,
        duplicates.duplicate_notifications,
        normalized.normalized_reference_matches,
    ],
)
def test_job_matches_sql_with_hot_key_handling(spark, copies_dir, job):
    assert_matches_sql(spark, job, SQL_BY_JOB[job], [copies_dir])


@pytest.mark.parametrize("job", [groups.match_groups, rings.payer_rings])
def test_job_matches_sql_with_full_graph_contraction(
    spark, sample_dir, job, monkeypatch
):
    monkeypatch.setattr(connected_components, "__defaults__", (0,))
    assert_matches_sql(spark, job, SQL_BY_JOB[job], [sample_dir])


def test_all_batch_jobs_are_covered():
    assert {
        job.__name__ for job in discover_batch_jobs() if job not in SQL_BY_JOB
    } == JOBS_WITHOUT_SQL
