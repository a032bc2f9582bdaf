"""The control tracker: one row per day with the totals of ledger, gateway and statement, and their differences.

The column names are the ones the finance team's sheets rely on. Two of them say `sum_of_amount` but have always
held counts of entries, and the ledger's `net_amount` is a plain sum of the reconciled entries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.config import (
    BUSINESS_DATE,
    DEFAULT_SETTINGS,
    KNOWN_COMMENTS,
    LOAN,
    LOAN_REVERSAL,
    RECHARGE,
    RECHARGE_REVERSAL,
    RECONCILED_COMMENTS,
    TRANSFER_TYPES,
    ReportSettings,
)
from tallyhouse.functions.money import TOTAL_TYPE, zero_if_null, sum_or_null
from tallyhouse.functions.times import month_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.books import (
    BOOKS_SQL,
    DATED_LOGS_SQL,
    Books,
    get_dated_credits,
    get_dated_entries,
    get_dated_log,
    get_dated_logs,
    filter_reconcilable_entries,
)
from tallyhouse.sources.feeds import (
    bank_credits,
    filter_entries_by_comment,
    read_gateway,
    read_ledger,
    read_statement_lines,
)
from tallyhouse.sources.statement_files import read_lines
from tallyhouse.sources.tables import publish
from tallyhouse.statements.ingest import extract_log_records

TRACKER_TABLE = "control_tracker"

# Tracker columns, in report order.
ENTRY_COUNT = "txn_count_as_per_ftr_revoke"
BANK_CREDITS = "sum_of_amount_as_per_bank_drcr_flag_c"
RECHARGE_COUNT = "sum_of_amount_as_per_ftr_revoke_wallet_recharge_by_ecoll"
LOAN_COUNT = "sum_of_amount_as_per_ftr_revoke_happy_loan_disbursement_amt"
RECHARGE_REVERSALS = "sum_of_amount_as_per_ftr_revoke_wallet_recharge_by_ecoll_reversal"
LOAN_REVERSALS = (
    "sum_of_amount_as_per_ftr_revoke_happy_loan_disbursement_amt_manual_reversal"
)
LEDGER_NET = "net_amount_as_per_ftr_revoke"
TYPE_TOTALS = {
    transfer_type: f"sum_of_amount_as_per_ecollect_logs_{transfer_type.lower()}_credited"
    for transfer_type in TRANSFER_TYPES
}
GATEWAY_NET = "net_amount_ecollect_detail_logs"
BANK_LEDGER_DIFF = "diff_bank_amount_vs_ftr_net_amount"
BANK_GATEWAY_DIFF = "diff_bank_amount_vs_ecollect_net_amount"

_COUNTED_KINDS = {
    ENTRY_COUNT: (RECHARGE, LOAN),
    RECHARGE_COUNT: (RECHARGE,),
    LOAN_COUNT: (LOAN,),
}
_SUMMED_KINDS = {
    RECHARGE_REVERSALS: (RECHARGE_REVERSAL,),
    LOAN_REVERSALS: (LOAN_REVERSAL,),
    LEDGER_NET: RECONCILED_COMMENTS,
}


def _select_ledger_amounts(entries: DataFrame) -> DataFrame:
    known_entries = filter_entries_by_comment(entries, *KNOWN_COMMENTS)
    return known_entries.selectExpr(
        "recon_date",
        "'ledger' AS book",
        "comments AS kind",
        "amount_transferred AS amount",
    )


def _select_gateway_amounts(credits: DataFrame) -> DataFrame:
    return credits.selectExpr(
        "recon_date",
        "'gateway' AS book",
        "transfer_type AS kind",
        "transfer_amt AS amount",
    )


def _select_bank_amounts(statement_log: DataFrame) -> DataFrame:
    return bank_credits(statement_log).selectExpr(
        "recon_date", "'bank' AS book", "drcr_flag AS kind", "amount"
    )


def _compute_daily_metrics(*amount_dfs: DataFrame) -> DataFrame:
    """Compute daily tracker metrics, with `has_every_type` flagging days that have all transfer types.

    A single pass computes a count and sum per day, book and kind. Only those subtotals are pivoted.
    """
    subtotals = union_by_name(*amount_dfs).groupBy("recon_date", "book", "kind")
    subtotals = subtotals.agg(
        count("*").alias("count"), F.sum("amount").alias("amount")
    )

    def matches(book: str, *kinds: str) -> Column:
        return (
            (col("book") == book) & col("kind").isin(*kinds)
            if kinds
            else col("book") == book
        )

    def sum_amounts(book: str, *kinds: str) -> Column:
        return sum_or_null(when(matches(book, *kinds), col("amount")))

    def count_rows(book: str, *kinds: str) -> Column:
        return F.sum(when(matches(book, *kinds), col("count")).otherwise(0))

    return subtotals.groupBy("recon_date").agg(
        *(
            count_rows("ledger", *kinds).alias(name)
            for name, kinds in _COUNTED_KINDS.items()
        ),
        *(
            sum_amounts("ledger", *kinds).alias(name)
            for name, kinds in _SUMMED_KINDS.items()
        ),
        *(
            sum_amounts("gateway", transfer_type).alias(name)
            for transfer_type, name in TYPE_TOTALS.items()
        ),
        sum_amounts("gateway").alias(GATEWAY_NET),
        sum_amounts("bank").alias(BANK_CREDITS),
        (count_if(matches("gateway", *TRANSFER_TYPES)) == len(TRANSFER_TYPES)).alias(
            "has_every_type"
        ),
    )


def build_control_tracker(
    entries: DataFrame,
    credits: DataFrame,
    statement_log: DataFrame,
    complete_days_only: bool = True,
) -> DataFrame:
    """Build one tracker row per `recon_date` in the inputs.

    A sum with no values is null, as is any difference derived from it, so a missing statement is not reported as a
    shortfall. `complete_days_only` keeps only days with a recharge or a loan, and credits of all four transfer types.
    """
    daily_metrics = _compute_daily_metrics(
        _select_ledger_amounts(entries),
        _select_gateway_amounts(credits),
        _select_bank_amounts(statement_log),
    )
    if complete_days_only:
        daily_metrics = daily_metrics.where(f"{ENTRY_COUNT} > 0 AND has_every_type")
    return daily_metrics.selectExpr(
        "recon_date",
        "recon_date AS transaction_date",
        ENTRY_COUNT,
        BANK_CREDITS,
        RECHARGE_COUNT,
        LOAN_COUNT,
        *_SUMMED_KINDS,
        *TYPE_TOTALS.values(),
        GATEWAY_NET,
        f"{BANK_CREDITS} - {LEDGER_NET} AS {BANK_LEDGER_DIFF}",
        f"{BANK_CREDITS} - {GATEWAY_NET} AS {BANK_GATEWAY_DIFF}",
    )


def compute_net_totals(
    ledger: DataFrame, gateway: DataFrame, statement_lines: DataFrame
) -> DataFrame:
    """Compute daily ledger, gateway and bank totals, null where a source has no values. Supports streaming inputs."""
    amounts = union_by_name(
        filter_reconcilable_entries(get_dated_entries(ledger)).selectExpr(
            "recon_date", "amount_transferred AS ledger_amount"
        ),
        get_dated_credits(gateway).selectExpr(
            "recon_date", "transfer_amt AS gateway_amount"
        ),
        bank_credits(get_dated_logs(statement_lines)).selectExpr(
            "recon_date", "amount AS bank_amount"
        ),
    )
    return amounts.groupBy("recon_date").agg(
        *(sum_or_null(name).alias(name) for name in amounts.columns[1:])
    )


def compute_month_to_date_totals(daily_totals: DataFrame) -> DataFrame:
    """Add month-to-date totals to the output of `compute_net_totals`. Each window partition has at most 31 rows."""
    amount_cols = daily_totals.columns[1:]
    month_window = Window.partitionBy(month_of("recon_date")).orderBy("recon_date")
    return (
        daily_totals.withColumns({name: zero_if_null(name) for name in amount_cols})
        .withColumns(
            {
                f"{name}_mtd": F.sum(name).over(month_window).cast(TOTAL_TYPE)
                for name in amount_cols
            }
        )
        .selectExpr(
            "*",
            "bank_amount_mtd - ledger_amount_mtd AS diff_bank_ledger_mtd",
            "bank_amount_mtd - gateway_amount_mtd AS diff_bank_gateway_mtd",
        )
    )


def control_tracker(
    spark: SparkSession,
    data_dir: str,
    business_date: date = BUSINESS_DATE,
    output_dir: str | None = None,
    statement_dir: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set one day's ledger, gateway and statement totals side by side, replace the tracker table and return it."""
    books = Books.read(spark, data_dir).on(business_date)
    records = extract_log_records(
        read_lines(spark, data_dir, statement_dir, business_date), settings
    )
    statement_log = get_dated_log(records, business_date, settings.bank_credit_date)
    report = build_control_tracker(
        books.entries, books.credits, statement_log, settings.complete_days_only
    )
    return publish(
        report.drop("recon_date"), output_dir, TRACKER_TABLE, str(business_date)
    )


def tracker_by_day(
    spark: SparkSession, data_dir: str, complete_days_only: bool = False
) -> DataFrame:
    """Return a tracker row for every day with activity, by default including incomplete days the daily tracker omits."""
    entries = get_dated_entries(read_ledger(spark, data_dir))
    credits = get_dated_credits(read_gateway(spark, data_dir))
    statement_log = get_dated_logs(read_statement_lines(spark, data_dir))
    return build_control_tracker(
        entries, credits, statement_log, complete_days_only
    ).drop("recon_date")


def tracker_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date bank, ledger and gateway totals to show whether daily differences net to zero."""
    feeds = (
        reader(spark, data_dir)
        for reader in (read_ledger, read_gateway, read_statement_lines)
    )
    return compute_month_to_date_totals(compute_net_totals(*feeds))


def _compute_ledger_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_daily_metrics(
        _select_ledger_amounts(get_dated_entries(read_ledger(spark, data_dir)))
    )


def _compute_gateway_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _compute_daily_metrics(
        _select_gateway_amounts(get_dated_credits(read_gateway(spark, data_dir)))
    )


def ledger_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's recharges and loans combined, omitting days with neither."""
    return (
        _compute_ledger_metrics(spark, data_dir)
        .select("recon_date", ENTRY_COUNT)
        .where(f"{ENTRY_COUNT} > 0")
    )


def ledger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's recharges and loans separately."""
    return _compute_ledger_metrics(spark, data_dir).select(
        "recon_date", RECHARGE_COUNT, LOAN_COUNT
    )


def ledger_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each day's recharge reversals, loan reversals and reconcilable entries."""
    return _compute_ledger_metrics(spark, data_dir).select("recon_date", *_SUMMED_KINDS)


def gateway_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each day's credited transfers, with one column per transfer type."""
    return _compute_gateway_metrics(spark, data_dir).select(
        "recon_date", *TYPE_TOTALS.values()
    )


def gateway_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each day's credited transfers of any type."""
    return _compute_gateway_metrics(spark, data_dir).select("recon_date", GATEWAY_NET)


def bank_credit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the credits in each day's statement log."""
    statement_log = get_dated_logs(read_statement_lines(spark, data_dir))
    return _compute_daily_metrics(_select_bank_amounts(statement_log)).select(
        "recon_date", BANK_CREDITS
    )


_METRICS_SQL = f"""{BOOKS_SQL}, {DATED_LOGS_SQL},
ledger_figures AS (
    SELECT transfer_date::DATE AS recon_date,
        count(*) FILTER (comments IN ('{RECHARGE}', '{LOAN}')) AS {ENTRY_COUNT},
        count(*) FILTER (comments = '{RECHARGE}') AS {RECHARGE_COUNT},
        count(*) FILTER (comments = '{LOAN}') AS {LOAN_COUNT},
        sum(amount_transferred) FILTER (comments = '{RECHARGE_REVERSAL}') AS {RECHARGE_REVERSALS},
        sum(amount_transferred) FILTER (comments = '{LOAN_REVERSAL}') AS {LOAN_REVERSALS},
        sum(amount_transferred) FILTER (comments IN {RECONCILED_COMMENTS}) AS {LEDGER_NET}
    FROM cme_wallet WHERE comments IN {KNOWN_COMMENTS} AND transfer_date IS NOT NULL GROUP BY 1),
gateway_figures AS (
    SELECT recon_date,
        {", ".join(f"sum(transfer_amt) FILTER (transfer_type = '{k}') AS {name}" for k, name in TYPE_TOTALS.items())},
        sum(transfer_amt) AS {GATEWAY_NET},
        count(DISTINCT transfer_type) FILTER (transfer_type IN {TRANSFER_TYPES}) AS known_types
    FROM credits GROUP BY 1),
bank_figures AS (SELECT recon_date, sum(amount) AS {BANK_CREDITS} FROM logs WHERE drcr_flag = 'C' GROUP BY 1),
tracker AS (
    SELECT recon_date, l.{ENTRY_COUNT} > 0 AND known_types = 4 AS is_complete, recon_date AS transaction_date,
        coalesce(l.{ENTRY_COUNT}, 0) AS {ENTRY_COUNT}, {BANK_CREDITS},
        coalesce({RECHARGE_COUNT}, 0) AS {RECHARGE_COUNT}, coalesce({LOAN_COUNT}, 0) AS {LOAN_COUNT},
        {RECHARGE_REVERSALS}, {LOAN_REVERSALS}, {LEDGER_NET}, {", ".join(TYPE_TOTALS.values())}, {GATEWAY_NET},
        {BANK_CREDITS} - {LEDGER_NET} AS {BANK_LEDGER_DIFF}, {BANK_CREDITS} - {GATEWAY_NET} AS {BANK_GATEWAY_DIFF}
    FROM ledger_figures l FULL JOIN gateway_figures USING (recon_date) FULL JOIN bank_figures USING (recon_date))"""

COMPLETE_TRACKER_DAYS_SQL = (
    f"WITH {_METRICS_SQL} SELECT * EXCLUDE (is_complete) FROM tracker WHERE is_complete"
)
TRACKER_BY_DAY_SQL = (
    f"WITH {_METRICS_SQL} SELECT * EXCLUDE (recon_date, is_complete) FROM tracker"
)
CONTROL_TRACKER_SQL = (
    f"{TRACKER_BY_DAY_SQL} WHERE is_complete AND recon_date = '{BUSINESS_DATE}'"
)
LEDGER_COUNT_BY_DAY_SQL = f"""
WITH {_METRICS_SQL} SELECT recon_date, {ENTRY_COUNT} FROM ledger_figures WHERE {ENTRY_COUNT} > 0"""
LEDGER_COUNTS_SQL = f"WITH {_METRICS_SQL} SELECT recon_date, {RECHARGE_COUNT}, {LOAN_COUNT} FROM ledger_figures"
LEDGER_SUMS_SQL = f"WITH {_METRICS_SQL} SELECT recon_date, {', '.join(_SUMMED_KINDS)} FROM ledger_figures"
GATEWAY_PIVOT_SQL = f"WITH {_METRICS_SQL} SELECT recon_date, {', '.join(TYPE_TOTALS.values())} FROM gateway_figures"
GATEWAY_TOTAL_SQL = (
    f"WITH {_METRICS_SQL} SELECT recon_date, {GATEWAY_NET} FROM gateway_figures"
)
BANK_CREDIT_TOTAL_SQL = f"WITH {_METRICS_SQL} SELECT * FROM bank_figures"

NET_TOTALS_SQL = f"""
WITH {BOOKS_SQL}, {DATED_LOGS_SQL}
SELECT recon_date, ledger_amount, gateway_amount, bank_amount
FROM (SELECT recon_date, sum(amount_transferred) AS ledger_amount FROM entries GROUP BY 1)
FULL JOIN (SELECT recon_date, sum(transfer_amt) AS gateway_amount FROM credits GROUP BY 1) USING (recon_date)
FULL JOIN (SELECT recon_date, sum(amount) AS bank_amount FROM logs WHERE drcr_flag = 'C' GROUP BY 1)
    USING (recon_date)"""

TRACKER_MONTH_TO_DATE_SQL = f"""
WITH days AS (SELECT recon_date, coalesce(COLUMNS('_amount'), 0) FROM ({NET_TOTALS_SQL}))
SELECT d.*, sum(e.ledger_amount) AS ledger_amount_mtd, sum(e.gateway_amount) AS gateway_amount_mtd,
    sum(e.bank_amount) AS bank_amount_mtd, sum(e.bank_amount - e.ledger_amount) AS diff_bank_ledger_mtd,
    sum(e.bank_amount - e.gateway_amount) AS diff_bank_gateway_mtd
FROM days d JOIN days e ON e.recon_date BETWEEN date_trunc('month', d.recon_date) AND d.recon_date GROUP BY ALL"""
