"""Tests for boundary conditions in the analytics jobs and the accuracy of approximate results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from tallyhouse.analytics.audit_sample import audit_sample
from tallyhouse.analytics.estimates import (
    HEAVY_WALLETS_SQL,
    QUANTILES,
    approx_amount_quantiles,
    approx_distinct_payers,
    find_heavy_hitter_wallets,
)
from tallyhouse.analytics.extremes import limit_breaches
from tallyhouse.analytics.outliers import amount_outliers
from tallyhouse.analytics.positions import retailer_daily_position, wallet_running_total
from tallyhouse.analytics.posting_lag import posting_lag
from tallyhouse.analytics.rings import payer_rings
from tallyhouse.analytics.velocity import client_velocity
from tallyhouse.config import LOAN_REVERSAL, UNKNOWN_MOBILE
from tallyhouse.reports.limits import VALID_CREDITS_SQL
from tallyhouse.sources.feeds import read_ledger
from tests.support import (
    DAY,
    NOON,
    multiset,
    entry,
    notification,
    owner,
    posting,
    run_job_on_datasets,
    to_row_multiset,
    run_sql,
    write_feeds,
)

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def test_rolling_window_excludes_transfer_exactly_24_hours_old(spark, tmp_path):
    timestamps = {
        "a": NOON,
        "b": NOON + 24 * HOUR,
        "c": NOON + 48 * HOUR - TICK,
        "d": NOON + 48 * HOUR - TICK,
    }
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification(transfer_id, 600_000, at=timestamp)
            for transfer_id, timestamp in timestamps.items()
        ]
        * 2,
    )
    flagged = to_row_multiset(
        client_velocity(spark, data_dir),
        "transfer_unique_no",
        "count_24h",
        "amount_24h",
    )
    assert flagged == multiset(("c", 3, 1_800_000), ("d", 3, 1_800_000))


def test_flags_outliers_more_than_ten_median_absolute_deviations_above_median(
    spark, tmp_path
):
    amounts = {
        "A": [98, 99, 99, 100, 101, 102, 110, 111],
        "few": [1, 2, 3, 999],
        "steady": [5] * 8 + [999],
    }
    gateway = [
        notification(str(i), amount, client=client)
        for client in amounts
        for i, amount in enumerate(amounts[client])
    ]
    outliers_df = amount_outliers(spark, write_feeds(tmp_path, gateway=gateway))
    assert to_row_multiset(outliers_df) == multiset(("A", "7", 111, 8, 100, 1, 11))


def test_amount_equal_to_limit_is_not_a_breach(spark, tmp_path):
    transfers = [
        ("UPI", 100_000),
        ("UPI", 100_001),
        ("RTGS", 200_000),
        ("RTGS", 199_998),
        ("NEFT", 10**9),
        ("FT", 0),
    ]
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification(amount=amount, kind=transfer_type)
            for transfer_type, amount in transfers
        ],
    )
    breaches = to_row_multiset(
        limit_breaches(spark, data_dir), "transfer_type", "breach", "excess"
    )
    assert breaches == multiset(("UPI", "ABOVE", 1), ("RTGS", "BELOW", 2))


def test_attributes_recharge_to_wallet_owner_as_of_event_time(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        clients=[
            owner(since=NOON - 5 * HOUR),
            owner(retailer="B", since=NOON),
            owner(retailer="C", since=NOON),
        ],
        ledger=[
            entry(amount=1, at=NOON - 6 * HOUR),
            entry(amount=2, at=NOON - TICK),
            entry(amount=4),
        ],
    )
    positions = to_row_multiset(
        retailer_daily_position(spark, data_dir), "retailer_id", "ledger_amount"
    )
    assert positions == multiset((None, 1), ("A", 2), ("C", 4))


def test_month_to_date_resets_while_running_total_carries_over(spark, tmp_path):
    month_start = datetime(2022, 8, 1)
    ledger = [
        entry(at=month_start - TICK),
        entry(at=month_start),
        entry(at=month_start),
        entry(amount=250, comment=LOAN_REVERSAL),
    ]
    totals_df = wallet_running_total(spark, write_feeds(tmp_path, ledger=ledger))
    assert to_row_multiset(
        totals_df, "entries", "running_total", "month_to_date"
    ) == multiset((1, 100, 100), (2, 300, 200), (1, 50, -50))


def test_lags_are_floored_and_unposted_requests_only_affect_count(spark, tmp_path):
    lags = {"early": -TICK, "just in time": HOUR + TICK}
    data_dir = write_feeds(
        tmp_path,
        gateway=[notification(request=request) for request in (*lags, "unposted")],
        ledger=[entry(request, at=NOON + lag) for request, lag in lags.items()],
    )
    assert to_row_multiset(posting_lag(spark, data_dir)) == multiset(
        (DAY, "UPI", 3, 2, 0, -1, 3600, 3600, 3600)
    )


def test_samples_transfer_whose_cumulative_amount_reaches_selection_point(
    spark, tmp_path
):
    amounts = {"a": 500_000, "b": 999_999, "c": 1_000_001, "d": 1}
    data_dir = write_feeds(
        tmp_path,
        gateway=[notification(*transfer) for transfer in amounts.items()],
        bank=[posting("a")],
    )
    sample = to_row_multiset(
        audit_sample(spark, data_dir), "transfer_unique_no", "hits", "bank_amount"
    )
    assert sample == multiset(("a", 1, 100), ("c", 2, None))


def test_payer_rings_link_retailers_only_by_valid_mobile_numbers(spark, tmp_path):
    # Synthetic phone numbers.
    agents_by_mobile = {
        "1000000001": "CB",
        "1000000002": "BD",
        UNKNOWN_MOBILE: "AD",
        "123": "AB",
        "1000000003": "AA",
    }
    bank = [
        posting(agent=agent, mobile=mobile)
        for mobile in agents_by_mobile
        for agent in agents_by_mobile[mobile]
    ]
    data_dir = write_feeds(tmp_path, bank=bank)
    assert to_row_multiset(payer_rings(spark, data_dir)) == multiset(
        *((agent, "B", 3, 2, 400) for agent in "BCD")
    )


@pytest.fixture(scope="module")
def many_values_dir(tmp_path_factory):
    """Write a dataset whose cardinality exceeds the capacity of every sketch."""
    rng, row_indices = random.Random(0), range(60_000)
    return write_feeds(
        tmp_path_factory.mktemp("many"),
        gateway=[
            notification(amount=rng.randrange(10**8) / 100, at=NOON + i % 2 * 24 * HOUR)
            for i in row_indices
        ],
        bank=[
            posting(
                agent=str(i % 9000),
                mobile=str(i // 3 * 2 + i % 2),
                day=DAY + timedelta(i % 3),
            )
            for i in row_indices
        ],
        ledger=[entry(wallet=str(int(rng.paretovariate(0.2)))) for _ in row_indices],
    )


def test_approx_quantiles_are_observed_amounts_within_half_percent_rank_error(
    spark, data_dirs, many_values_dir
):
    exact_sql = f"""
        WITH {VALID_CREDITS_SQL}
        SELECT period, period_start, transfer_type, list(transfer_amt ORDER BY transfer_amt) AS amounts
        FROM (SELECT *, unnest(['DAY', 'MONTH']) AS period,
                  unnest([recon_date, date_trunc('month', recon_date)::DATE]) AS period_start FROM typed)
        GROUP BY ALL"""
    for data_dir, result in run_job_on_datasets(
        spark, approx_amount_quantiles, (*data_dirs, many_values_dir)
    ).items():
        amounts_by_group = {
            row[:3]: row[3] for row in to_row_multiset(run_sql(exact_sql, data_dir))
        }
        assert result.num_rows == len(amounts_by_group)
        for row in result.to_pylist():
            amounts = amounts_by_group[
                row["period"], row["period_start"], row["transfer_type"]
            ]
            assert row["notifications"] == len(amounts)
            for column, quantile in QUANTILES.items():
                lower_rank = bisect_left(amounts, row[column])
                upper_rank = bisect_right(amounts, row[column])
                assert lower_rank < upper_rank
                assert lower_rank <= (quantile + 0.005) * len(
                    amounts
                ) and upper_rank >= (quantile - 0.005) * len(amounts)


def test_approx_distinct_payers_are_within_five_percent(
    spark, data_dirs, many_values_dir
):
    exact_sql = f"""
        WITH credits AS (
            SELECT value_date, nullif(nullif(mobile_num, ''), '{UNKNOWN_MOBILE}') AS payer,
                nullif(aggent_id, '') AS agent
            FROM ra_bank_statement WHERE drcr_flag = 'C')
        SELECT day, count(*) FILTER (value_date = day) AS credits,
            count(DISTINCT payer) FILTER (value_date = day) AS payers,
            count(DISTINCT agent) FILTER (value_date = day) AS agents,
            count(DISTINCT payer) AS payers_mtd, count(DISTINCT agent) AS agents_mtd
        FROM (SELECT DISTINCT value_date AS day FROM credits)
        JOIN credits ON value_date BETWEEN date_trunc('month', day) AND day GROUP BY day"""
    for data_dir, result in run_job_on_datasets(
        spark, approx_distinct_payers, (*data_dirs, many_values_dir)
    ).items():
        for approx_row, exact_row in zip(
            sorted(to_row_multiset(result)),
            sorted(to_row_multiset(run_sql(exact_sql, data_dir))),
            strict=True,
        ):
            assert approx_row[:2] == exact_row[:2]
            assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_finds_all_heavy_hitters_when_sketches_overflow_and_merge(
    spark, many_values_dir
):
    heavy_hitters_df = find_heavy_hitter_wallets(
        read_ledger(spark, many_values_dir).repartition(5)
    )
    assert to_row_multiset(heavy_hitters_df) == to_row_multiset(
        run_sql(HEAVY_WALLETS_SQL, many_values_dir)
    )
