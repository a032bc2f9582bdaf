"""Test each business rule of the four daily reports using handwritten rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.config import (
    LOAN,
    LOAN_REVERSAL,
    RECHARGE,
    RECHARGE_REVERSAL,
    TRANSFER_TYPES,
    WALLET_ACCOUNT,
    ReportSettings,
)
from tallyhouse.reports.books import Books
from tallyhouse.reports.limits import limit_format, build_limit_report
from tallyhouse.reports.summary import statement_summary
from tallyhouse.reports.three_way import RECON_BY_DAY_SQL, recon_three_way, reconcile
from tallyhouse.reports.tracker import BANK_CREDITS, control_tracker, tracker_by_day
from tests.support import (
    DAY,
    NOON,
    multiset,
    entry,
    executed_plans,
    get_final_plan,
    max_partition_fraction,
    notification,
    owner,
    posting,
    record,
    to_row_multiset,
    run_sql,
    make_statement_lines,
    write_feeds,
)

AMOUNTS = "ftr_amount", "ecollect_detail_amt", "bank_amount"


class TestThreeWay:
    def test_row_includes_all_three_sources_and_both_differences(self, spark, tmp_path):
        data_dir = write_feeds(
            tmp_path,
            clients=[owner(retailer="ledger's")],
            ledger=[entry(amount=110), entry("R2", 5, comment=LOAN_REVERSAL)],
            gateway=[
                notification(),
                notification("T2", 5, request="R2"),
                notification("T3", 7, request="R3"),
            ],
            bank=[posting(amount=95), posting("T2", 5), posting("T4", 9)],
        )
        assert to_row_multiset(recon_three_way(spark, data_dir)) == multiset(
            (
                "R1",
                "R1",
                "T1",
                "T1",
                "UPI",
                "ledger's",
                "CREDITED",
                100,
                110,
                95,
                10,
                -5,
            ),
            ("R2", "R2", "T2", "T2", "UPI", "ledger's", "CREDITED", 5, 5, 5, 0, 0),
            ("R3", None, None, "T3", "UPI", None, "CREDITED", 7, 0, 0, -7, -7),
            (None, None, "T4", None, None, None, None, 0, 0, 9, 0, 9),
        )

    def test_groups_repeat_per_join_match_and_debits_add_to_credits(
        self, spark, tmp_path
    ):
        data_dir = write_feeds(
            tmp_path,
            clients=[owner()],
            ledger=[entry(amount=30)],
            gateway=[notification("T1", 10), notification("T2", 20)],
            bank=[
                posting("T1", 4),
                posting("T1", 6, agent="B"),
                posting("T2", 20),
                posting("T2", 20, flag="D"),
            ],
        )
        assert to_row_multiset(recon_three_way(spark, data_dir), *AMOUNTS) == multiset(
            (30, 10, 4), (30, 10, 6), (30, 20, 40)
        )

    def test_ledger_entry_counts_once_per_wallet_mapping_row(self, spark, tmp_path):
        data_dir = write_feeds(
            tmp_path,
            clients=[owner(), owner(), owner(retailer=None), owner(None)],
            ledger=[entry(), entry(wallet="unknown"), entry(wallet=None)],
        )
        assert to_row_multiset(
            recon_three_way(spark, data_dir), "client_id", "ftr_amount"
        ) == multiset(("A", 200), (None, 100))

    def test_null_keys_are_grouped_but_never_match_and_null_sums_are_zero(
        self, spark, tmp_path
    ):
        data_dir = write_feeds(
            tmp_path,
            clients=[owner()],
            ledger=[entry(None, 1), entry(None, 2)],
            gateway=[
                notification(None, 4, request=None),
                notification("T9", None, request="R9"),
            ],
            bank=[posting(None, 8), posting(None, 16)],
        )
        assert to_row_multiset(recon_three_way(spark, data_dir), *AMOUNTS) == multiset(
            (3, 0, 0), (0, 4, 0), (0, 0, 0), (0, 0, 24)
        )

    def test_includes_only_exact_code_matches_on_report_date(self, spark, tmp_path):
        midnight = datetime(2022, 8, 8)
        one_microsecond = timedelta(microseconds=1)
        data_dir = write_feeds(
            tmp_path,
            clients=[owner()],
            ledger=[
                entry(amount=1, at=datetime(2022, 8, 7)),
                entry(amount=2, at=midnight - one_microsecond),
                *(entry(at=timestamp) for timestamp in (midnight, None)),
                *(
                    entry(comment=text)
                    for text in (RECHARGE.lower(), RECHARGE_REVERSAL, LOAN, None)
                ),
            ],
            gateway=[
                notification(status=status)
                for status in ("credited", "CREDITED ", "PENDING", None)
            ],
            bank=[posting(day=date(2022, 8, 8))],
        )
        assert to_row_multiset(recon_three_way(spark, data_dir), *AMOUNTS) == multiset(
            (3, 0, 0)
        )

    def test_salting_hot_keys_preserves_results(self, spark, awkward_dir):
        salted_df = reconcile(Books.read(spark, awkward_dir), rows_per_task=3)
        assert to_row_multiset(salted_df) == to_row_multiset(
            run_sql(RECON_BY_DAY_SQL, awkward_dir)
        )

    @pytest.mark.parametrize("hot", ["NOREF", None])
    def test_hot_reference_is_spread_across_partitions(
        self, spark, tmp_path, large_data_plans, hot
    ):
        bank = [posting(hot, agent=f"A{i}") for i in range(3000)]
        data_dir = write_feeds(tmp_path, gateway=[notification(hot)], bank=bank)
        assert (
            max_partition_fraction(
                reconcile(Books.read(spark, data_dir), rows_per_task=50)
            )
            < 0.25
        )

    def test_request_with_many_retailers_is_spread_across_partitions(
        self, spark, tmp_path, large_data_plans
    ):
        wallets = [f"W{i}" for i in range(3000)]
        data_dir = write_feeds(
            tmp_path,
            clients=map(owner, wallets, wallets),
            ledger=[entry(wallet=wallet) for wallet in wallets],
            gateway=[notification()],
            bank=[posting()],
        )
        report_df = reconcile(Books.read(spark, data_dir), rows_per_task=50)
        assert (
            to_row_multiset(report_df, *AMOUNTS) == {(100, 100, 100): 3000}
            and max_partition_fraction(report_df) < 0.25
        )

    def test_scans_each_source_once_for_hot_keys_and_once_for_rows_across_all_jobs(
        self, spark, small_dir
    ):
        with executed_plans(spark) as plans:
            reconcile(Books.read(spark, small_dir).on(DAY)).collect()
        assert [plan.count("Scan parquet") for plan in plans] == [3, 4]

    def test_scans_each_source_once_with_date_predicate_pushdown(
        self, spark, small_dir
    ):
        plan = get_final_plan(reconcile(Books.read(spark, small_dir).on(DAY)))
        assert plan.count("FileScan") == 4
        for predicate in (
            "LessThan(transfer_date,",
            "LessThan(transfer_timestamp,",
            "EqualTo(value_date,2022-08-07)",
        ):
            assert predicate in plan
        assert plan.count("Exchange hashpartitioning(recon_date") == 4


class TestSummary:
    @staticmethod
    def summary(spark, base_dir, *postings, **settings):
        records = (
            record(
                drcr_flag=flag,
                amount=amount,
                transaction_date=NOON + timedelta(hours=hours),
            )
            for flag, amount, hours in postings
        )
        data_dir = write_feeds(
            base_dir,
            lines=make_statement_lines(*records, record(narration="other account")),
        )
        return to_row_multiset(
            statement_summary(spark, data_dir, settings=ReportSettings(**settings))
        )

    def test_daily_credit_total_repeats_per_debit_timestamp(self, spark, tmp_path):
        postings = (
            ("D", 1, 0),
            ("D", 1, 0),
            ("D", 2, 1),
            ("C", 10, 2),
            ("C", 5, 3),
            ("C", 99, 12),
            ("c", 99, 0),
        )
        expected_row = DAY, WALLET_ACCOUNT, 2, 15
        assert self.summary(spark, tmp_path, *postings) == multiset(
            expected_row, expected_row
        )
        assert self.summary(
            spark, tmp_path, *postings, debits_per_day=True
        ) == multiset((DAY, WALLET_ACCOUNT, 4, 15))

    @pytest.mark.parametrize(
        "postings, expected",
        [
            ([("D", 1, 0)], [(None, None, 1, None)]),
            ([("C", 1, 0)], [(DAY, WALLET_ACCOUNT, None, 1)]),
            ([("C", "", 0), ("D", "", 0)], [(DAY, WALLET_ACCOUNT, None, None)]),
            ([], []),
        ],
    )
    def test_missing_values_remain_null(self, spark, tmp_path, postings, expected):
        assert self.summary(spark, tmp_path, *postings) == multiset(*expected)


class TestLimits:
    def test_ties_break_on_smallest_transfer_number_and_duplicates_multiply_rows(
        self, spark, tmp_path
    ):
        transfers = {
            "UPI": [("b", 9), ("a", 9), ("d", 1), ("c", 1), ("0", 5), ("0", None)],
            "IMPS": [("a", 9), (None, 9), ("z", -1)],
            "NEFT": [("a", 9)] * 2 + [("b", 1)] * 3,
            None: [("a", 1)],
        }
        gateway = [
            notification(*transfer, kind=kind)
            for kind in transfers
            for transfer in transfers[kind]
        ]
        gateway.append(notification("earlier", 99, at=NOON - timedelta(days=1)))
        report_df = limit_format(
            spark,
            write_feeds(tmp_path, gateway=gateway),
            settings=ReportSettings(bank_label="B"),
        )
        labels = "Ecollect Detail Report", "B", "CREDITED"
        assert to_row_multiset(report_df) == multiset(
            ("a", "c", 9, 1, "UPI", *labels),
            (None, "z", 9, -1, "IMPS", *labels),
            *[("a", "b", 9, 1, "NEFT", *labels)] * 6,
        )

    def test_ties_at_min_and_max_are_not_cross_joined(self, spark):
        credits_df = spark.range(1_000_000).selectExpr(
            f"DATE '{DAY}' AS recon_date",
            "'UPI' AS transfer_type",
            "string(id) AS transfer_unique_no",
            "cast(id % 2 AS decimal(18,2)) AS transfer_amt",
        )
        transfer_ids = to_row_multiset(
            build_limit_report(credits_df),
            "max_unique_identification_no",
            "min_unique_identification_no",
        )
        assert transfer_ids == multiset(("1", "0"))

    def test_uses_single_broadcast_join_for_amount_ranges(
        self, spark, small_dir, large_data_plans
    ):
        plan = get_final_plan(build_limit_report(Books.read(spark, small_dir).credits))
        assert (
            plan.count("FileScan") == 2
            and plan.count("Join") == plan.count("BroadcastHashJoin") == 1
        )


class TestTracker:
    LEDGER = [
        entry(amount=100),
        entry(amount=200),
        entry(amount=400, comment=LOAN),
        entry(amount=8, comment=RECHARGE_REVERSAL),
        entry(amount=16, comment=LOAN_REVERSAL),
    ]
    GATEWAY = [
        notification(amount=10**power, kind=kind)
        for power, kind in enumerate((*TRANSFER_TYPES, "FT"))
    ]

    def test_complete_day_has_counts_totals_and_differences(self, spark, tmp_path):
        lines = make_statement_lines(
            record(amount=20_000), record(amount=7, drcr_flag="D")
        )
        data_dir = write_feeds(
            tmp_path, ledger=self.LEDGER, gateway=self.GATEWAY, lines=lines
        )
        assert to_row_multiset(control_tracker(spark, data_dir)) == multiset(
            (DAY, 3, 20_000, 2, 1, 8, 16, 316, 1, 10, 100, 1000, 11_111, 19_684, 8889)
        )

    def test_missing_statement_leaves_differences_null(self, spark, tmp_path):
        data_dir = write_feeds(tmp_path, ledger=self.LEDGER[:1], gateway=self.GATEWAY)
        assert to_row_multiset(control_tracker(spark, data_dir)) == multiset(
            (DAY, 1, None, 1, 0, None, None, 100, 1, 10, 100, 1000, 11_111, None, None)
        )

    @pytest.mark.parametrize(
        "ledger, gateway", [(LEDGER, GATEWAY[1:]), (LEDGER[3:], GATEWAY)]
    )
    def test_incomplete_day_is_included_only_when_configured(
        self, spark, tmp_path, ledger, gateway
    ):
        data_dir = write_feeds(tmp_path, ledger=ledger, gateway=gateway)
        assert control_tracker(spark, data_dir).count() == 0
        assert (
            control_tracker(
                spark, data_dir, settings=ReportSettings(complete_days_only=False)
            ).count()
            == 1
        )

    def test_bank_credit_date_can_be_overridden(self, spark, tmp_path):
        lines = make_statement_lines(
            record(amount=1), record(amount=2, transaction_date="2022-08-06 10:00:00")
        )
        data_dir = write_feeds(
            tmp_path, ledger=self.LEDGER, gateway=self.GATEWAY, lines=lines
        )
        report_df = control_tracker(
            spark, data_dir, settings=ReportSettings(bank_credit_date=date(2022, 8, 6))
        )
        assert to_row_multiset(report_df, "transaction_date", BANK_CREDITS) == multiset(
            (DAY, 2)
        )

    def test_scans_each_source_once_without_cross_joins(self, spark, small_dir):
        plan = get_final_plan(tracker_by_day(spark, small_dir))
        assert (
            plan.count("FileScan") == 3
            and "NestedLoop" not in plan
            and "Cartesian" not in plan
        )
