"""Tests for the matching rules: boundary cases and comparisons with brute-force implementations."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import arrays_overlap, col, explode

from tallyhouse.functions.signatures import (
    SHORT_TEXT_LENGTH,
    signatures_of_mistyped,
    signatures_of_original,
)
from tallyhouse.matching.amount_time import MAX_GAP, amount_time_matching
from tallyhouse.matching.bulk import (
    BULK_CREDIT_MATCHES_SQL,
    bulk_credit_matches,
    find_bulk_matched_credits,
)
from tallyhouse.matching.cross_day import cross_day_matches
from tallyhouse.matching.fifo import fifo_settlement
from tallyhouse.matching.fuzzy import (
    FUZZY_REFERENCE_MATCHES_SQL,
    best_fuzzy,
    fuzzy_reference_matches,
    match_fuzzy,
)
from tallyhouse.matching.groups import match_groups
from tallyhouse.matching.leftovers import UNMATCHED_ITEMS_SQL, read_unmatched_items
from tallyhouse.matching.normalized import (
    NORMALIZED_REFERENCE_MATCHES_SQL,
    match_normalized,
    normalized_reference_matches,
    find_unique_normalized_matches,
)
from tallyhouse.matching.residual import match_groups_by_total, residual_group_matching
from tallyhouse.matching.waterfall import match_waterfall
from tests import brute_force
from tests.support import (
    DAY,
    NOON,
    multiset,
    entry,
    make_df,
    to_decimal,
    notification,
    posting,
    run_job_on_datasets,
    to_row_multiset,
    run_sql,
    write_feeds,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)


def query_unmatched_rows(data_dir, query):
    return list(
        to_row_multiset(run_sql(f"WITH {UNMATCHED_ITEMS_SQL} {query}", data_dir))
    )


def compute_greedy_matches(data_dir):
    def query_events(query):
        return [
            (row[:2], *row[2:])
            for row in query_unmatched_rows(data_dir, query)
            if None not in row[:3]
        ]

    pairs = brute_force.match_pairs_greedily(
        query_events(
            "SELECT client_id, transfer_amt, transfer_timestamp, transfer_unique_no FROM open_transfers"
        ),
        query_events(
            "SELECT aggent_id, amount, transaction_date, rrn_num FROM open_credits"
        ),
        MAX_GAP,
    )
    return [
        (transfer_no, *key, sent_at, rrn, posted_at)
        for (key, sent_at, transfer_no), (_, posted_at, rrn) in pairs
    ]


def test_cross_day_match_uses_first_unmatched_credit_within_three_days(spark, tmp_path):
    days_late = {"soon": [3, 2, -1], "too late": [4], "settled": [0, 1]}
    data_dir = write_feeds(
        tmp_path,
        gateway=map(notification, days_late),
        bank=[
            posting(ref, 90, day=DAY + timedelta(days))
            for ref in days_late
            for days in days_late[ref]
        ],
    )
    assert to_row_multiset(cross_day_matches(spark, data_dir)) == multiset(
        ("soon", DAY, date(2022, 8, 9), 2, 100, 90, -10)
    )


def test_references_match_after_normalization(spark, tmp_path):
    gateway_refs = ["00ab1", "x7", "000"]
    bank_refs = [" AB-1", "X7", "0x7", "0", None]
    data_dir = write_feeds(
        tmp_path, gateway=map(notification, gateway_refs), bank=map(posting, bank_refs)
    )
    assert to_row_multiset(
        normalized_reference_matches(spark, data_dir),
        "rrn_num",
        "normal_form",
        "is_unique",
    ) == multiset((" AB-1", "AB1", True), ("X7", "X7", False), ("0x7", "X7", False))


def test_best_fuzzy_match_requires_unique_minimum_edit_distance(spark, tmp_path):
    day_later = NOON + timedelta(hours=24)
    bank = [
        *map(posting, ["12x456", "1xx456", "xxx456", "abcde😀", "bcdef"]),
        posting("mnop", at=day_later),
        posting("mnoq", at=day_later + TICK),
        posting("mnor", agent="B"),
    ]
    data_dir = write_feeds(
        tmp_path, gateway=map(notification, ["123456", "abcdef", "mno"]), bank=bank
    )
    assert to_row_multiset(
        fuzzy_reference_matches(spark, data_dir), "rrn_num", "distance", "is_best"
    ) == multiset(
        ("12x456", 1, True),
        ("1xx456", 2, False),
        ("abcde😀", 1, False),
        ("bcdef", 1, False),
        ("mnop", 1, True),
    )


def test_signature_blocking_finds_all_fuzzy_matches_for_any_reference_length(
    spark, tmp_path
):
    rng = random.Random(0)

    def add_typos(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "0", "é", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    references = [
        "".join(rng.choices("01é", k=rng.randrange(SHORT_TEXT_LENGTH + 16)))
        for _ in range(600)
    ]
    data_dir = write_feeds(
        tmp_path,
        gateway=map(notification, references),
        bank=map(posting, map(add_typos, references)),
    )
    expected = to_row_multiset(run_sql(FUZZY_REFERENCE_MATCHES_SQL, data_dir))
    assert len(expected) > 200
    assert (
        to_row_multiset(
            match_fuzzy(read_unmatched_items(spark, data_dir), direct_comparisons=0)
        )
        == expected
    )


@pytest.mark.parametrize(
    "length",
    [0, 1, 2, 5, SHORT_TEXT_LENGTH, SHORT_TEXT_LENGTH + 1, SHORT_TEXT_LENGTH + 7],
)
def test_strings_within_two_edits_share_a_signature(spark, length):
    def generate_single_edits(texts):
        edits = product(texts, range(length + 2), [("", 1), ("😀", 0), ("😀", 1)])
        return {
            text[:pos] + added + text[pos + removed :]
            for text, pos, (added, removed) in edits
        }

    original = string.ascii_letters[:length]
    pairs_df = make_df(
        spark,
        "original mistyped",
        (
            (original, text)
            for text in generate_single_edits(generate_single_edits([original]))
        ),
    )
    shares_signature = arrays_overlap(
        signatures_of_original("original"), signatures_of_mistyped("mistyped")
    )
    assert pairs_df.where(~shares_signature).collect() == []


def test_signatures_are_selective_for_references_with_long_common_prefix(spark):
    references_df = spark.range(2000).selectExpr(
        "id", "'BANK0000220807' || lpad(pmod(hash(id), 1000000), 6, '0') AS text"
    )
    original_df, mistyped_df = (
        references_df.select(
            col("id").alias(name), explode(signature_fn("text")).alias("signature")
        )
        for name, signature_fn in {
            "a": signatures_of_original,
            "b": signatures_of_mistyped,
        }.items()
    )
    assert (
        original_df.join(mistyped_df, "signature").select("a", "b").distinct().count()
        < 0.02 * 2000**2
    )


def test_bulk_credit_matches_within_one_hour_after_first_transfer(spark, tmp_path):
    offsets = {
        "early": -TICK,
        "at once": 0 * TICK,
        None: 60 * MINUTE,
        "late": 60 * MINUTE + TICK,
    }
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification("T1"),
            notification("T1", 99),
            notification("T2", 50, at=NOON + MINUTE),
        ],
        bank=[posting(ref, 150, at=NOON + offset) for ref, offset in offsets.items()]
        * 2,
    )
    assert to_row_multiset(
        bulk_credit_matches(spark, data_dir), "rrn_num", "transfers"
    ) == multiset(("at once", 2), (None, 2))


def test_bulk_matched_credits_equal_credits_in_sql_pairs(spark, sample_dir):
    matched_credits = to_row_multiset(
        find_bulk_matched_credits(read_unmatched_items(spark, sample_dir))
    )
    pairs = run_sql(BULK_CREDIT_MATCHES_SQL, sample_dir)
    assert matched_credits and set(matched_credits) == set(
        to_row_multiset(pairs, "rrn_num", "client_id", "amount", "transaction_date")
    )


def test_unambiguous_matches_equal_filtered_candidate_matches(
    spark, sample_dir, awkward_dir
):
    for unmatched in (
        read_unmatched_items(spark, data_dir) for data_dir in (sample_dir, awkward_dir)
    ):
        for actual_df, expected_df in [
            (
                find_unique_normalized_matches(unmatched),
                match_normalized(unmatched).where("is_unique"),
            ),
            (best_fuzzy(unmatched), match_fuzzy(unmatched).where("is_best")),
        ]:
            assert to_row_multiset(actual_df) == to_row_multiset(
                expected_df, *actual_df.columns
            )


def test_amount_time_matching_equals_brute_force_greedy_matching(spark, data_dirs):
    for data_dir, matches in run_job_on_datasets(
        spark, amount_time_matching, data_dirs
    ).items():
        assert to_row_multiset(matches) == multiset(*compute_greedy_matches(data_dir))


def test_waterfall_assigns_first_matching_rule(spark, data_dirs):
    transfers_sql = """
        SELECT transfer_unique_no, min(transfer_timestamp)::DATE AS day, max(transfer_amt) FROM credited GROUP BY 1"""
    source_by_rule = {
        "SAME_DAY": f"({transfers_sql}) JOIN bank_credits ON rrn_num = transfer_unique_no AND value_date = day",
        "OTHER_DAY": "credited JOIN bank_credits ON rrn_num = transfer_unique_no",
        "NORMALIZED": f"({NORMALIZED_REFERENCE_MATCHES_SQL}) WHERE is_unique",
        "FUZZY": f"({FUZZY_REFERENCE_MATCHES_SQL}) WHERE is_best",
        "BULK": f"""open_transfers JOIN ({BULK_CREDIT_MATCHES_SQL}) USING (request_id, client_id)
            WHERE transfer_amt IS NOT NULL AND transfer_timestamp IS NOT NULL""",
    }
    rules_seen = set()
    for data_dir, result in run_job_on_datasets(
        spark, match_waterfall, data_dirs
    ).items():
        rule_by_transfer = {
            match[0]: "AMOUNT_TIME" for match in compute_greedy_matches(data_dir)
        }
        for rule, source in reversed(source_by_rule.items()):
            rule_by_transfer |= {
                row[0]: rule
                for row in query_unmatched_rows(
                    data_dir, f"SELECT transfer_unique_no FROM {source}"
                )
            }
        expected = [
            (*row, rule_by_transfer.get(row[0], "UNMATCHED"))
            for row in query_unmatched_rows(data_dir, transfers_sql)
        ]
        assert to_row_multiset(result) == multiset(*expected)
        rules_seen.update(row[-1] for row in expected)
    assert rules_seen == {*source_by_rule, "AMOUNT_TIME", "UNMATCHED"}


def test_requests_that_share_transfers_are_reconciled_as_one_group(spark, tmp_path):
    edges = [("R3", "T1"), ("R2", "T1"), ("R2", "T2"), ("R1", "T2"), ("T1", "R1")]
    data_dir = write_feeds(
        tmp_path,
        gateway=[
            notification(transfer, request=request) for request, transfer in edges
        ],
        ledger=[entry("R3", 200)],
        bank=[posting("T1"), posting("T2")],
    )
    assert to_row_multiset(match_groups(spark, data_dir)) == multiset(
        ("R1", 3, 2, 200, 200, 200, True), ("T1", 1, 1, 100, 0, 0, False)
    )


def test_fifo_settlement_allocates_oldest_credit_to_oldest_transfer(spark, tmp_path):
    second_day = DAY + timedelta(1)
    third_day = DAY + timedelta(2)
    data_dir = write_feeds(
        tmp_path,
        gateway=[notification(), notification(at=NOON + timedelta(1))],
        bank=[
            posting(amount=30),
            posting(amount=120, day=third_day),
            posting(amount=5, agent="B"),
        ],
    )
    assert to_row_multiset(fifo_settlement(spark, data_dir)) == multiset(
        ("A", DAY, DAY, 30),
        ("A", DAY, third_day, 70),
        ("A", second_day, third_day, 50),
        ("A", second_day, None, 50),
        ("B", None, DAY, 5),
    )


class TestEqualTotals:
    @staticmethod
    def groups(result):
        """Assert that every group balances and no item is used twice, then return each group's references."""
        rows = to_row_multiset(
            result,
            "client_id",
            "group_no",
            "group_total",
            "side",
            "reference",
            "occurred_at",
            "amount",
        )
        assert len({(row[0], *row[3:]) for row in rows}) == rows.total()
        members, sums = defaultdict(set), defaultdict(int)
        for *group, side, reference, _, amount in rows:
            members[tuple(group)].add(reference)
            sums[tuple(group), side] += amount
        assert all(
            sums[group, "GATEWAY"] == sums[group, "BANK"] == group[-1]
            for group in members
        )
        return {frozenset(references) for references in members.values()}

    def test_finds_groups_spanning_hours_among_unrelated_items(self, spark, tmp_path):
        gateway = []
        bank = []
        expected = set()
        credit_start = NOON + timedelta(hours=2)
        for num_unrelated in (0, 19, 200, 5000):
            client = f"C{num_unrelated}"
            for request, transfers, credits in (
                ("one", (100, 200), (300,)),
                ("two", (150, 250), (120, 280)),
            ):
                request, reference = client + request, f"credit of {request} {client}"
                for amount, time in zip(
                    transfers, (NOON, NOON + 90 * MINUTE), strict=True
                ):
                    gateway.append(
                        notification(
                            f"{client}-{amount}",
                            amount,
                            request=request,
                            client=client,
                            at=time,
                        )
                    )
                bank += [
                    posting(
                        reference,
                        amount,
                        agent=client,
                        at=credit_start + amount * MINUTE / 9,
                    )
                    for amount in credits
                ]
                expected.add(
                    frozenset(
                        {reference, *(f"{client}-{amount}" for amount in transfers)}
                    )
                )
            for i in range(num_unrelated):
                unrelated_ref = f"{client}-unrelated-{i}"
                time = NOON + timedelta(seconds=1 + i)
                gateway.append(
                    notification(
                        unrelated_ref,
                        1000 + i,
                        request=unrelated_ref,
                        client=client,
                        at=time,
                    )
                )
            bank.append(posting(None, 555, agent=client, at=credit_start + 20 * MINUTE))
        bank.append(posting("another retailer's", 1000, agent="B"))
        assert (
            self.groups(
                residual_group_matching(
                    spark, write_feeds(tmp_path, gateway=gateway, bank=bank)
                )
            )
            == expected
        )

    @staticmethod
    def items(spark, rows):
        """Build a DataFrame from (retailer, offset in seconds, reference, signed amount), one request per transfer."""
        items = [
            (
                client,
                NOON + timedelta(seconds=offset),
                "BANK" if amount > 0 else "GATEWAY",
                ref,
                ref,
                to_decimal(abs(amount)),
            )
            for client, offset, ref, amount in rows
        ]
        return make_df(spark, "client_id time side reference request_id amount", items)

    def test_finds_groups_of_any_size_across_block_boundaries(self, spark):
        rows, expected = [], set()
        for size in (*range(2, 12), 500):
            group = {
                **{f"{size}-{i}": -1009 for i in range(size)},
                str(size): 1009 * size,
            }
            expected.add(frozenset(group))
            rows += [
                ("A", offset, *item)
                for offset, item in enumerate(group.items(), 1000 * size)
            ]
        result_df = match_groups_by_total(
            self.items(spark, rows), timedelta(seconds=500), items_per_block=7
        )
        assert self.groups(result_df) == expected

    def test_no_zero_sum_run_remains_with_overlapping_or_nested_groups(self, spark):
        rng, max_span = random.Random(0), 12
        amounts_by_client = {
            str(client): rng.choices([-5, -2, 3, 4], k=60) for client in range(8)
        }
        amounts_by_client["nested"] = [-1, -2, -10, -20, -100, -200, 300, 30, 3]
        rows = [
            (client, i, f"{client}-{i}", amounts[i])
            for client, amounts in amounts_by_client.items()
            for i in range(len(amounts))
        ]
        result = match_groups_by_total(
            self.items(spark, rows), timedelta(seconds=max_span), items_per_block=25
        ).toArrow()
        matched_refs = set().union(*self.groups(result))
        assert max(result["span_seconds"].to_pylist()) <= max_span and any(
            result["rivals"].to_pylist()
        )
        for client in amounts_by_client:
            unmatched = [
                row for row in rows if row[0] == client and row[2] not in matched_refs
            ]
            runs = (
                unmatched[start:stop]
                for start, stop in combinations(range(len(unmatched) + 1), 2)
            )
            assert not any(
                run[-1][1] - run[0][1] <= max_span and not sum(row[3] for row in run)
                for run in runs
            )

    def test_selects_closest_credit_and_counts_competing_candidates(self, spark):
        result_df = match_groups_by_total(
            self.items(
                spark, [("A", 0, "far", 7), ("A", 5, "T", -7), ("A", 6, "near", 7)]
            )
        )
        assert to_row_multiset(result_df, "reference", "rivals") == multiset(
            ("T", 1), ("near", 1)
        )

    def test_groups_balance_on_all_datasets(self, spark, data_dirs):
        assert any(
            [
                self.groups(result)
                for result in run_job_on_datasets(
                    spark, residual_group_matching, data_dirs
                ).values()
            ]
        )
