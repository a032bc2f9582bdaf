"""Blocking keys for fuzzy joins: strings within an edit distance of two are guaranteed to share a signature.

Short strings get one signature for each way of deleting up to two characters. These stay selective even for strings
that differ in only a few positions, such as serial numbers, but their count grows quadratically with length.

Long strings are split into six segments instead. Two edits can affect at most two segments, so the other four appear
unchanged in the mistyped string, offset by any insertions or deletions. Each way of omitting two segments gives one
signature, so the count is independent of length.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_EDITS = 2
SHORT_TEXT_LENGTH = 24

_NUM_SEGMENTS = 6
_LENGTH_CHANGES = [
    pair
    for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]


def signatures_of_original(text: str) -> Column:
    """Return an array of distinct signatures for each string in the column named by `text`."""
    signatures_sql = f"if(length({text}) <= {SHORT_TEXT_LENGTH}, {_deletion_signatures_sql(text)}, {_segment_signatures_sql(text, [(0, 0)])})"
    return expr(f"array_distinct({signatures_sql})")


def signatures_of_mistyped(text: str) -> Column:
    """Return signatures that overlap with those of every original, short or long, within `MAX_EDITS` edits."""
    deletion_sql = f"if(length({text}) <= {SHORT_TEXT_LENGTH + MAX_EDITS}, {_deletion_signatures_sql(text)}, array())"
    segment_sql = f"if(length({text}) > {SHORT_TEXT_LENGTH - MAX_EDITS}, {_segment_signatures_sql(text, _LENGTH_CHANGES)}, array())"
    return expr(f"array_union({deletion_sql}, {segment_sql})")


def _deletion_signatures_sql(text: str) -> str:
    """Build SQL that hashes the string with each pair of positions i, j deleted. Positions past the end are no-ops."""
    variant_sql = f"concat(left({text}, i - 1), substr({text}, i + 1, j - i - 1), substr({text}, j + 1))"
    j_positions_sql = f"sequence(i + 1, greatest(length({text}), i) + 1)"
    return f"flatten(transform(sequence(1, length({text}) + 1), i -> transform({j_positions_sql}, j -> xxhash64({variant_sql}))))"


def _segment_signatures_sql(text: str, length_changes: list[tuple[int, int]]) -> str:
    """Build SQL that hashes the string without segments i and j, assuming edits changed their lengths by di and dj."""
    omitted_pairs = combinations(range(_NUM_SEGMENTS), 2)
    edit_patterns = [
        [*segments, *changes]
        for segments, changes in product(omitted_pairs, length_changes)
    ]
    edit_patterns_sql = f"from_json('{edit_patterns}', 'array<array<int>>')"
    i, j, di, dj = (f"shape[{index}]" for index in range(4))
    original_length = f"(length({text}) - {di} - {dj})"

    def build_substring_sql(start_segment: str, end_segment: str, offset: str) -> str:
        start, stop = (
            f"int(({segment}) * {original_length} div {_NUM_SEGMENTS})"
            for segment in (start_segment, end_segment)
        )
        return f"substr({text}, 1 + {start} + {offset}, {stop} - {start})"

    substrings = (
        build_substring_sql("0", i, "0"),
        build_substring_sql(f"{i} + 1", j, di),
        build_substring_sql(f"{j} + 1", str(_NUM_SEGMENTS), f"{di} + {dj}"),
    )
    return f"transform({edit_patterns_sql}, shape -> xxhash64({original_length}, {i}, {j}, concat({', '.join(substrings)})))"
