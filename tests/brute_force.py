"""Brute-force reference implementations of selected operators."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from itertools import product


def split_fields(line: str) -> list[str | None] | None:
    """Split a CSV line into fields, character by character. Return None if a quote is misplaced or unclosed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else [text or None for text in fields]


def parse_typed_value(text: str, data_type: str):
    """Parse a field's text as `data_type`. Raise ValueError if the text is not valid for that type."""

    def is_digits(part: str, max_length: int) -> bool:
        return part.isascii() and part.isdigit() and len(part) <= max_length

    if data_type == "string":
        return text
    if data_type in ("date", "timestamp_ntz"):
        text = f"{text} 00:00:00" if data_type == "date" and len(text) == 10 else text
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        if timestamp.isoformat(" ") == text:
            return timestamp.date() if data_type == "date" else timestamp
    elif data_type == "bigint":
        if is_digits(text, 18):
            return int(text)
    else:
        integer_part, point, fractional_part = text.removeprefix("-").partition(".")
        if is_digits(integer_part, 16) and (not point or is_digits(fractional_part, 2)):
            return Decimal(text)
    raise ValueError(text)


def match_pairs_greedily(
    left_events: Iterable[tuple], right_events: Iterable[tuple], max_gap
) -> list[tuple]:
    """Match (key, time, id) events one-to-one on key within `max_gap`, taking the smallest time gap first."""

    def sort_key(pair):
        (_, left_time, left_id), (_, right_time, right_id) = pair
        return (
            abs(left_time - right_time),
            left_time,
            left_id,
            right_time,
            right_id is not None,
            right_id,
        )

    candidates = (
        (a, b)
        for a, b in product(set(left_events), set(right_events))
        if a[0] == b[0] and abs(a[1] - b[1]) <= max_gap
    )
    pairs, matched_right = {}, set()
    for left, right in sorted(candidates, key=sort_key):
        if left not in pairs and right not in matched_right:
            pairs[left] = right
            matched_right.add(right)
    return list(pairs.items())


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    return (
        sum((a > b) + (a == b) / 2 for a, b in product(positives, negatives))
        / len(positives)
        / len(negatives)
    )
