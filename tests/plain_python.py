"""Brute-force Python reference implementations for logic that SQL cannot express."""

import math
from collections.abc import Iterable
from decimal import Decimal


def plain_decimal(value: float | None) -> str | None:
    if value is None or not math.isfinite(value):
        return None
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else f"{text}.0"


def landed(feed_rows: Iterable[tuple]) -> list[tuple]:
    formatted_rows = [
        tuple(
            plain_decimal(value) if isinstance(value, float) else value for value in row
        )
        for row in feed_rows
    ]
    return [
        row
        for row in formatted_rows
        if all(len(value) <= 100 for value in row if isinstance(value, str))
    ]


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return (
            sum(
                left_char != right_char
                for left_char, right_char in zip(left, right, strict=True)
            )
            <= 1
        )
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in the edge list to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
