"""Utilities for half-open ``[start, end)`` text spans."""

from collections.abc import Iterable


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(result[-1][1], end))
        else:
            result.append((start, end))
    return result


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Merge the spans, then replace each merged span of ``text`` with ``replacement``."""
    offsets = [0, *(offset for span in merged(spans) for offset in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
