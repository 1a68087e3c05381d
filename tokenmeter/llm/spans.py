"""Column expressions that find and replace text spans using only built-in functions.

Offsets are zero-based code point positions, with exclusive ends. Each row is processed on its own,
in blocks, to avoid quadratic time on very long texts with many spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.llm.frames import let

CONTEXT_CHARACTERS = 40

_BLOCK_SIZE = 256


def find_matches(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus up to ``CONTEXT_CHARACTERS`` of context in
    ``before`` and ``after``, truncated at the neighbouring matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ).otherwise(F.array()),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans in ``text``. Overlapping spans merge and use the first span's replacement."""

    def build_edits(sorted_spans: Column) -> Column:
        """Build edits that copy the text from ``done`` to ``start``, then skip to ``reach``."""
        return let(
            F.array_prepend(
                _prefix_scan(sorted_spans["end"], lambda a, b: F.greatest(a, b)), 0
            ),
            lambda max_ends: F.transform(
                sorted_spans,
                lambda span, i: F.struct(
                    max_ends[i].alias("done"),
                    span["start"].alias("start"),
                    max_ends[i + 1].alias("reach"),
                    F.when(span["start"] >= max_ends[i], span["new"])
                    .otherwise("")
                    .alias("new"),
                ),
            ),
        )

    def rewrite_block(block: Column) -> Column:
        block_start = block[0]["done"]
        return let(
            text.substr(
                block_start + 1, F.element_at(block, -1)["reach"] - block_start
            ),
            lambda block_text: F.transform(
                block,
                lambda edit: F.concat(
                    block_text.substr(
                        edit["done"] - block_start + 1, edit["start"] - edit["done"]
                    ),
                    edit["new"],
                ),
            ),
        )

    def apply_edits(edits: Column) -> Column:
        parts = F.flatten(F.transform(_split_into_blocks(edits), rewrite_block))
        return F.concat(
            F.array_join(parts, ""),
            F.substr(text, F.element_at(edits, -1)["reach"] + 1),
        )

    sorted_spans = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                span["end"].alias("end"),
                replacement(span).alias("new"),
            ),
        )
    )
    return let(
        sorted_spans,
        lambda span_array: F.when(
            F.size(span_array) > 0, let(build_edits(span_array), apply_edits)
        ).otherwise(text),
    )


def _split_into_blocks(values: Column) -> Column:
    """Split a non-empty, already evaluated array into consecutive slices."""
    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
    return F.transform(block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty integer array, with initial value 0."""

    def scan_block(scanned: Column, block: Column) -> Column:
        block_results = F.aggregate(
            block,
            F.array(F.element_at(scanned, -1)),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )
        return F.concat(scanned, F.slice(block_results, 2, _BLOCK_SIZE))

    return let(
        values,
        lambda array: F.slice(
            F.aggregate(_split_into_blocks(array), F.array(F.lit(0)), scan_block),
            2,
            F.size(array),
        ),
    )
