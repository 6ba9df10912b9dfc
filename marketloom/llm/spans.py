"""Column expressions for spans: structs with ``start`` (inclusive) and ``end`` (exclusive) code point offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Array functions would otherwise re-evaluate it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def mask_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """Replace each span in the text with ``mask(span)``. Overlapping spans are merged and use the first one's mask."""

    def apply_masks(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_points = F.substring(inputs.points, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), code_points), "UTF-32")

        def render_segment(replacement: Column, index: Column) -> Column:
            # With starts and ends sorted separately, there is an unmasked gap wherever a start follows the previous end.
            gap_start = F.zeroifnull(F.get(inputs.ends, index - 1))
            return F.when(
                replacement.start >= gap_start,
                F.concat(slice_text(gap_start, replacement.start), replacement.mask),
            )

        tail = slice_text(
            F.array_max(inputs.ends), F.shiftright(F.length(inputs.points), 2)
        )
        return F.concat(
            F.array_join(F.transform(inputs.cuts, render_segment), ""), tail
        )

    replacements = F.transform(
        spans,
        lambda span: F.struct(span.start.alias("start"), mask(span).alias("mask")),
    )
    mask_inputs = F.struct(
        # UTF-32 uses four bytes per code point, so slicing avoids a scan from the start of the text.
        F.encode(text, "UTF-32").alias("points"),
        F.sort_array(replacements).alias("cuts"),
        F.sort_array(spans.end).alias("ends"),
    )
    return F.when(F.size(spans) > 0, let(mask_inputs, apply_masks)).otherwise(text)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
