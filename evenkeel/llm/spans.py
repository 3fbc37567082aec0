"""Column expressions for text spans, stored as arrays of (``kind``, ``start``, ``end``) structs.

Offsets are zero-based code point positions, with an exclusive end. All operations are row-local
and scale roughly linearly with text length, regardless of the number of spans.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def run_scan(initial: Column) -> Column:
        last_step = log2(size(initial) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), initial, scan_step)

    return let(values, run_scan)


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by start, then ``kinds`` order."""

    def to_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span.kind)
        return struct(
            span.start.alias("start"),
            when(rank > 0, rank).otherwise(len(kinds) + 1).alias("rank"),
            concat_ws(":", span.kind, span.start, span.end).alias("entry"),
        )

    return array_join(sort_array(transform(spans, to_sort_key))["entry"], ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``, merging overlapping spans. Null text returns null."""

    def replace_spans(state: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Indexing by code point is constant time only in a fixed-width encoding.
            segment = substring(state.encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(state.reach, i - 1), lit(0))
            marker = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), marker)
            )

        suffix = slice_text(element_at(state.reach, -1), length(text))
        return concat(array_join(transform(state.spans, render_segment), ""), suffix)

    def redact_sorted(sorted_spans: Column) -> Column:
        state = struct(
            sorted_spans.alias("spans"),
            prefix_scan(sorted_spans["end"], greatest).alias("reach"),
            encode(text, "UTF-32").alias("encoded"),
        )
        return when(size(sorted_spans) > 0, let(state, replace_spans)).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return let(sort_array(transform(spans, to_sort_key)), redact_sorted)
