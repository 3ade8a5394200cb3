"""Detect credentials in text with three fixed regex patterns and a CRF that tags what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from loadwright.llm.batches import make_text_udf
from loadwright.llm.crf import Crf, fit_crf
from loadwright.llm.frames import (
    bounded_sample,
    pack_columns,
    unpack_columns,
    sanitise_text,
)
from loadwright.llm.secret_examples import Example
from loadwright.llm.secret_tokens import extract_tokens

OUTSIDE, BEGIN, INSIDE = range(3)
TAGGED = "tagged"

# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
BASE_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

_KINDS = [*BASE_PATTERNS, TAGGED]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_PASSAGE_LENGTH = 100
_MIN_TAGGED_LENGTH = 8


def sample_passages(docs: DataFrame, max_passages: int = 2000) -> list[str]:
    """Sample up to `max_passages` short training passages, excluding any the patterns flag."""
    text = sanitise_text()
    start = 1 + pmod(xxhash64(text), greatest(length(text) - _PASSAGE_LENGTH, lit(1)))
    passages = docs.select(
        substring(text, start.cast("int"), _PASSAGE_LENGTH).alias("passage")
    )
    sample = [
        passage for (passage,) in bounded_sample(passages, max_passages).collect()
    ]
    flagged_rows = {
        row for row, *_ in _find_pattern_spans(pa.array(sample, pa.string()))
    }
    return [
        passage
        for row, passage in enumerate(sample)
        if passage and row not in flagged_rows
    ]


def fit_secret_tagger(examples: Sequence[Example]) -> Crf:
    """Fit a BIO tagger on texts labelled with the [start, end) code point spans of secrets."""
    tokens = extract_tokens(pa.array([text for text, _ in examples], pa.string()))
    tags = np.full(len(tokens.text), OUTSIDE)
    token_keys = tokens.text << 32 | tokens.begin
    for row, (text, spans) in enumerate(examples):
        for span in spans:
            first, stop = token_keys.searchsorted(
                [row << 32 | len(text[:pos].encode()) for pos in span]
            )
            tags[first:stop] = [BEGIN, *[INSIDE] * (stop - first)][: stop - first]
    return fit_crf(
        np.array(tokens.features), tokens.starts, tags, labels=3, iterations=50
    )


def find_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Add or replace `secrets`, the (kind, start, end) spans detected in each full `text`.

    Offsets are in code points, with an exclusive end. The kind is either a key of `BASE_PATTERNS`,
    whose spans may overlap, or `tagged` for additional spans of at least eight characters found by
    the tagger. Spans are sorted by start, then kind. Null or empty text has no spans. Rows are
    scanned independently, and empty input produces empty output.

    For assignments, the span covers the value. With `whole_matches`, it covers the full match
    starting at the name; the minimum length still applies to the value.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, *span in (
            *_find_pattern_spans(texts, whole_matches),
            *_find_tagged_spans(texts, tagger),
        ):
            spans_by_row[row].append(span)
        return pa.array(
            [list(_drop_covered_tagged_spans(sorted(spans))) for spans in spans_by_row],
            _SPANS_TYPE,
        )

    scan_udf = make_text_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return unpack_columns(
        pack_columns(docs, secrets=scan_udf("text")), secrets=col("secrets")
    )


def redact_secrets(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace the spans in `secrets` with `marker`, merging overlaps. Null text stays null."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = substring(text, acc["at"] + 1, span["start"] - acc["at"])
        segment = when(
            span["start"] >= acc["at"], concat(prefix, lit(marker))
        ).otherwise("")
        offset = greatest(acc["at"], span["end"])
        return struct(concat(acc["text"], segment).alias("text"), offset.alias("at"))

    return aggregate(
        secrets,
        struct(lit("").alias("text"), lit(0).cast("long").alias("at")),
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["at"] + 1)),
    )


def _find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, start, kind index, end) for regex matches, prefiltering the texts with Arrow."""
    for kind, (pattern, min_length) in enumerate(BASE_PATTERNS.values()):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    yield row, match.start() if whole_matches else start, kind, end


def _find_tagged_spans(
    texts: pa.Array, tagger: Crf
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, start, kind index, end) from Viterbi tags. An orphan `INSIDE` starts a span."""
    tokens = extract_tokens(texts)
    tags = tagger.decode(tokens.features, tokens.starts)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE) & ~tokens.starts
    first_idx = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    last_idx = np.flatnonzero((tags != OUTSIDE) & ~np.roll(is_continuation, -1))
    rows = tokens.text[first_idx]
    bounds = np.column_stack((tokens.begin[first_idx], tokens.end[last_idx]))
    for row in np.unique(rows).tolist():
        data = np.frombuffer(texts[row].as_buffer(), np.uint8)
        byte_spans = bounds[rows.searchsorted(row) : rows.searchsorted(row, "right")]
        n_continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80).searchsorted(
            byte_spans
        )
        for start, end in (byte_spans - n_continuation_bytes).tolist():
            if end - start >= _MIN_TAGGED_LENGTH:
                yield row, start, _KINDS.index(TAGGED), end


def _drop_covered_tagged_spans(
    spans: list[list[int]],
) -> Iterator[tuple[str, int, int]]:
    """Drop tagged spans that are fully contained in a regex span."""
    max_end = 0
    for start, kind, end in spans:
        if _KINDS[kind] != TAGGED or end > max_end:
            yield _KINDS[kind], start, end
        max_end = max(max_end, end)
