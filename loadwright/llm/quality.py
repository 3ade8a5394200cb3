"""Quality filtering by content ratio, using a CRF that labels lines as content or boilerplate."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lower,
    pmod,
    regexp_replace,
    when,
    xxhash64,
)

from loadwright.llm.batches import as_binary, sizes_to_offsets, make_text_udf
from loadwright.llm.crf import Crf, fit_crf
from loadwright.llm.frames import bounded_sample, pack_columns, unpack_columns
from loadwright.llm.text_profile import NUM_LINE_TEMPLATES, profile_texts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_RATIO = 0.5

CONTENT, BOILERPLATE = 0, 1

_QUALITY_FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "content_share": "double",
    "boilerplate_lines": "array<long>",
}


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 2000
) -> Crf:
    """Fit the line CRF on up to `max_documents` of the `labels` (doc_id, quality) and their `docs`.

    Lines inherit their document's label: content for quality 1, boilerplate for quality 0. Null
    labels are dropped. Each document is augmented with a copy that is hard-wrapped or stripped of
    punctuation, so the model does not mistake layout for quality. Half of the examples are split
    and spliced together so the model learns label transitions. Unless both classes are present,
    the model labels every line as content. Rows are deduplicated by doc_id, keeping the text that
    sorts first, so the sample limit holds even with duplicate IDs.
    """
    valid_labels = labels.select(
        "doc_id", col("quality").cast("boolean").alias("good")
    ).dropna()
    sampled_labels = broadcast(bounded_sample(valid_labels, max_documents))
    training_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("text").alias("text"))
        .withColumn("text", explode(array("text", _augment_layout(col("text")))))
    )
    rows = training_docs.select(
        make_text_udf(_extract_line_features, "binary")("text"), "good"
    ).collect()

    examples = []
    for feature_bytes, is_content in sorted(rows):
        lines = np.frombuffer(feature_bytes, np.int8).reshape(-1, NUM_LINE_TEMPLATES)
        examples.append(
            np.insert(lines, 0, CONTENT if is_content else BOILERPLATE, axis=1)
        )
    examples = _splice_examples([example for example in examples if len(example)])
    matrix = np.concatenate(
        [np.empty((0, 1 + NUM_LINE_TEMPLATES), np.int8), *examples]
    ).T
    starts = np.isin(
        np.arange(matrix.shape[1]), sizes_to_offsets([len(lines) for lines in examples])
    )
    return fit_crf(matrix[1:], starts, matrix[0], labels=2)


def score_quality(
    docs: DataFrame, model: Crf, min_content_ratio: float = MIN_CONTENT_RATIO
) -> DataFrame:
    """Add quality metrics and flags for each full `text`, replacing columns of the same name.

    - n_words, word_chars (code points in words) and n_symbols (occurrences of `#*$%&|<>`)
    - n_dup_lines: lines that contain a word and duplicate an earlier line
    - n_repeat_words: words within an 8-gram that occurs more than once in the text
    - base_failed: fewer than 20 words, or more than 30% of words repeated
    - content_share: fraction of word_chars in content lines
    - kept: not base_failed, and content_share is at least `min_content_ratio`
    - boilerplate_lines: zero-based indices of the boilerplate lines

    Null or empty text fails, with all counts and content_share set to 0. Rows are scored
    independently, so duplicates get the same result. Empty input produces empty output.
    """
    scored = pack_columns(docs, verdict=_quality_column(model, min_content_ratio))
    return unpack_columns(
        scored, **{name: col("verdict")[name] for name in _QUALITY_FIELDS}
    )


def filter_by_quality(
    docs: DataFrame, model: Crf, min_content_ratio: float = MIN_CONTENT_RATIO
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, unchanged."""
    return docs.filter(_quality_column(model, min_content_ratio)["kept"])


def _quality_column(model: Crf, min_content_ratio: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        profile = profile_texts(texts)
        is_content = model.decode(profile.features, profile.starts) == CONTENT
        content_chars = np.bincount(
            profile.text, profile.word_chars * is_content, len(texts)
        )
        content_ratio = content_chars / np.maximum(profile.counts["word_chars"], 1)
        n_words = profile.counts["n_words"]
        n_repeated = profile.counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        offsets = sizes_to_offsets(
            np.bincount(profile.text[~is_content], minlength=len(texts))
        )
        boilerplate_lines = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), profile.line_no[~is_content]
        )
        passed = ~base_failed & (content_ratio >= min_content_ratio)
        columns = [
            *profile.counts.values(),
            base_failed,
            passed,
            content_ratio,
            boilerplate_lines,
        ]
        return pa.StructArray.from_arrays(columns, list(_QUALITY_FIELDS))

    return make_text_udf(
        score_batch, ", ".join(map(" ".join, _QUALITY_FIELDS.items()))
    )("text")


def _augment_layout(text: Column) -> Column:
    """Lowercase the text and strip periods and commas, hard-wrap it, or do both."""
    variant = pmod(xxhash64(text), 3)
    plain = when(variant > 0, lower(regexp_replace(text, "[.,]", ""))).otherwise(text)
    return when(variant < 2, regexp_replace(plain, "(.{60,90}?) ", "$1\n")).otherwise(
        plain
    )


def _extract_line_features(texts: pa.Array) -> pa.Array:
    profile = profile_texts(texts)
    line_counts = np.bincount(profile.text, minlength=len(texts))
    return as_binary(
        profile.features.T.ravel(), sizes_to_offsets(line_counts * NUM_LINE_TEMPLATES)
    )


def _splice_examples(examples: list[np.ndarray]) -> list[np.ndarray]:
    """Split a random half of the examples into two-line chunks, shuffle, and regroup in fours."""
    rng = Random(0)
    rng.shuffle(examples)
    chunks = [
        lines[i : i + 2] for lines in examples[::2] for i in range(0, len(lines), 2)
    ]
    rng.shuffle(chunks)
    return examples[1::2] + [
        np.concatenate(chunks[i : i + 4]) for i in range(0, len(chunks), 4)
    ]
