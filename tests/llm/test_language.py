from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm.language import fit_language_models, identify_languages
from loadwright.llm.ppm import extract_ngrams
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import multiset, make_df, collect_rows

# Two synthetic languages.
SYLLABLES = {"aa": "an er th in on", "bb": "ré eau qu on in"}
TRAINING_DATA = [
    (generate_prose(Random(seed), 60, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for seed in range(8)
]


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for depth in range(min(i, order) + 1):
                counts_by_context[data[i - depth : i]][byte] += 1
    bits, data = 0.0, text.encode()
    for i, byte in enumerate(data):
        excluded = set()
        for depth in range(min(i, order), -1, -1):
            counts = {
                b: n
                for b, n in counts_by_context[data[i - depth : i]].items()
                if b not in excluded
            }
            if counts:
                total = sum(counts.values()) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    return make_df(
        spark,
        "text string, lang string",
        *TRAINING_DATA,
        (None, "cc"),
        ("no label", None),
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training)


@pytest.mark.parametrize(
    "text", ["a", "Th", "Aner thin ré\x00 日本 onon.", TRAINING_DATA[0][0]]
)
def test_code_lengths_match_reference(models, text):
    assert list(models) == ["aa", "bb"]
    for lang, tree in models.items():
        training_texts = [sample for sample, label in TRAINING_DATA if label == lang]
        bits = tree.code_lengths(extract_ngrams(pa.array([text]), 3)[0]).sum()
        assert bits == pytest.approx(reference_bits(training_texts, text, 3))


def test_pruned_trees_respect_max_entries_and_stay_normalized(training):
    pruned_models = fit_language_models(training, order=5, max_entries=300)
    assert 100 < sum(len(tree.grams) for tree in pruned_models.values()) <= 300
    for context in ("", "t", "aner th", "zzzzz"):
        ngram = extract_ngrams(pa.array([context + "\x00"]), 5)[0][-1]
        assert np.exp2(
            -pruned_models["aa"].code_lengths(ngram + np.arange(256))
        ).sum() == pytest.approx(1)


def test_raises_when_max_entries_is_too_small(training):
    with pytest.raises(ValueError, match="too few"):
        fit_language_models(training, max_entries=5)


def test_identifies_language_of_unseen_texts(spark, models):
    seeds = range(50, 70)
    rows = [
        (generate_prose(Random(seed), 8, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]
    predictions_df = identify_languages(
        make_df(spark, "text string, lang string", *rows), models
    )
    assert collect_rows(predictions_df, "lang lang_pred") == multiset(
        *[("aa", "aa"), ("bb", "bb")] * 20
    )


def test_ties_resolve_to_first_language(spark, models):
    identical_models = {"x": models["aa"], "y": models["aa"]}
    predictions_df = identify_languages(
        make_documents_df(spark, ["aner", "12 + 3"]), identical_models
    )
    assert collect_rows(predictions_df, "lang_pred score") == multiset(
        ("x", 0.5), ("und", 0.0)
    )


def test_handles_edge_case_rows(odd_docs, models):
    predictions = identify_languages(odd_docs, models).collect()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {1, 2, 3}
    assert len(predictions) == 10 and all(0 <= row.score <= 1 for row in predictions)


def test_empty_training_set_predicts_undetermined_language(odd_docs, no_docs, models):
    predictions_df = identify_languages(odd_docs, fit_language_models(no_docs))
    assert set(collect_rows(predictions_df, "lang_pred")) == {("und",)}
    assert identify_languages(no_docs, models).count() == 0
