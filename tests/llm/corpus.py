"""Small synthetic test corpora and reference implementations of the operators."""

from __future__ import annotations

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "row key host lines kept verdict score n_tokens block count features _salt a.b".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    rng: Random, num_words: int, syllables: str = "an er th in on ble st re ou ly"
) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(3, 14))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_documents_df(spark: SparkSession, texts, source: str = "site") -> DataFrame:
    rows = (
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return make_df(spark, DOCUMENT_SCHEMA, *rows)


def make_edge_case_rows() -> list[tuple]:
    rng = Random(1)
    duplicate_row = (7, generate_prose(rng, 60), "en", "a", 1)
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\r\n\x0b\x0c", "en", None, 6),
        (4, "one", None, "b", 3),
        (
            5,
            "Größe\u00a0ÉTÉ 日本語 😀 \x00 <a> #1\r\nsame\nsame\n\n\nsame ",
            "de",
            "b",
            None,
        ),
        (6, generate_prose(rng, 60_000), "en", "a", 5),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(rng, 40), "en", "b", 5),
        (8, "x" * 50_000, "en", "a", 50_000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_shingles(text: str | None, width: int) -> set:
    words = split_words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_components(
    texts: list, width: int, threshold: str
) -> list[tuple[int, int, int, int]]:
    """Return (doc_id, n_shingles, component_id, n_links) rows from all-pairs Jaccard similarity."""
    shingle_sets = [reference_shingles(text, width) for text in texts]
    component_ids, link_counts = list(range(len(shingle_sets))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= Fraction(threshold) * len(a | b):
            link_counts.update((i, j))
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = (
                [low if c == high else c for c in component_ids]
                if low < high
                else component_ids
            )
    return [
        (i, len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i in range(len(shingle_sets))
    ]


def reference_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ia){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 16)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
