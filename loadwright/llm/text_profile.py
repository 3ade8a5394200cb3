"""Compute the per-text counts and per-line features that the quality rules use for a batch."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.batches import get_bytes_and_offsets, factorize, split_words

REPEAT_WINDOW = 8
NUM_LINE_TEMPLATES = 15

_BYTE_CLASSES = {
    "other": b"",
    "blank": string.whitespace.encode(),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:?",
    "exclamation": b"!",
    "symbol": b"#*$%&|<>",
    "continuation": bytes(range(0x80, 0xC0)),
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _number

_RATIO_BINS = (0.001, 0.05, 0.15, 0.3, 0.5, 0.75, 1.001)
_COUNT_BINS = (2, 3, 5, 8, 13, 25, 60)


@dataclass(frozen=True)
class TextProfile:
    """Text statistics. `counts` holds values per text; the other fields, per non-blank line."""

    counts: dict[str, np.ndarray]
    text: np.ndarray
    line_no: np.ndarray
    word_chars: np.ndarray
    features: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.diff(self.text, prepend=-1) > 0


def profile_texts(texts: pa.Array) -> TextProfile:
    lines_by_text = pc.split_pattern(texts, "\n")
    stripped = pc.ascii_trim_whitespace(lines_by_text.flatten())
    non_blank_indices = np.flatnonzero(pc.binary_length(stripped).to_numpy())
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()[non_blank_indices]
    lines = lines_by_text.flatten().take(non_blank_indices)
    stripped = stripped.take(non_blank_indices)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)).astype(np.int64)

    data, offsets = get_bytes_and_offsets(stripped)
    num_classes = len(_BYTE_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(lines)) * num_classes, np.diff(offsets)
    ) + _BYTE_TO_CLASS.take(data)
    histogram = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    class_counts = dict(zip(_BYTE_CLASSES, histogram.T))
    char_counts = (
        np.diff(offsets) - class_counts["blank"] - class_counts["continuation"]
    )

    encoded_words, line_ids = split_words(stripped)
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)
    word_counts = np.bincount(line_ids, minlength=len(lines))
    repeated_word_counts = np.bincount(
        line_ids, _in_repeated_window(word_ids, text_ids[line_ids]), len(lines)
    )
    adjacent_repeats = np.bincount(
        line_ids[1:], (np.diff(word_ids) == 0) & (np.diff(line_ids) == 0), len(lines)
    )
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(text_ids << 32 | line_codes, return_index=True)[1]] = False

    ratios = [
        *(
            class_counts[byte_class] / char_counts
            for byte_class in ("upper", "digit", "other")
        ),
        *(
            class_counts[byte_class] / word_counts
            for byte_class in ("stop", "exclamation", "symbol")
        ),
        repeated_word_counts / word_counts,
        adjacent_repeats / word_counts,
        char_counts / sum_per_text(char_counts)[text_ids],
    ]
    features = [
        *(np.digitize(ratio, _RATIO_BINS) for ratio in ratios),
        np.digitize(word_counts, _COUNT_BINS),
        np.digitize(char_counts / word_counts, _COUNT_BINS),
        _BYTE_TO_CLASS[data[offsets[:-1]]],
        _BYTE_TO_CLASS[data[offsets[1:] - 1]],
        is_duplicate,
        2 * (np.diff(text_ids, prepend=-1) > 0)
        + (np.diff(text_ids, append=len(texts)) > 0),
    ]
    counts = {
        "n_words": sum_per_text(word_counts),
        "word_chars": sum_per_text(char_counts),
        "n_symbols": sum_per_text(class_counts["symbol"]),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": sum_per_text(repeated_word_counts),
    }
    line_no = non_blank_indices - lines_by_text.offsets.to_numpy()[text_ids]
    return TextProfile(
        counts, text_ids, line_no, char_counts, np.array(features, np.int8)
    )


def _in_repeated_window(ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in an n-gram repeated within its text, without lossy hashing."""
    if len(ids) < REPEAT_WINDOW:
        return np.zeros(len(ids), bool)
    # Assign ids to 2-, 4- and 8-grams by factorizing the id pairs of their halves.
    for half_width in (1, 2, 4):
        ids, _ = factorize(ids[:-half_width] << 32 | ids[half_width:])
    starts = np.flatnonzero(
        (text_ids[: len(ids)] == text_ids[REPEAT_WINDOW - 1 :]) & _is_duplicate(ids)
    )
    starts = starts[_is_duplicate(factorize(text_ids[starts] << 32 | ids[starts])[0])]
    is_covered = np.zeros(len(text_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes)[codes] > 1
