"""Character n-gram extraction."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthcast.llm.hashing import hash_rows, sliding_windows
from hearthcast.llm.slices import lengths_to_offsets

_SPACE = ord(" ")


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts.

    ``distinct`` holds the unique n-grams as rows of code points, ``numbers`` the concatenated indices into
    ``distinct`` for all texts, and ``lengths`` the number of n-grams in each text.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray


def extract_char_ngrams(texts: Sequence[str | None], order: int) -> NGrams:
    """Extract one n-gram per letter and per word end from each text. Texts without letters produce none.

    Letters and combining marks are lowercased, and each run of other characters is collapsed to one space.
    Consecutive spaces therefore appear only as padding at the start of a text.
    """
    padding = " " * (order - 1)
    padded_texts = [
        f"{padding}{text} " if text and any(map(str.isalpha, text)) else padding
        for text in texts
    ]
    code_points = _normalize_letters(
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    )

    offsets = lengths_to_offsets(list(map(len, padded_texts)))[:-1]
    is_padding = np.zeros(len(code_points), bool)
    is_padding[offsets[:, None] + np.arange(order - 1)] = True
    is_predicted = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask = is_predicted | is_padding

    windows = sliding_windows(code_points[keep_mask], order)
    positions = np.flatnonzero(is_predicted[keep_mask][order - 1 :])
    encoded = pa.array(hash_rows(windows)[positions]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    distinct_positions = np.empty(len(encoded.dictionary), np.int64)
    distinct_positions[ngram_ids] = positions
    return NGrams(
        windows[distinct_positions],
        ngram_ids,
        np.add.reduceat(is_predicted, offsets, dtype=np.int64),
    )


def ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    """Convert rows of code points to an Arrow string array."""
    return pa.array(
        np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel().tolist(),
        pa.string(),
    )


def _normalize_letters(code_points: np.ndarray) -> np.ndarray:
    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    translation_table = np.full(len(is_present), _SPACE, np.uint32)
    for code_point in np.flatnonzero(is_present).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    return translation_table[code_points]
