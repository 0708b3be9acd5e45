"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthcast.llm.hashing import hash_rows, mix_bits, sliding_windows
from hearthcast.llm.slices import lengths_to_offsets


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle. A null text or one without words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(
        np.bincount(
            pc.list_parent_indices(word_lists).to_numpy()[is_word], minlength=len(texts)
        )
    )

    dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            dict_encoded.dictionary.to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes[dict_encoded.indices.to_numpy()[is_word]]
    shingle_hashes = mix_bits(hash_rows(sliding_windows(word_hashes, width)))

    def get_unique_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return (
                mix_bits(hash_rows(word_hashes[None, start:end]))
                if end > start
                else shingle_hashes[:0]
            )
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    sets = list(map(get_unique_shingles, offsets[:-1].tolist(), offsets[1:].tolist()))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
    )
