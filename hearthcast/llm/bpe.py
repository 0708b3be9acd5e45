"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Both directions are column functions, so they need no shuffle. Each task tokenizes a distinct word
once and caches the result. The segment trees that select the merges are in ``merges``.
"""

import base64
import re
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from hearthcast.llm.merges import BpeMerger
from hearthcast.llm.slices import flatten_string_bytes, map_slices, lengths_to_offsets

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16, which tiktoken still treats as symbols.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        _POST_UNICODE_16_CODE_POINTS,
    )
    + "]"
)

# Lookup tables indexed by UTF-8 byte value.
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MAY_START_WHITE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

_PACKED_ID = np.dtype("<u4")
_REMEMBERED_BYTES = 8 << 20


class ByteTokenizer:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority.

    The vocabulary is serialized with each task, since its size does not depend on the corpus. Special
    tokens are not recognized and are encoded as ordinary text. Letters and digits follow Unicode 16.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self.ranks = dict(ranks)
        self.pattern = pattern

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteTokenizer":
        """Load a local file with one base64 token and its rank on each line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids. Null or empty text yields an empty array."""
        return map_slices(_Encoder(self.ranks, self.pattern), text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; a null or unknown id yields null."""
        return map_slices(self._decoder(), ids, "binary")

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and a ``round_trips`` flag, using one worker process instead of two."""
        encode_slice = _Encoder(self.ranks, self.pattern)
        decode_slice = self._decoder()

        def encode_and_verify_slice(texts: pa.Array) -> pa.Array:
            ids = encode_slice(texts)
            round_trips = pc.equal(
                decode_slice(ids), texts.fill_null("").cast(pa.binary())
            )
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["ids", "round_trips"]
            )

        return map_slices(
            encode_and_verify_slice,
            text,
            "struct<ids: array<int>, round_trips: boolean>",
        )

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        vocab_ids = pa.array(self.ranks.values(), pa.int64())
        vocab_tokens = pa.array(self.ranks.keys(), pa.binary())

        def decode_slice(id_lists: pa.Array) -> pa.Array:
            tokens = vocab_tokens.take(
                pc.index_in(id_lists.flatten().cast(pa.int64()), vocab_ids)
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(_list_offsets(id_lists), tokens), b""
            )

        return decode_slice


def pack_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the format that training data loaders memory-map."""

    def pack_slice(id_lists: pa.Array) -> pa.Array:
        packed = id_lists.flatten().to_numpy().astype(_PACKED_ID)
        return pa.array(
            [row.tobytes() for row in np.split(packed, _list_offsets(id_lists)[1:-1])],
            pa.binary(),
        )

    return map_slices(pack_slice, ids, "binary")


def split_pieces(text: str, pattern: "regex.Pattern") -> list[str]:
    """Pre-tokenize text, treating characters newer than Unicode 16 as neither letters nor digits."""
    if not _POST_UNICODE_16_PATTERN.search(text):
        return pattern.findall(text, concurrent=False)
    return [
        text[slice(*match.span())]
        for match in pattern.finditer(_POST_UNICODE_16_PATTERN.sub("\ufffd", text))
    ]


class _Encoder:
    """Encodes slices of texts, caching token ids per word. The cache is cleared when full to bound memory."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self.merger = BpeMerger(ranks)
        self.pattern = regex.compile(pattern)
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._words(texts)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        n_cached = len(self.words)
        pieces, piece_counts = [], []
        for word in dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False):
            word_pieces = split_pieces(word, self.pattern)
            pieces += map(str.encode, word_pieces)
            piece_counts.append(len(word_pieces))
        ids = pa.concat_arrays(
            [
                self.ids,
                _concat_lists(
                    self.merger.merge(pieces), lengths_to_offsets(piece_counts)
                ),
            ]
        )

        self.words, self.ids = dict_encoded.dictionary, ids
        if self.words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        return _concat_lists(ids.take(dict_encoded.indices[n_cached:]), text_offsets)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable words, and return them with each text's offset into them.

        With the default pattern, a piece always starts at a space followed by non-whitespace, and at an ASCII
        non-letter after a letter. Custom patterns have no known safe split points, so their texts are left whole.
        """
        data, text_offsets = flatten_string_bytes(texts)
        word_offsets = text_offsets
        if self.pattern.pattern == SPLIT_PATTERN:
            is_letter = _IS_ASCII_LETTER[data]
            space_offsets = np.flatnonzero(
                (data[:-1] == ord(" ")) & ~_MAY_START_WHITE_SPACE[data[1:]]
            )
            non_letter_offsets = (
                np.flatnonzero(
                    is_letter[:-1]
                    & ~is_letter[1:]
                    & (data[1:] < 128)
                    & (data[1:] != ord(" "))
                )
                + 1
            )
            word_offsets = np.sort(
                np.concatenate([text_offsets, space_offsets, non_letter_offsets]),
                kind="stable",
            )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
