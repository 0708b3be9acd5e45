"""Byte-pair encoding (BPE) merges, selected with a segment tree over each piece's byte positions.

Encoding a piece of n bytes takes O(n log n). Pieces of similar length are merged in vectorized batches.
The few that cannot form a large enough batch, mainly very long pieces, are merged individually.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hearthcast.llm.slices import flatten_string_bytes, lengths_to_offsets

_NO_PAIR = 1 << 62
_NO_PART = -1
_LEAVES_PER_BATCH = 1 << 16
_MIN_TREES_PER_BATCH = 16


class BpeMerger:
    """Apply a vocabulary's BPE merges, using the precomputed rank of every token pair that forms another token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self.pair_leaves = np.array(
            [*(rank << 32 for rank in pair_ranks.values()), _NO_PAIR]
        )

    def merge(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. Equivalent to calling ``merge_bytes`` on each one."""
        piece_array = pa.array(pieces, pa.large_binary())
        token_ids = np.array(
            [self.ranks.get(piece, _NO_PART) for piece in pieces], np.int32
        )
        heights = np.frexp(pc.binary_length(piece_array).to_numpy())[1]
        vocab_rows = np.flatnonzero(token_ids != _NO_PART)
        oov_rows = np.flatnonzero(token_ids == _NO_PART)

        order = [vocab_rows]
        merged = [
            pa.ListArray.from_arrays(
                np.arange(len(vocab_rows) + 1), token_ids[vocab_rows]
            )
        ]
        for height in np.unique(heights[oov_rows]).tolist():
            bucket = oov_rows[heights[oov_rows] == height]
            batch_size = max(1, _LEAVES_PER_BATCH >> height)
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                order.append(rows)
                if len(rows) >= _MIN_TREES_PER_BATCH:
                    merged.append(self._side_by_side(piece_array.take(rows), height))
                else:
                    merged.append(
                        pa.array(
                            [merge_bytes(pieces[row], self.ranks) for row in rows],
                            merged[0].type,
                        )
                    )
        return pa.concat_arrays(merged).take(np.argsort(np.concatenate(order)))

    def _side_by_side(self, pieces: pa.Array, height: int) -> pa.ListArray:
        """Encode a batch of pieces, applying one merge per piece in each vectorized step.

        The segment trees are stored contiguously, each with a spare trailing leaf.
        """
        data, offsets = flatten_string_bytes(pieces)
        parts = np.full((len(pieces), 1 << height), _NO_PART)
        parts[np.arange(1 << height) < np.diff(offsets)[:, None]] = self.byte_ids[data]
        ids = parts.ravel()
        positions = np.arange(parts.size)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            return (
                self.pair_leaves[
                    self.pairs.get_indexer(ids[indices] << 32 | ids[next_pos[indices]])
                ]
                | indices
            )

        levels = [compute_leaves(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(best_pairs := levels[-1][levels[-1] < _NO_PAIR]):
            left = best_pairs & 0xFFFFFFFF
            right = next_pos[left]
            end = next_pos[right]
            ids[left], ids[right] = best_pairs >> 32, _NO_PART
            next_pos[left], prev_pos[end] = end, left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = compute_leaves(nodes)
            for children, parents in pairwise(levels):
                min_values = np.minimum(children[nodes], children[nodes ^ 1])
                nodes >>= 1
                parents[nodes] = min_values

        is_live = parts != _NO_PART
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_live.sum(axis=1)), parts[is_live].astype(np.int32)
        )


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece as token ids by merging the leftmost lowest-ranked adjacent pair until none can be merged.

    Parts are indexed by the position of their first byte and kept in a doubly linked list. Each segment
    tree leaf holds ``rank * width + position`` for the pair starting at that position, so the root gives
    the next merge, and each merge updates three leaves.
    """
    if piece in ranks:
        return [ranks[piece]]
    length = len(piece)
    width = 1 << length.bit_length()
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))

    def compute_leaf(start: int, end: int) -> int:
        rank = ranks.get(piece[start:end]) if end <= length else None
        return _NO_PAIR if rank is None else rank * width + start

    def update(position: int, min_value: int) -> None:
        node = width + position
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    tree = [_NO_PAIR] * (2 * width)
    for position in range(length - 1):
        update(position, compute_leaf(position, position + 2))

    while tree[1] != _NO_PAIR:
        left = tree[1] % width
        right = next_pos[left]
        end = next_pos[right]
        next_pos[left], prev_pos[end] = end, left
        update(right, _NO_PAIR)
        update(left, compute_leaf(left, next_pos[end]))
        if left:
            update(prev_pos[left], compute_leaf(prev_pos[left], end))

    ids, start = [], 0
    while start < length:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids
