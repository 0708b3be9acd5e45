"""Candidate generation: find documents that share a signature without enumerating the pairs.

Each document is assigned a surrogate id (``ticket``), and each signature has a ``leader``, the minimum
ticket among its documents. Any two similar documents therefore share a leader, and the output scales with
the number of documents instead of the number of pairs.

There are about as many signatures as words, so they are shuffled in compressed batches (``parcels``) whose
entries omit document ids. Each input slice partitions its signatures into buckets, which count them and
return the shared ones to the source slice (``home``). To avoid skew, counts are pre-aggregated on a
signature's first occurrence in the slice; other occurrences are salted into other buckets with a count of
zero. However frequent a signature is, its bucket receives it once per slice.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.jaccard.shingles import shingle_sets
from hearthcast.llm.jaccard.signatures import (
    Signatures,
    select_required_signatures,
    compute_signatures,
)
from hearthcast.llm.slices import lengths_to_offsets, slice_batches
from hearthcast.operators.layout import MAX_PARTITIONS

# Target bytes of input text per source slice and per bucket.
HOME_BYTES = 2 << 20
BUCKET_BYTES = 4 << 20

_ENTRY_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("count", "i8"),
        ("leader", "i8"),
        ("signer", "i4"),
        ("group", "i4"),
    ]
)
# One packed row per source slice also holds the slice's document ids and pruning budgets (``spares``).
_PACKED_ENTRIES_SCHEMA = "bucket int, home bigint, doc_ids array<bigint>, spares array<bigint>, n_entries bigint, entries binary"
_LEADER_MATCHES_SCHEMA = "doc_id bigint, ticket bigint, leader bigint, count_all bigint"


def find_candidate_leaders(
    docs: DataFrame, n_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``ticket`` and ``leaders``, with leaders sorted by descending match count."""
    n_buckets = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // BUCKET_BYTES,
    )

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", HOME_BYTES):
            sets = shingle_sets(batch["text"], width)
            signatures = compute_signatures(
                sets.values.to_numpy().view(np.uint64), np.diff(sets.offsets), threshold
            )
            yield from _to_buckets(
                signatures, batch["doc_id"].to_numpy(), n_buckets
            ).to_batches()

    # Sort so that a retried task produces the same slices.
    parcels = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_signatures, _PACKED_ENTRIES_SCHEMA)
    )
    partitioned = parcels.repartitionById(min(n_buckets, MAX_PARTITIONS), "bucket")
    counted = partitioned.groupBy("bucket").applyInArrow(
        _count_in_bucket, _PACKED_ENTRIES_SCHEMA
    )
    matches_by_doc = (
        counted.groupBy("home")
        .applyInArrow(_count_leader_matches, _LEADER_MATCHES_SCHEMA)
        .groupBy("doc_id")
    )
    ranked_leaders = F.sort_array(
        F.collect_list(F.struct((-F.col("count_all")).alias("order"), "leader"))
    )
    return matches_by_doc.agg(
        F.min("ticket").alias("ticket"),
        F.array_distinct(ranked_leaders["leader"]).alias("leaders"),
    )


def _to_buckets(
    signatures: Signatures, doc_ids: np.ndarray, n_buckets: int
) -> pa.Table:
    # Reduce each key to its bucket id plus 32 bits. Collisions only add candidates.
    keys = signatures.keys % np.uint64(n_buckets << 32)
    key_codes, n_keys = _factorize(keys)
    first_idx = np.full(n_keys, len(keys))
    np.minimum.at(first_idx, key_codes, np.arange(len(keys)))
    counts = np.zeros(len(keys), np.int64)
    counts[first_idx] = np.bincount(key_codes)

    slice_id = xxhash.xxh3_64_intdigest(doc_ids.tobytes() + keys.tobytes()) >> 2
    buckets = (
        (keys >> np.uint64(32)).astype(np.int64) + np.where(counts, 0, slice_id)
    ) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    entries = np.zeros(len(keys), _ENTRY_DTYPE)
    entries["key"], entries["count"] = keys[order], counts[order]
    entries["signer"], entries["group"] = (
        signatures.signers[order],
        signatures.groups[order],
    )

    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    null_padding = [None] * (len(starts) - 1)
    labels = {
        "bucket": buckets[order[starts]].astype(np.int32),
        "home": np.full(len(starts), slice_id),
        "doc_ids": [doc_ids, *null_padding],
        "spares": [signatures.spares, *null_padding],
    }
    return _pack_entries(pa.table(labels), np.split(entries, starts[1:]))


def _count_in_bucket(parcels: pa.Table) -> pa.Table:
    """Set the global count and leader on each slice's first occurrence of a signature, and drop singletons."""
    entries = _unpack_entries(parcels)
    offsets = lengths_to_offsets(parcels["n_entries"].to_numpy())
    key_codes, n_keys = _factorize(entries["key"])
    counts = np.bincount(key_codes, entries["count"]).astype(np.int64)
    is_first = entries["count"] > 0
    shared_idx = np.flatnonzero(~is_first | (counts[key_codes] > 1))
    entries = entries.take(shared_idx)
    key_codes = key_codes[shared_idx]
    is_first = is_first[shared_idx]

    offsets = np.searchsorted(shared_idx, offsets)
    leaders = np.full(n_keys, np.iinfo(np.int64).max)
    np.minimum.at(
        leaders,
        key_codes,
        np.repeat(parcels["home"].to_numpy(), np.diff(offsets))
        + entries["signer"] // 2,
    )
    entries["count"], entries["leader"] = (
        counts[key_codes] * is_first,
        leaders[key_codes] * is_first,
    )
    result = _pack_entries(
        parcels.drop_columns(["n_entries", "entries"]), np.split(entries, offsets[1:-1])
    )
    return result.filter(
        pc.or_(pc.greater(result["n_entries"], 0), result["doc_ids"].is_valid())
    )


def _count_leader_matches(parcels: pa.Table) -> pa.Table:
    """Propagate counts and leaders to all occurrences, then count each document's required signatures by leader."""
    entries = _unpack_entries(parcels)
    doc_ids, budgets = (
        parcels[name].drop_null()[0].values.to_numpy() for name in ("doc_ids", "spares")
    )
    key_codes, n_keys = _factorize(entries["key"])
    first_idx = np.flatnonzero(entries["count"])
    key_stats = np.empty(n_keys, _ENTRY_DTYPE)
    key_stats[key_codes[first_idx]] = entries[first_idx]

    required_idx = select_required_signatures(
        Signatures(entries["key"], entries["signer"], entries["group"], budgets),
        key_stats["count"][key_codes],
    )
    rows = entries["signer"][required_idx].astype(np.int64) // 2
    surrogate_ids = parcels["home"][0].as_py() + rows
    leaders = key_stats["leader"][key_codes[required_idx]]
    matches = pa.table(
        {"doc_id": doc_ids[rows], "ticket": surrogate_ids, "leader": leaders}
    )
    return matches.group_by(matches.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the keys, returning their integer codes and the number of distinct keys."""
    dict_encoded = pa.array(np.ascontiguousarray(keys)).dictionary_encode()
    return dict_encoded.indices.to_numpy(), len(dict_encoded.dictionary)


def _pack_entries(labels: pa.Table, chunks: Sequence[np.ndarray]) -> pa.Table:
    """Transpose each chunk into byte planes and compress it. Most planes are nearly constant, so they compress well."""
    codec = pa.Codec("zstd")
    planes = (
        chunk.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.tobytes()
        for chunk in chunks
    )
    packed = pa.array(
        [codec.compress(chunk, asbytes=True) for chunk in planes], pa.binary()
    )
    return labels.append_column(
        "n_entries", pa.array(map(len, chunks), pa.int64())
    ).append_column("entries", packed)


def _unpack_entries(parcels: pa.Table) -> np.ndarray:
    codec = pa.Codec("zstd")
    sizes = parcels["n_entries"].to_pylist()
    records = np.empty((sum(sizes), _ENTRY_DTYPE.itemsize), np.uint8)
    for start, size, packed in zip(
        lengths_to_offsets(sizes), sizes, parcels["entries"].to_pylist()
    ):
        planes = codec.decompress(packed, size * _ENTRY_DTYPE.itemsize, asbytes=True)
        records[start : start + size] = (
            np.frombuffer(planes, np.uint8).reshape(_ENTRY_DTYPE.itemsize, size).T
        )
    return records.view(_ENTRY_DTYPE).ravel()
