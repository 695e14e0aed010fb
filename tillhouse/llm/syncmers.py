"""Fingerprint documents with closed syncmers (Edgar, 2021) and align the fingerprints by position.

A k-mer (a window of `k` bytes) is a closed syncmer if its s-mer with the minimum hash is at its
start or end. Selection depends only on the k-mer, so a passage has the same syncmers in every
context, and any shared passage of 2k - s - 1 bytes contains at least one.

A fingerprint is the Base64 encoding of a text's syncmers, each stored as a one-byte position delta
and a 32-bit hash. A text too short to contain a syncmer is hashed whole as a single syncmer.

If a text is so short that a third of it is not guaranteed to contain a syncmer, its fingerprint
also includes fine syncmers (all 4-byte windows) after a dot separator. These are used for
comparison when both texts have them.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    build_binary_array,
    flatten_bytes,
    hash_values,
    map_arrow_slices,
    dictionary_encode,
    lengths_to_offsets,
    offsets_of,
    offsets_to_segment_ids,
    position_in_run,
    splitmix64,
    is_run_start,
)
from tillhouse.llm.expressions import text_or_empty

_ANCHOR_DTYPE = np.dtype([("distance", "u1"), ("hash", "<u4")])

# With only two s-mers per k-mer, the minimum is always at an end, so every k-mer is a syncmer.
_FINE_K, _FINE_S = 4, 3

# Padding bytes that never occur in UTF-8. They let even the first or last two bytes of a text
# form a syncmer.
_FRAME_MARKER = b"\xff\xff"


@dataclass(frozen=True)
class _Syncmers:
    """Syncmers for a batch of texts, sorted by text index (`owners`) and byte position."""

    n_texts: int
    owners: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.n_texts)


def fingerprint_documents(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    compare_with: Sequence[str] = (),
    k: int = 28,
    s: int = 5,
) -> DataFrame:
    """Return the `keep` columns and the `fingerprint` of each `text`, without a shuffle.

    Each text column in `compare_with` adds `<column>_fingerprint`, plus `<column>_likeness` and
    `<column>_shift` relative to `text`, as defined in `compare_fingerprints`.

    Each input row produces one output row regardless of text length, including duplicates and rows
    without an id. Null text is treated as empty, and equal texts have equal fingerprints. A k-mer
    is also selected if its first or last s-mer ties for the minimum hash. Output columns overwrite
    `keep` columns of the same name.
    """
    if not (1 <= s <= 8 <= k and 0 < k - s < 256):
        raise ValueError("s must be 1 to 8, and k at least 8 and 1 to 255 more than s.")

    def fingerprint_batch(texts: pa.Array, *other_columns: pa.Array) -> list:
        syncmers = _closed_syncmers(texts, k, s), _fine_syncmers(texts, k, s)
        results = [_serialize_fingerprints(*syncmers)]
        for other_texts in other_columns:
            other_syncmers = _closed_syncmers(other_texts, k, s), _fine_syncmers(
                other_texts, k, s
            )
            results += [
                _serialize_fingerprints(*other_syncmers),
                *_compare_syncmers(syncmers, other_syncmers),
            ]
        return results

    output_fields = ["fingerprint string"] + [
        f"`{name}_fingerprint` string, `{name}_likeness` double, `{name}_shift` long"
        for name in compare_with
    ]
    inputs = [text_or_empty(name) for name in ("text", *compare_with)]
    return map_arrow_slices(
        docs, keep, inputs, fingerprint_batch, ", ".join(output_fields)
    )


def compare_fingerprints(
    pairs: DataFrame, left: str, right: str, keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and the `likeness` and `shift` of two serialized fingerprints.

    The n-th occurrence of a syncmer is matched with its n-th occurrence in the other text. To
    separate shared passages from chance matches, a match is considered aligned only if its shift is
    zero or equals that of another match. `likeness` is the fraction of both texts' syncmers that
    are aligned, from 0 to 1. `shift` is their most common byte offset in `right` relative to
    `left`, or null if none are aligned. A null fingerprint matches nothing.
    """

    def compare_batch(
        left_fingerprints: pa.Array, right_fingerprints: pa.Array
    ) -> list:
        return _compare_syncmers(
            _parse_fingerprints(left_fingerprints),
            _parse_fingerprints(right_fingerprints),
        )

    inputs = [text_or_empty(left), text_or_empty(right)]
    return map_arrow_slices(
        pairs, keep, inputs, compare_batch, "likeness double, shift long"
    )


def _closed_syncmers(texts: pa.Array, k: int, s: int) -> _Syncmers:
    data, offsets = flatten_bytes(texts)
    n, last_smer_offset = len(data), k - s
    padded = np.concatenate([data, np.zeros(k + 8, np.uint8)])
    uint64_windows = np.ndarray(n + k, "<u8", padded, strides=1)
    smer_hashes = (uint64_windows & np.uint64(256**s - 1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    smer_hashes = (smer_hashes >> np.uint64(32)).astype(np.uint32)

    window_min, window_size = smer_hashes, 1
    while window_size <= last_smer_offset:
        step = min(window_size, last_smer_offset + 1 - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    is_syncmer = (
        np.minimum(
            smer_hashes[:n], smer_hashes[last_smer_offset : last_smer_offset + n]
        )
        == window_min[:n]
    )

    starts = np.flatnonzero(is_syncmer)
    text_indices = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    in_bounds = starts + k <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    hashes = np.zeros(len(starts), np.uint64)
    for step in (*range(0, k - 8, 8), max(k - 8, 0)):
        hashes = splitmix64(
            hashes ^ (uint64_windows[starts + step] & 256 ** min(k, 8) - 1)
        )

    texts_without_syncmers = np.flatnonzero(
        np.bincount(text_indices, minlength=len(texts)) == 0
    )
    insert_indices = np.searchsorted(text_indices, texts_without_syncmers)
    return _Syncmers(
        len(texts),
        np.insert(text_indices, insert_indices, texts_without_syncmers),
        np.insert(starts - offsets[text_indices], insert_indices, 0),
        np.insert(
            hashes, insert_indices, hash_values(texts.take(texts_without_syncmers))
        ).astype(np.uint32),
    )


def _fine_syncmers(texts: pa.Array, k: int, s: int) -> _Syncmers:
    short_indices = np.flatnonzero(np.diff(offsets_of(texts)) < 3 * (2 * k - s - 1))
    padded = [
        _FRAME_MARKER + text + _FRAME_MARKER
        for text in texts.take(short_indices).cast(pa.binary()).to_pylist()
    ]
    syncmers = _closed_syncmers(pa.array(padded, pa.binary()), _FINE_K, _FINE_S)
    return replace(syncmers, n_texts=len(texts), owners=short_indices[syncmers.owners])


def _serialize_fingerprints(coarse: _Syncmers, fine: _Syncmers) -> pa.Array:
    encoded_pairs = zip(
        _encode_syncmers(coarse).to_pylist(), _encode_syncmers(fine).to_pylist()
    )
    return pa.array(
        (".".join(filter(None, pair)) for pair in encoded_pairs), pa.string()
    )


def _parse_fingerprints(fingerprints: pa.Array) -> list[_Syncmers]:
    split_fingerprints = [
        fingerprint.partition(".") for fingerprint in fingerprints.to_pylist()
    ]
    return [
        _decode_syncmers(
            pa.array([parts[i] for parts in split_fingerprints], pa.string())
        )
        for i in (0, 2)
    ]


def _encode_syncmers(syncmers: _Syncmers) -> pa.Array:
    records = np.empty(len(syncmers.owners), _ANCHOR_DTYPE)
    deltas = np.diff(syncmers.positions, prepend=0)
    records["distance"] = np.where(
        is_run_start(syncmers.owners), syncmers.positions, deltas
    )
    records["hash"] = syncmers.hashes
    packed = build_binary_array(
        records.view(np.uint8),
        lengths_to_offsets(syncmers.counts()) * _ANCHOR_DTYPE.itemsize,
    )
    return pa.array(map(base64.b64encode, packed.to_numpy(False)), pa.string())


def _decode_syncmers(fingerprints: pa.Array) -> _Syncmers:
    packed = pa.array(map(base64.b64decode, fingerprints.to_pylist()), pa.binary())
    data, offsets = flatten_bytes(packed)
    records = data.view(_ANCHOR_DTYPE)
    offsets = offsets // _ANCHOR_DTYPE.itemsize
    text_indices = offsets_to_segment_ids(offsets)
    prefix_sums = lengths_to_offsets(records["distance"].astype(np.int64))
    positions = prefix_sums[1:] - prefix_sums[offsets[text_indices]]
    return _Syncmers(len(fingerprints), text_indices, positions, records["hash"])


def _compare_syncmers(left: Sequence[_Syncmers], right: Sequence[_Syncmers]) -> list:
    """Return similarity and shift, using fine syncmers if both texts have them, else coarse."""
    (similarity, shift), (fine_similarity, fine_shift) = map(
        _align_syncmers, left, right
    )
    use_fine = (left[1].counts() > 0) & (right[1].counts() > 0)
    return [
        np.where(use_fine, fine_similarity, similarity),
        pc.if_else(use_fine, fine_shift, shift),
    ]


def _align_syncmers(left: _Syncmers, right: _Syncmers) -> list:
    """Return the similarity and dominant shift for each pair of texts."""

    def sort_by_key(syncmers: _Syncmers) -> tuple[np.ndarray, np.ndarray]:
        keys = syncmers.owners << 32 | syncmers.hashes
        order = np.argsort(keys, kind="stable")
        return keys[order], syncmers.positions[order]

    (left_keys, left_positions), (right_keys, right_positions) = sort_by_key(
        left
    ), sort_by_key(right)
    right_indices = np.searchsorted(right_keys, left_keys) + position_in_run(left_keys)
    is_matched = np.append(right_keys, -1).take(right_indices, mode="clip") == left_keys
    shifts = right_positions[right_indices[is_matched]] - left_positions[is_matched]

    codes, diagonals = dictionary_encode(
        left_keys[is_matched] >> 32 << 32 | shifts + 2**31
    )
    text_indices = diagonals.to_numpy() >> 32
    shifts = diagonals.to_numpy() % 2**32 - 2**31
    support = np.bincount(codes, minlength=len(text_indices))
    support[(support < 2) & (shifts != 0)] = 0
    n_aligned = np.bincount(text_indices, support, left.n_texts)

    ranked_diagonals = np.lexsort((shifts, np.abs(shifts), -support, text_indices))
    best_diagonals = ranked_diagonals[is_run_start(text_indices[ranked_diagonals])]
    dominant_shifts = np.zeros(left.n_texts, np.int64)
    dominant_shifts[text_indices[best_diagonals]] = shifts[best_diagonals]
    similarity = 2 * n_aligned / np.maximum(left.counts() + right.counts(), 1)
    return [similarity, pa.array(dominant_shifts, mask=n_aligned == 0)]
