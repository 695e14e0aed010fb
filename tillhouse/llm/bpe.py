"""Byte-level BPE encoding and decoding, with merges vectorized across words.

The distinct words in a slice of texts are stored in one flat symbol array. Each iteration merges
the lowest-ranked pairs in every word, looking up ranks by binary search over the sorted pair keys.
Neither encoding nor decoding requires a shuffle.
"""

import json
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit
from pyspark.sql.types import BinaryType

from tillhouse.llm.batches import (
    SLICE_BYTES,
    build_binary_array,
    flatten_bytes,
    map_arrow_slices,
    dictionary_encode,
    lengths_to_offsets,
    offsets_of,
    offsets_to_segment_ids,
    position_in_run,
    is_run_start,
    take_segments,
)
from tillhouse.llm.expressions import text_or_empty

# Letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
_UNSUPPORTED_UNICODE_CHARS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff"
)
_LETTER_PATTERN = rf"[a-zA-Z[\p{{L}}--[{_UNSUPPORTED_UNICODE_CHARS}]]]"
_NUMBER_PATTERN = rf"[\p{{N}}--[{_UNSUPPORTED_UNICODE_CHARS}]]"

# Byte-level pre-tokenization: splits text into words before merges are applied.
_PRETOKENIZE_PATTERN = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER_PATTERN}+| ?{_NUMBER_PATTERN}+| ?[^\s{_LETTER_PATTERN}{_NUMBER_PATTERN}]+"
_PRETOKENIZE_PATTERN += r"|\s+(?!\S)|\s+"

_PACKED_ID_DTYPE = np.dtype("<u4")


class BytePairCodec:
    """Byte-level BPE encoder and decoder, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_byte_level_spec(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in vocabulary.items()
        }
        id_to_bytes |= {i: content.encode() for content, i in self._added.items()}
        self.n_ids = max(id_to_bytes) + 1
        token_bytes = [id_to_bytes.get(i, b"") for i in range(self.n_ids + 1)]
        self._spellings = flatten_bytes(pa.array(token_bytes, pa.binary()))

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left_ids, right_ids, self._merged = (
            np.array(merge_ids, np.int64).reshape(-1, 3).T
        )
        pair_keys = np.append(left_ids * self.n_ids + right_ids, self.n_ids**2)
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._keys = pair_keys[self._ranks]
        self._no_merge = len(merges)
        self._joinable = np.zeros((256, 256), bool)
        for left, right, _ in merge_ids:
            self._joinable[token_bytes[left][-1], token_bytes[right][0]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        # A space or newline after a visible ASCII character is always a word boundary. Splitting
        # there first means the regex only has to run on distinct chunks.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_separator = (data == 0x20) | (data == 0x0A)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary[1:-1] = is_separator[1:] & is_visible[:-1]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_codes, chunks = dictionary_encode(build_binary_array(data, chunk_offsets))
        ids, offsets = take_segments(*self._encode_chunks(chunks), chunk_codes)
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lookup_ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        data, token_offsets = take_segments(*self._spellings, lookup_ids)
        texts = build_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunk_words = self._split(
            [chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)]
        )
        word_codes, words = dictionary_encode(
            pa.array(list(chain.from_iterable(chunk_words)), pa.string())
        )
        ids, offsets = take_segments(*self._encode_words(words), word_codes)
        return (
            ids,
            offsets[
                lengths_to_offsets(
                    np.fromiter(map(len, chunk_words), np.int64, len(chunk_words))
                )
            ],
        )

    def _split(self, chunks: list[str]) -> list[list[str]]:
        """Pre-tokenize each chunk into words, treating each added token as a separate word."""
        find_words = regex.compile(_PRETOKENIZE_PATTERN).findall
        joined_text = "\n".join(chunks)
        added_tokens = sorted(
            (token for token in self._added if token in joined_text), key=len
        )
        if not added_tokens:
            return list(map(find_words, chunks))
        split_on_added = regex.compile(
            f"({'|'.join(map(regex.escape, reversed(added_tokens)))})"
        ).split
        return [
            [
                word
                for part in parts
                for word in ([part] if part in added_tokens else find_words(part))
            ]
            for parts in map(split_on_added, chunks)
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, word_offsets = flatten_bytes(words)
        # A token cannot span two bytes that no merge joins, so long words split into short segments.
        is_segment_start = is_run_start(offsets_to_segment_ids(word_offsets))
        is_segment_start[1:] |= ~self._joinable[data[:-1], data[1:]]
        symbols = self._merge(self._byte_ids[data], is_segment_start)
        for content, token_id in self._added.items():
            if (word_idx := words.index(content).as_py()) >= 0:
                symbols[word_offsets[word_idx] : word_offsets[word_idx + 1]] = -1
                symbols[word_offsets[word_idx]] = token_id
        token_positions = np.flatnonzero(symbols >= 0)
        return symbols[token_positions], np.searchsorted(token_positions, word_offsets)

    def _merge(self, symbols: np.ndarray, is_segment_start: np.ndarray) -> np.ndarray:
        """Merge each segment in place, leaving a token's id at its first position and -1 in the rest."""
        positions = np.arange(len(symbols))
        ranks = np.full(len(symbols), self._no_merge, np.int32)
        stale_idx = np.flatnonzero(~is_segment_start[1:])
        while len(positions):
            ranks[stale_idx] = self._rank_of(
                symbols[positions[stale_idx]], symbols[positions[stale_idx + 1]]
            )
            starts = np.flatnonzero(is_segment_start)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != self._no_merge
            left_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # When pairs overlap, as in "aaa", merge every other pair starting from the left.
            left_idx = left_idx[
                position_in_run(left_idx - np.arange(len(left_idx))) % 2 == 0
            ]
            symbols[positions[left_idx]], symbols[positions[left_idx + 1]] = (
                self._merged[ranks[left_idx]],
                -1,
            )
            ranks[left_idx], is_active[left_idx + 1] = self._no_merge, False
            is_merged = np.zeros(len(positions), bool)
            is_merged[left_idx] = True
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            is_segment_start = is_segment_start[active_idx]
            is_merged = is_merged[active_idx]
            stale_idx = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & ~is_segment_start[1:]
            )
        return symbols

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * self.n_ids + right_ids
        idx = np.searchsorted(self._keys, pair_keys)
        return np.where(self._keys[idx] == pair_keys, self._ranks[idx], self._no_merge)


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize `text` and return the `keep` columns with `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed` is set, a binary value of little-endian 32-bit integers
    that a training data loader can memory-map. `with_decoded` adds a `decoded` column in the same
    pass for round-trip validation. Added tokens that appear literally in the text are encoded with
    their own ids; none are appended automatically.

    Each input row produces one output row regardless of length, including duplicates and rows with
    a null id. Null or empty text has no tokens. Output columns replace `keep` columns of the same
    name.
    """

    def encode_slice(texts: pa.Array) -> list:
        ids, offsets = codec.encode(texts)
        if packed:
            token_ids = build_binary_array(ids.astype(_PACKED_ID_DTYPE), offsets)
        else:
            token_ids = pa.ListArray.from_arrays(offsets, ids)
        decoded = [codec.decode(ids, offsets)] if with_decoded else []
        return [np.diff(offsets), token_ids, *decoded]

    output_schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    output_schema += ", decoded string" if with_decoded else ""
    # Larger slices contain more duplicate words, which only need to be encoded once.
    return map_arrow_slices(
        docs, keep, [text_or_empty()], encode_slice, output_schema, 2 * SLICE_BYTES
    )


def decode_documents(
    encoded_df: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array `token_ids` and return the `keep` columns with `text`.

    Null and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    packed = encoded_df.schema["token_ids"].dataType == BinaryType()

    def decode_slice(token_ids: pa.Array) -> list:
        if packed:
            data, offsets = flatten_bytes(token_ids)
            return [
                codec.decode(
                    data.view(_PACKED_ID_DTYPE), offsets // _PACKED_ID_DTYPE.itemsize
                )
            ]
        offsets = offsets_of(token_ids)
        return [
            codec.decode(
                token_ids.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
            )
        ]

    ids_or_empty = coalesce("token_ids", lit(b"") if packed else array())
    return map_arrow_slices(
        encoded_df, keep, [ids_or_empty], decode_slice, "text string"
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused one from U+0100."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(unused_code_points))
        for byte in range(256)
    ]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model.get("type") != "BPE" or any(map(model.get, model_options)),
        spec["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]),
        *(regex.search(r"[ \n]", token["content"]) for token in spec["added_tokens"]),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )
