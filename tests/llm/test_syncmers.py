import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, table
from tillhouse.llm import syncmers
from tillhouse.llm.syncmers import compare_fingerprints, fingerprint_documents


def compute_reference_anchors(text, k, s):
    data = text.encode()
    smers = [int.from_bytes(data[i : i + s], "little") for i in range(len(data))]
    smers = [value * 0x9E3779B97F4A7C15 % 2**64 >> 32 for value in smers]
    windows = (smers[i : i + k - s + 1] for i in range(len(data) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize("k, s", [(28, 5), (8, 7), (9, 1), (40, 8)])
def test_anchors_are_closed_syncmers_with_bounded_gaps(k, s):
    rng = random.Random(k)
    texts = ["".join(rng.choices("abé😀 ", k=n)) for n in range(120)] + [
        "a" * 99,
        generate_text(0, 300),
    ]
    actual = syncmers._decode_syncmers(
        syncmers._encode_syncmers(syncmers._closed_syncmers(pa.array(texts), k, s))
    )
    hash_by_kmer = {}
    for text_index, text in enumerate(texts):
        positions = compute_reference_anchors(text, k, s)
        assert actual.positions[actual.owners == text_index].tolist() == (
            positions or [0]
        )
        assert all(
            next_pos - pos <= k - s for pos, next_pos in zip(positions, positions[1:])
        )
        for pos, kmer_hash in zip(
            positions, actual.hashes[actual.owners == text_index]
        ):
            assert (
                hash_by_kmer.setdefault(text.encode()[pos : pos + k], kmer_hash)
                == kmer_hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)


def test_similarity_reflects_overlap_regardless_of_offset(spark):
    text = generate_text(1, 900)
    other = generate_text(2, 900)
    cases = {
        "same": (text, text, 1.0, 0),
        "moved": (text, "A preface. " + text, 1.0, 11),
        "half": (text, text[2200:] + other[:2200], 0.5, -2200),
        "unrelated": (text, other, 0.0, None),
        "one letter": ("a" * 20_000, "a" * 60_000, 0.5, 0),
        "short": ("hi", "ho", 0.0, None),
        "nothing": (None, "", 1.0, 0),
    }
    rows = [(name, *case[:2]) for name, case in cases.items()]
    pairs = table(spark, "name string, text string, other string", rows)
    compared = fingerprint_documents(pairs, ["name"], ["other"])
    actual = collect_rows(compared, "name", "other_likeness", "other_shift")
    for name, similarity, shift in actual:
        assert (similarity, shift) == (
            pytest.approx(cases[name][2], abs=0.04),
            cases[name][3],
        ), name
    recomputed = compare_fingerprints(
        compared, "fingerprint", "other_fingerprint", ["name"]
    )
    assert collect_rows(recomputed) == actual


def test_similarity_separates_edited_from_unrelated_text_across_lengths(spark):
    rows = []
    for n in range(3, 200):
        rng = random.Random(n)
        text, other = (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for _ in range(2)
        )
        rows.append((n, text, text[: n - n // 3] + other[: n // 3], other))
    texts = table(spark, "n int, text string, edited string, other string", rows)
    compared = fingerprint_documents(texts, ["n"], ["edited", "other"])
    for n, edited_similarity, other_similarity in collect_rows(
        compared, "n", "edited_likeness", "other_likeness"
    ):
        assert edited_similarity >= 0.25 and other_similarity == 0, n
    recomputed = compare_fingerprints(
        compared, "fingerprint", "edited_fingerprint", ["n"]
    )
    assert collect_rows(recomputed) == collect_rows(
        compared, "n", "edited_likeness", "edited_shift"
    )


def test_null_fingerprints_have_zero_similarity(spark):
    pairs = table(spark, "a string, b string", [(None, None)])
    assert collect_rows(compare_fingerprints(pairs, "a", "b", [])) == [(0.0, None)]


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    actual = collect_rows(
        fingerprint_documents(docs, docs.columns), "text", "fingerprint"
    )
    pairs = {(text or "", fingerprint) for text, fingerprint in actual}
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_rows(fingerprint_documents(create_documents_df(spark, []))) == []
