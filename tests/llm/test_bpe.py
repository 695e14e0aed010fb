import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, collect_rows, table
from tillhouse.llm.bpe import BytePairCodec, decode_documents, encode_documents

FRAGMENTS = [*" \n\t'ast1!é字😀\u00a0\u0085\x1c\u0558", "'re", "'ll", "  "]
FRAGMENTS += ["<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec(path):
    return BytePairCodec(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_tokenizers_library(codec, library_ids, texts):
    ids, offsets = codec.encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )
    assert codec.decode(ids, offsets).to_pylist() == texts


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0123456789", " ", "=-", "字語"]
)
def test_encodes_long_words_and_tied_merge_pairs(codec, library_ids, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_001))
    assert codec.encode(pa.array([text]))[0].tolist() == library_ids(text)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, library_ids, packed):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    encoded = encode_documents(docs, codec, docs.columns, packed)
    for text, n_tokens, ids in collect_rows(encoded, "text", "n_tokens", "token_ids"):
        ids = np.frombuffer(ids, "<u4").tolist() if packed else ids
        assert (n_tokens, ids) == (len(ids), library_ids(text))
    expected = Counter((doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS)
    assert collect_row_counts(decode_documents(encoded, codec)) == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec, library_ids):
    partial_char_ids = library_ids("😀")[:1]
    rows = [
        (1, None),
        (2, [-1, None, 10**6, *library_ids("hi")]),
        (3, partial_char_ids),
    ]
    decoded = decode_documents(
        table(spark, "doc_id long, token_ids array<int>", rows), codec
    )
    assert dict(collect_rows(decoded)) == {1: "", 2: "hi", 3: "\ufffd"}


def test_empty_input_round_trips(spark, codec):
    assert (
        collect_rows(
            decode_documents(
                encode_documents(create_documents_df(spark, []), codec), codec
            )
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
