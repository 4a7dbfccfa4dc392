"""Test the tokenization automaton against the `tokenizers` library and a naive BPE implementation."""

import json
import os
import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm.batches import pack_binary
from clickmill.llm.bpe import (
    decode_tokens,
    encode_texts,
    load_tokenizer,
    token_count,
    unpack_token_ids,
)
from clickmill.llm.bpe_automaton import compile_merges
from clickmill.llm.plans import TOKENIZER_FILE, default_tokenizer
from tests.llm.corpus import documents, generate_text
from tests.support import frame, sort_rows, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ab 'sStmd1.\n\t 　\x1c\x00é😀中",
    "  ",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "|>",
    "́",
    "²",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def assert_matches_reference_tokenizer(reference_tokenizer, texts):
    encoded = default_tokenizer().encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected
    assert default_tokenizer().decode(encoded).to_pylist() == texts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=30,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, texts):
    assert_matches_reference_tokenizer(library, texts)


def test_encoding_matches_reference_for_long_words_and_unicode(library):
    chars = [
        chr(code_point)
        for code_point in range(0, 0x32400, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    long_words = [
        "a" * 20_001,
        "=" * 5000,
        " " * 3000,
        "0123456789" * 300,
        generate_text(2000, 1).replace(" ", ""),
    ]
    assert_matches_reference_tokenizer(
        library,
        [
            "'s".join(chars),
            "a".join(chars),
            *long_words,
            generate_text(20_000, 2),
            "",
            "",
        ],
    )


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = list(b"ab")
    while len(merges) < 12:
        left, right = rng.choices(mergeable_ids, k=2)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            mergeable_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(tokens):
        for left, right, token in merges:
            for position in range(len(tokens)):
                if tokens[position : position + 2] == [left, right]:
                    tokens[position : position + 2] = [token]
        return tokens

    words = [
        bytes(word) for length in range(1, 10) for word in product(b"ab", repeat=length)
    ]
    tokens, offsets = compile_merges(vocab, range(256), merges).encode(
        *pack_binary(pa.array(words))
    )
    assert [tokens[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        apply_merges(list(word)) for word in words
    ]


def test_dataframe_encode_decode_round_trip(spark, library):
    rows = [
        *[(1, "Hello, world<|endoftext|>")] * 2,
        (2, None),
        (None, ""),
        (3, generate_text(9000, 1)),
    ]
    docs_df = documents(spark, rows, clashing=True).selectExpr(
        "*", "'own' AS token_ids"
    )
    decoded_df = decode_tokens(
        encode_texts(docs_df, default_tokenizer()), default_tokenizer(), result="again"
    )
    assert decoded_df.columns == [*docs_df.columns, "again"]
    expected_ids = [library.encode(text or "").ids for _, text in rows]
    result_df = decoded_df.select(
        "doc_id",
        "again",
        unpack_token_ids("token_ids").alias("ids"),
        token_count("token_ids").alias("n"),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, text or "", ids, len(ids))
        for (doc_id, text), ids in zip(rows, expected_ids)
    )
    assert encode_texts(docs_df.limit(0), default_tokenizer()).collect() == []


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(spark, library):
    ids = [47249, 15496, 50256, 60_000, 127]
    tokens_df = frame(spark, "token_ids binary", [(struct.pack("<5I", *ids),), (None,)])
    expected = library.decode(ids, skip_special_tokens=False)
    assert collect_sorted_rows(
        decode_tokens(tokens_df, default_tokenizer()), "text"
    ) == [("",), (expected,)]


def test_rejects_unsupported_tokenizers(library, tmp_path):
    lowercase_config = json.loads(library.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(lowercase_config))
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(tmp_path / "lower.json"))
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_merges([b"a", b"aa", b"aaa"], [0], [(1, 0, 2), (0, 0, 1)])
