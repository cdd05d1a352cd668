import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stonetrade.llm.bpe import ByteTokenizer, decode_tokens, encode_texts
from stonetrade.llm.kernels.arrays import binary_parts
from stonetrade.llm.kernels.automaton import NO_TOKEN, MergeAutomaton
from stonetrade.llm.queries import default_tokenizer_file
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    get_executed_plan,
)

FRAGMENTS = [
    *"aAsStdm'' \t\n\r.-7٣²é中😀\0\x1c\x85\xa0\u0301\u2028\u3000",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def compiled():
    return ByteTokenizer(json.loads(Path(default_tokenizer_file()).read_text()))


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    ids = tokenizer.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert [actual.tolist() for actual in ids] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        text_bytes.decode() for text_bytes in tokenizer.decode(ids).to_pylist()
    ] == texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(compiled, library, texts):
    assert_matches_reference_tokenizer(compiled, library, texts)


def test_encoding_matches_reference_for_full_vocabulary_and_four_unicode_planes(
    compiled, library
):
    tokens = [library.decode([token]) for token in range(library.get_vocab_size())]
    characters = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    )
    assert_matches_reference_tokenizer(
        compiled, library, ["\n".join(tokens), "".join(tokens), characters]
    )


@pytest.mark.parametrize("seed", range(20))
def test_merge_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 25:
        left, right = (rng.randrange(min(len(vocab), 12)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word):
        tokens = [byte - ord("a") for byte in word]
        for left, right, merged_token in merges:
            while (left, right) in (pairs := list(pairwise(tokens))):
                index = pairs.index((left, right))
                tokens[index : index + 2] = [merged_token]
        return tokens

    automaton = MergeAutomaton(vocab, merges)
    words = [b"".join(rng.choices(vocab, k=rng.randint(1, 5))) for _ in range(100)]
    paths = automaton.encode(
        binary_parts(pa.array(words)), np.full(len(words), NO_TOKEN)
    )
    assert [path.tolist() for path in paths] == [apply_merges(word) for word in words]
    reachable = [
        token
        for token, token_bytes in enumerate(vocab)
        if apply_merges(token_bytes) == [token]
    ]
    for previous in reachable:
        arcs = automaton.has_arc(np.full(len(reachable), previous), np.array(reachable))
        assert arcs.tolist() == [
            apply_merges(vocab[previous] + vocab[token]) == [previous, token]
            for token in reachable
        ]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trips_edge_case_rows(spark, library, packed):
    texts = [
        None,
        "",
        "It's  <|endoftext|> é\n",
        "It's  <|endoftext|> é\n",
        "ab" * 5000,
        TextGenerator(9).text(60_000),
    ]
    docs = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'stale' AS n_tokens"
    )
    encoded = encode_texts(
        docs, default_tokenizer_file(), packed=packed, with_decoded=True
    )
    assert "Exchange" not in get_executed_plan(encoded)
    assert_extra_columns_preserved(
        rows := decode_tokens(encoded.drop("text"), default_tokenizer_file()).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.text, row.decoded) == (
            len(ids),
            text or "",
            text or "",
        )


def test_invalid_input_handling_matches_reference(spark, library):
    # The token IDs and UTF-8 bytes are intentionally invalid.
    rng = random.Random(1)
    id_lists = [[rng.randrange(256) for _ in range(6)] for _ in range(300)] + [
        [50256, 99999, 64]
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -5, 64]]], "token_ids array<long>"
    )
    decoded = [
        row.text
        for row in decode_tokens(
            tokens_df.coalesce(1), default_tokenizer_file()
        ).collect()
    ]
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        encode_texts(invalid_df, default_tokenizer_file(), with_decoded=True)
        .first()
        .decoded
        == "a\ufffdb"
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            documents(spark, []),
            str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json")),
        )
