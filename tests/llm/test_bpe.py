import os
import random
from array import array
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from spillgate.llm import bpe
from spillgate.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    make_documents_df,
    assign_doc_ids,
    prose,
    generate_texts_with_duplicates,
)
from tests.support import collect_tuples

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \t\n'sa1.!&Σİ😀字\u00a0\u0301\u2003\x1c\x85\x00",
    "  ",
    "'ll",
    "tion",
    "THE",
    "<|endoftext|>",
    "e\u0301",
    "\u1100\u1161",
]


@cache
def load(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


def reference_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
    ),
    bits=st.integers(1, 4),
)
def test_joined_chunks_match_full_text_token_ids(name, parts, bits):
    tokenizer, reference = load(name)
    text = "".join(parts)
    [chunks] = bpe.split_into_chunks(pa.array([text]), bits)
    [ids] = bpe.join_chunks(
        tokenizer, [chunks], dict(zip(chunks, tokenizer.encode(chunks)))
    )
    assert array("I", ids).tolist() == reference_token_ids(reference, text)


def test_shared_passage_has_same_chunks_at_any_offset():
    rng = random.Random(6)
    passage = prose(rng, 2000)
    chunks, shifted_chunks = bpe.split_into_chunks(
        pa.array([passage, f"{prose(rng, 33)} {passage} end"]), 7
    )
    assert b"".join(chunks) == passage.encode()
    assert len(chunks) > 30 and set(chunks[2:-1]) <= set(shifted_chunks)


def test_encode_and_decode_match_reference_tokenizer(spark):
    tokenizer, reference = load(VOCABULARIES[0])
    rows = list(assign_doc_ids(generate_texts_with_duplicates(seed=7)).items())
    rows += [
        *rows[:9],
        (None, rows[9][1]),
        (rows[10][0], "the same id with <|endoftext|> another text"),
    ]
    encoded_df = bpe.encode(
        make_documents_df(spark, rows), tokenizer, chunk_bits=6, with_decoded=True
    )

    expected_ids = [
        (doc_id, reference_token_ids(reference, text)) for doc_id, text in rows
    ]
    expected = [
        (key, len(ids), array("I", ids).tobytes(), reference.decode(ids, False))
        for key, ids in expected_ids
    ]
    assert sorted(collect_tuples(encoded_df), key=repr) == sorted(expected, key=repr)
    assert sorted(
        collect_tuples(bpe.decode(encoded_df, tokenizer)), key=repr
    ) == sorted(((row[0], row[3]) for row in expected), key=repr)


def test_text_shared_across_documents_is_encoded_once(spark):
    encoded_length = spark.sparkContext.accumulator(0)

    class CountingTokenizer(Tokenizer):
        def encode(self, texts):
            encoded_length.add(sum(map(len, texts)))
            return super().encode(texts)

    text = prose(random.Random(8), 30_000)
    tokenizer = CountingTokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARIES[0])
    )
    docs_df = make_documents_df(
        spark, [(doc_id, f"{doc_id} {text}") for doc_id in range(10)]
    ).repartition(10)
    assert len(bpe.encode(docs_df, tokenizer, chunk_bits=12).collect()) == 10
    assert encoded_length.value < 1.7 * len(text)
