import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from spillgate.llm.hamming_trie import find_hamming_pairs
from spillgate.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    generate_texts_with_duplicates,
    split_words,
)
from tests.support import collect_tuples


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


@pytest.mark.parametrize(
    ("bits", "task_rows"), [(0, 1000), (2, 12), (5, 40), (9, 1000)]
)
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, bits, task_rows
):
    rng = random.Random(14)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, bits + 1)))
        )
    values = sorted({to_signed_int64(value) for value in values})
    pairs_df = find_hamming_pairs(
        spark.createDataFrame([(value,) for value in values], "fingerprint long"),
        bits,
        task_rows,
    )
    assert collect_tuples(pairs_df) == [
        pair for pair in combinations(values, 2) if hamming_distance(*pair) <= bits
    ]


def test_groups_are_connected_components_of_near_duplicate_pairs(spark):
    texts = assign_doc_ids(
        [
            *generate_texts_with_duplicates(seed=15, originals=80, edits=2),
            "One TWO Éa",
            "one two Éa",
            "one two éa",
        ]
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    assert any(
        fingerprints[doc_id] != fingerprints[min(group)]
        for doc_id, group in groups.items()
    )
    expected = {
        doc_id: (doc_id, fingerprints[doc_id], min(group))
        for doc_id, group in groups.items()
    }
    assert (
        collect_by_id(near_duplicate_groups(make_documents_df(spark, texts.items())))
        == expected
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A  b c"),
        (4, None),
        (5, " "),
        (6, "other"),
        (None, "a b c"),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert collect_tuples(deduped_df) == collect_tuples(
        make_documents_df(spark, [rows[i] for i in (0, 3, 5, 6)])
    )
