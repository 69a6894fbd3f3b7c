import random
from itertools import combinations

import numpy as np
import pytest

from reelwise.llm import queries, superminhash
from reelwise.llm.arrays import lengths_to_offsets, random_bits
from reelwise.llm.corpus import read_table
from reelwise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_near_duplicates(texts, threshold_percent):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized_texts
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            ids_to_merge = (group_ids[a], group_ids[b])
            group_ids = [
                min(ids_to_merge) if group_id in ids_to_merge else group_id
                for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def test_early_stopping_preserves_signatures():
    rng = np.random.default_rng(0)
    size = 16
    lengths = [1, 2, 7, 40, 300]
    elements = rng.integers(2**64, size=sum(lengths), dtype=np.uint64)
    offsets = lengths_to_offsets(lengths)
    for signature, members in zip(
        superminhash.compute_signatures(elements, offsets, size),
        np.split(elements, offsets[1:-1]),
    ):
        expected = [2**64] * size
        for element in members:
            permutation = list(range(size))
            for step, bits in enumerate(
                random_bits(np.array([element]), np.arange(size)).tolist()
            ):
                swap_index = step + ((bits >> 32) * (size - step) >> 32)
                permutation[step], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[step],
                )
                expected[permutation[step]] = min(
                    expected[permutation[step]], step * 2**32 + bits % 2**32
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials, size = 1_000, 192
    unions = np.random.default_rng(1).integers(
        2**64, size=(trials, 40), dtype=np.uint64
    )
    left, right = (
        superminhash.compute_signatures(
            subsets.ravel(), lengths_to_offsets([30] * trials), size
        )
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.004)
        and estimates.var() < 0.65 * 0.25 / size
    )


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = [f"w{i}" for i in range(400)]
    at_threshold = [" ".join(words[:104]), " ".join(words[:84])]
    below_threshold = [" ".join(words[110:214]), " ".join(words[110:193])]
    chain = [" ".join(words[start : start + 100]) for start in range(220, 300, 8)]
    short_texts = ["one two", "ONE\t two\n", "one two one", "É", "é", "a b", "a b"]
    long_text = random_text(random.Random(1), 120_000)
    texts = (
        at_threshold
        + below_threshold
        + chain
        + short_texts
        + EDGE_CASE_TEXTS * 2
        + [long_text, long_text + " end", long_text[:300_000]]
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_near_duplicates(texts, 80)


def test_keeps_one_document_per_group_regardless_of_ids_and_extra_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]
    docs = with_clashing_columns(make_df(spark, "doc_id int, text string", rows))
    deduplicated = drop_near_duplicates(docs.selectExpr("*", "0 AS kept"))
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (None, "a b"),
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]
    assert_clashing_columns_preserved(deduplicated.collect())
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, medium_sample):
    texts = [
        doc.text
        for doc in read_table(spark, medium_sample, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert collect_sorted_rows(
        queries.near_copies(spark, medium_sample)
    ) == brute_force_near_duplicates(texts, 85)
