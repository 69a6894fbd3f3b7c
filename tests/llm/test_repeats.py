import hashlib
import random
import re
from collections import Counter

import pytest

from reelwise.llm import queries, repeats
from reelwise.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df


def brute_force_repeats(texts, window_size):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = b"\x01" * window_size
        spans = [match.span() for match in re.finditer(b"\x01+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, texts, window_size):
    rows = collect_by_id(repeats.find_repeats(documents(spark, texts), window_size))
    actual = [
        (list(map(tuple, rows[doc_id].repeats)), rows[doc_id].kept_bytes)
        for doc_id in range(len(texts))
    ]
    assert actual == list(brute_force_repeats(texts, window_size))


def test_repeats_just_below_and_above_length_threshold(spark):
    rng = random.Random(1)
    source = "".join(rng.choices("abcdefghijklmnop ", k=30_000))
    excerpts = [
        source[start : start + 190 + start // 500] for start in range(0, 29_000, 500)
    ]
    texts = [
        source,
        *(
            random_text(rng, rng.choice([0, 50]))
            + excerpt
            + random_text(rng, rng.choice([0, 9]))
            for excerpt in excerpts
        ),
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            *EDGE_CASE_TEXTS,
            "q" * 200,
            "r" * 201,
            "ab" * 100 + "a",
            "word " * 90,
        ],
        200,
    )


def test_finds_repeat_at_end_of_very_long_text(spark):
    rng = random.Random(2)
    suffix = random_text(rng, 60)
    assert_matches_brute_force(spark, [random_text(rng, 150_000) + suffix, suffix], 200)


def test_handles_null_and_shared_ids_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (None, "1é-shared-é"),
        (None, "2ĩ-shared-è"),
        *[(7, "twice over")] * 2,
        (7, "only once"),
        (8, None),
    ]
    docs = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    docs = docs.selectExpr("*", "1 AS doc", "1 AS repeats")
    cleaned_rows = repeats.remove_repeats(docs, 8).collect()
    assert Counter(row.text for row in cleaned_rows) == Counter(
        ["1", "2", "", "", "only once", None]
    )
    assert_clashing_columns_preserved(cleaned_rows)
    assert repeats.find_repeats(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_sample):
    docs = read_table(spark, medium_sample, "documents").collect()
    rows = collect_by_id(queries.repeated_passages(spark, medium_sample))
    for doc, (spans, remaining_bytes) in zip(
        docs, brute_force_repeats([doc.text for doc in docs], 200)
    ):
        num_bytes = len(doc.text.encode())
        assert rows[doc.doc_id][1:] == (
            num_bytes,
            num_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
