import hashlib
import os
import random
import re

from reelwise.llm import decontamination, queries
from reelwise.llm.corpus import read_table
from reelwise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, ngram_size):
    """Yield the word count, matched word count and matching benchmark item ids for each text."""
    ngram_index = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id)
            )
    for words in map(words_of, texts):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[words[start : start + length]]
        yield len(words), len(matched_positions), sorted(matched_item_ids)


def random_small_vocab_text(rng, word_limit):
    return "".join(
        rng.choice("aAbéÉ7") + rng.choice(" ,_\n")
        for _ in range(rng.randrange(word_limit))
    )


def test_finds_longest_matches_and_their_offsets(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 300)
    rng = random.Random(2)
    texts = [random_small_vocab_text(rng, 40) for _ in range(40)]
    items = [random_small_vocab_text(rng, 15) for _ in range(6)]
    suffixes = [
        (doc_id, offset, words[offset:])
        for doc_id, words in enumerate(map(words_of, texts))
        for offset in range(len(words))
    ]
    expected = []
    for item_id, words in enumerate(map(words_of, items)):
        for start in range(len(words)):
            best_match = min(
                (-len(os.path.commonprefix([words[start:], suffix])), doc_id, offset)
                for doc_id, offset, suffix in suffixes
            )
            expected.append((str(item_id), start, -best_match[0], *best_match[1:]))
    actual = find_longest_matches(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, enumerate(items)),
        window=1,
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_drops_contaminated_rows_regardless_of_ids_and_extra_columns(spark):
    item_text = "one two three four five six seven eight nine ten eleven"
    nine_words = item_text[:44]
    long_text = random_text(random.Random(3), 500_000) + " " + item_text[4:].upper()
    rows = [
        (None, item_text),
        (None, nine_words),
        (1, long_text),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    ).selectExpr("*", "0 AS digest")
    clean_docs = drop_contaminated(
        docs, make_df(spark, ITEMS_SCHEMA, [(None, item_text)])
    )
    assert collect_sorted_rows(clean_docs.select("doc_id", "text")) == [
        (None, nine_words),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    assert clean_docs.columns == docs.columns
    assert_clashing_columns_preserved(clean_docs.collect())


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()
    assert collect_sorted_rows(
        find_contamination(documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, []))
    ) == [(0, 2, 0, 0, [], [])]


def test_benchmark_overlap_query_matches_brute_force(spark, medium_sample):
    docs, items = (
        read_table(spark, medium_sample, table).collect()
        for table in ("documents", "benchmark")
    )
    rows = collect_by_id(queries.benchmark_overlap(spark, medium_sample))
    assert any(row.contaminated for row in rows.values())
    for doc, (num_words, num_matched_words, item_ids) in zip(
        docs, brute_force_contamination([doc.text for doc in docs], items, 10)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc.doc_id][1:6] == (
            num_words,
            num_matched_words,
            len(item_ids),
            digest,
            num_matched_words > 0,
        )
