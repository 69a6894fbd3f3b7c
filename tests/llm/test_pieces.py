import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from reelwise.llm import pieces, queries
from reelwise.llm.corpus import read_table, tokenizer_path
from reelwise.llm.piece_vocabulary import PieceVocabulary
from reelwise.llm.pieces import decode_pieces, sample_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


def segmentation_probabilities(model_file, text, alpha):
    """Return the probability of every segmentation of a text that needs no byte fallback."""
    model = SentencePieceProcessor(model_file=model_file)
    log_probs = PieceVocabulary(model_file).log_probs

    def list_segmentations(remaining):
        prefixes = (
            (model.piece_to_id(remaining[:size]), remaining[size:])
            for size in range(1, len(remaining) + 1)
        )
        return (
            [
                (piece_id, *suffix_ids)
                for piece_id, suffix in prefixes
                if piece_id
                for suffix_ids in list_segmentations(suffix)
            ]
            if remaining
            else [()]
        )

    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in list_segmentations(model.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_k_returns_every_segmentation_once_with_its_probability(
    spark, model_file
):
    expected = segmentation_probabilities(model_file, "the  cat", 0.5)
    samples = (
        sample_segmentations(documents(spark, ["the  cat"]), model_file, k=500)
        .first()
        .segmentations
    )
    assert len(samples) == len(expected) > 50
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)
    assert all(sample.log_inclusion == 0 for sample in samples)
    assert (np.diff([sample.perturbed for sample in samples]) < 0).all()


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, model_file):
    probs = segmentation_probabilities(model_file, "to be", 0.1)
    trials = 12_000
    sampled_df = sample_segmentations(
        documents(spark, ["to be"] * trials), model_file, k=3, alpha=0.1
    )
    draws = [row.segmentations for row in sampled_df.collect()]
    first_counts, second_counts = (
        Counter(tuple(samples[rank].ids) for samples in draws) for rank in (0, 1)
    )
    weighted_counts = Counter()
    for sample in (sample for samples in draws for sample in samples):
        weighted_counts[tuple(sample.ids)] += math.exp(
            sample.log_prob - sample.log_inclusion
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        observed = (
            np.array([first_counts[ids], second_counts[ids], weighted_counts[ids]])
            / trials
        )
        assert observed == pytest.approx([prob, second_draw_prob, prob], abs=0.015)


def test_samples_depend_on_key_and_seed_not_batching(spark, model_file):
    rng = random.Random(1)
    docs = documents(spark, [random_text(rng, 200) for _ in range(12)])
    single_partition_rows = collect_sorted_rows(
        sample_segmentations(docs.coalesce(1), model_file)
    )
    assert single_partition_rows == collect_sorted_rows(
        sample_segmentations(docs, model_file)
    )
    assert single_partition_rows != collect_sorted_rows(
        sample_segmentations(docs, model_file, seed=1)
    )


def test_edge_case_and_very_long_texts_round_trip(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces \r\n",
        "<s>𒀀",
        "0123456789" * 90 + " at last",
        random_text(random.Random(2), 450_000),
    ]
    sampled_df = sample_segmentations(documents(spark, texts), model_file).selectExpr(
        "doc_id", "inline(segmentations)"
    )
    rows = sampled_df.select(
        "doc_id", "lossless", decode_pieces("ids", model_file)
    ).collect()
    assert all(
        lossless and decoded == (texts[doc_id] or "")
        for doc_id, lossless, decoded in rows
    )
    sample_counts = Counter(row.doc_id for row in rows)
    assert (sample_counts[0], sample_counts[1], sample_counts[len(texts) - 2]) == (
        1,
        1,
        3,
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, 272, 2],), ([272, None, 10**6],), ([3 + 0xFF],)],
    )
    texts = [
        text for (text,) in ids_df.select(decode_pieces("ids", model_file)).collect()
    ]
    assert texts == [None, "", "the", "the ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]


def test_handles_null_keys_duplicate_rows_lossy_texts_and_clashing_columns(
    spark, model_file
):
    docs = make_df(
        spark,
        "doc_id bigint, text string, segmentations int",
        [(None, "a space▁mark", 0)] * 2,
    )
    first, second = sample_segmentations(
        with_clashing_columns(docs), model_file
    ).collect()
    assert first == second and not first.segmentations[0].lossless
    assert_clashing_columns_preserved([first])
    assert sample_segmentations(documents(spark, []), model_file).isEmpty()


def test_query_result_decodes_with_sentencepiece(spark, small_sample, model_file):
    docs = collect_by_id(read_table(spark, small_sample, "documents"))
    model = SentencePieceProcessor(model_file=model_file)
    result = queries.sampled_pieces(spark, small_sample)
    assert physical_plan(result).count("ArrowEvalPython") == 1
    rows = result.collect()
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows) == 3 * len(docs)
    assert all(model.decode(row.ids) == docs[row.doc_id].text for row in rows)


def test_sampling_full_lattice_has_bounded_peak_memory(model_file):
    vocabulary = PieceVocabulary(model_file)
    text = "the quick brown fox jumps over a lazy dog " * 200
    texts = pa.array([text] * (pieces.TEXT_BYTES_PER_LATTICE // len(text)))
    tracemalloc.start()
    try:
        pieces._sample(
            vocabulary,
            texts,
            np.arange(len(texts), dtype=np.uint64),
            pieces.SAMPLES,
            pieces.ALPHA,
        )
        assert tracemalloc.get_traced_memory()[1] < 48 * 2**20
    finally:
        tracemalloc.stop()
