"""Tests for the quality classifier. The low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelwise.llm import quality, queries
from reelwise.llm.corpus import read_table
from reelwise.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def to_noisy_uppercase(text):
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 50) if doc_id % 2 else to_noisy_uppercase(random_text(rng, 50))
        for doc_id in range(40)
    ]
    return documents(spark, texts), make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(*corpus)


def test_score_is_softmax_of_per_document_mean_embedding(spark, model):
    texts = [*EDGE_CASE_TEXTS, "abc def", "ABC!! DEF!!"]
    rows = collect_by_id(score_quality(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        mean_embeddings = [
            model.embeddings[buckets].mean(axis=0)
            for buckets, _ in model.subwords.of(pa.array([text or ""]))
        ]
        exp_logits = np.exp(
            model.output @ np.mean(mean_embeddings, axis=0, dtype=float)
        )
        assert rows[doc_id].score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-4
        )


def test_filter_scores_long_texts_in_full_and_preserves_other_columns(spark, model):
    clean_text = random_text(random.Random(2), 40_000)
    rows = [(None, clean_text + to_noisy_uppercase(clean_text) * 4, 0.9)] + [
        (1, to_noisy_uppercase(clean_text) + clean_text * 4, 0.1)
    ] * 2
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, score double", rows)
    )
    filtered_rows = drop_low_quality(docs, model).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [(1, 0.1)] * 2
    assert_clashing_columns_preserved(filtered_rows)


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, corpus, model
):
    docs, labels = corpus
    noisy_labels = labels.union(labels).union(
        make_df(spark, LABELS_SCHEMA, [(None, 1), (0, None), (1, 7), (999, 0)])
    )
    retrained_model = train_quality_model(
        with_clashing_columns(docs.union(docs).repartition(5)), noisy_labels
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(corpus):
    assert (
        quality._sample_training_docs(*corpus, TrainingConfig(sample_rows=7)).count()
        == 7
    )
    assert (
        quality._sample_training_docs(*corpus, TrainingConfig(sample_bytes=1)).count()
        == 1
    )


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = train_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert {
        row.score
        for row in score_quality(
            documents(spark, EDGE_CASE_TEXTS), untrained_model
        ).collect()
    } == {0.5}
    assert drop_low_quality(documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy(spark, medium_sample):
    labels = read_table(spark, medium_sample, "labels")
    rows = queries.quality_scores(spark, medium_sample).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )
