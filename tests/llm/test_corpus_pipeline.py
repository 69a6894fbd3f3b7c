"""Tests for the corpus pipeline. The injected documents and email addresses are synthetic."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelwise.llm.corpus import read_table, tokenizer_path
from reelwise.llm.pieces import decode_pieces
from reelwise.llm.queries import PIECE_MODEL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_chains_stages_and_skips_completed_stages_on_rerun(
    spark, small_sample, tmp_path, monkeypatch
):
    docs, labels = (
        read_table(spark, small_sample, table) for table in ("documents", "labels")
    )
    high_quality_docs = (
        docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
        .orderBy("doc_id")
        .collect()
    )
    words = " ".join(doc.text for doc in high_quality_docs).split()[::-1]
    first, second, third = (
        " ".join(words[start : start + 300]) for start in (0, 300, 600)
    )
    benchmark_text = max(
        (row.text for row in read_table(spark, small_sample, "benchmark").collect()),
        key=len,
    )
    injected_texts = [
        first.upper().replace(" ", "!! "),
        first,
        f"{first} too",
        f"{second} {benchmark_text}",
        f"{third} jo@example.com",
    ]
    injected_docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in enumerate(injected_texts, 900)
        ],
    )
    docs.union(injected_docs).write.parquet(str(tmp_path / "documents.parquet"))
    for table in ("labels", "benchmark"):
        shutil.copy(f"{small_sample}/{table}.parquet", tmp_path)

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    retained_ids = [
        sorted(collect_by_id(df.filter("doc_id >= 900"))) for df in stage_outputs
    ]
    assert retained_ids == [
        [901, 902, 903, 904],
        [901, 903, 904],
        [901, 904],
        [901, 904],
        [901, 904],
    ]
    assert all(df.schema == docs.schema for df in stage_outputs[:-1])
    masked = collect_by_id(stage_outputs[3])
    assert masked[904].text.endswith(" <EMAIL>") and masked[904].n_chars == len(
        masked[904].text
    )
    decoded = encoded.select(
        "doc_id",
        decode_pieces(F.col("segmentations")[0].ids, tokenizer_path(PIECE_MODEL)),
    )
    assert dict(decoded.collect()) == {
        doc_id: row.text for doc_id, row in masked.items()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(masked)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, small_sample, name, stage
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "the of and, " * 30_000])
    ]
    docs = with_clashing_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, rows[-1], (None, "of the", None, None, None)],
        )
    )
    result = stage(spark, docs, small_sample)
    output_rows = result.collect()
    assert_clashing_columns_preserved(output_rows)
    assert name == "sentencepiece" or result.columns == docs.columns
    if name != "quality":
        duplicate_ids = [] if name == "near_duplicates" else [len(rows) - 1]
        assert Counter(row.doc_id for row in output_rows) == Counter(
            [None, *range(len(rows)), *duplicate_ids]
        )
    assert stage(spark, documents(spark, []), small_sample).isEmpty()
