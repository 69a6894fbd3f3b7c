"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, mask and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains the tables `documents`, `labels` and `benchmark`. Each stage's output is written as
Parquet under OUTPUT_DIR and read back by the next, so a failure loses at most one stage: rerunning
the same command resumes after the last completed stage.

All stages except the last preserve their input columns, including extra ones. Every stage processes
full texts, tolerates nulls in any column, and returns an empty table for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import quality
from reelwise.llm.corpus import read_table, tokenizer_path
from reelwise.llm.decontamination import drop_contaminated
from reelwise.llm.near_duplicates import drop_near_duplicates
from reelwise.llm.personal_data import mask_personal_data
from reelwise.llm.pieces import sample_segmentations
from reelwise.llm.queries import PIECE_MODEL
from reelwise.scratch import cleaning_up, new_scratch_folder
from reelwise.session import build_session
from reelwise.storage.folders import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels. Null text is treated as empty."""
    labels = read_table(spark, sf_dir, "labels").filter(~quality.is_held_out())
    return quality.drop_low_quality(
        docs,
        quality.train_quality_model(read_table(spark, sf_dir, "documents"), labels),
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (0.8 similarity threshold) and all texts without words."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for modified texts. No rows are dropped."""
    return mask_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled `segmentations`, verified by round-trip decoding. No rows are dropped."""
    return sample_segmentations(docs, tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents` and return the output of the last stage.

    Stages already completed in `output_dir` are skipped, so use a separate directory for each
    corpus. It defaults to a new directory under the session's shared scratch directory.
    """
    output = Folder(spark, output_dir or new_scratch_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.has(name):
            staging_dir = f"_{name}-{uuid.uuid4().hex}"
            with cleaning_up():
                stage(spark, docs, sf_dir).write.parquet(f"{output.uri}/{staging_dir}")
            output.rename(staging_dir, name)
        docs = spark.read.parquet(f"{output.uri}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    spark = build_session()
    run(spark, arguments.data_dir, arguments.output_dir)
    for name, _ in STAGES:
        print(
            f"{name}: {spark.read.parquet(f'{arguments.output_dir}/{name}').count()} documents"
        )


if __name__ == "__main__":
    main()
