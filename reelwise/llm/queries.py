"""Queries that run each text operator over a full corpus table. Each takes `(spark, data_dir)`.

When an operator returns texts or spans, its query summarises them as counts and digests so that
runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm import quality
from reelwise.llm.corpus import read_table, text_bytes, tokenizer_path
from reelwise.llm.decontamination import find_contamination
from reelwise.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from reelwise.llm.neighbours import VectorIndex
from reelwise.llm.personal_data import find_personal_data
from reelwise.llm.pieces import sample_segmentations
from reelwise.llm.repeats import find_repeats
from reelwise.llm.sharding import assign_shards
from reelwise.llm.site_templates import extract_main_text
from reelwise.llm.token_files import TokenFiles
from reelwise.scratch import new_scratch_folder

BASE_KINDS = ("email", "ip", "card", "phone")
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY, END_ID = "byte_bpe_50k.json", 2
QUERY_SPACING, NEIGHBOURS = 50, 5
SHARDS = 8


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest for the four base kinds, plus the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("personal_data")).alias("spans"),
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to three distinct SentencePiece segmentations per document, with scores and a round-trip flag."""
    sampled = sample_segmentations(
        read_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    # The arrays are never empty. With a non-outer explode, Spark would run the sampling UDF again to check that.
    ranked = sampled.select(
        "doc_id", F.posexplode_outer("segmentations").alias("before", "sample")
    )
    return ranked.select("doc_id", (F.col("before") + 1).alias("rank"), "sample.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read back each document's offset, token count and checksum."""
    files = TokenFiles(spark, new_scratch_folder(spark, "tokens"))
    files.write(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(BYTE_VOCABULARY),
        END_ID,
    )
    return files.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the holdout set's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, labels.filter(~quality.is_held_out()))
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and count its site template (boilerplate) blocks."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_template_blocks",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep per group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(similarity=0.85)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle into eight shards of equal row count."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(doc_stats, SHARDS).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings and hash the remaining bytes."""
    n_bytes = F.length(text_bytes()).cast("bigint")
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
