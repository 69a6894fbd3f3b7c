"""Detect benchmark contamination in a training corpus using one suffix array per corpus shard.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches
it for every suffix of every benchmark item. Document text is never shuffled; only the matches are aggregated
across shards. The benchmark is broadcast in size-bounded blocks, with one corpus scan per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A *match*
is a verbatim run of at least `window` words of an item, or all the words of a shorter item.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.names import quoted_columns, unique_column_name
from reelwise.functions.numbers import floor_div
from reelwise.llm import arrays
from reelwise.llm.batches import slice_batches, sliced_udf
from reelwise.llm.corpus import text_digest
from reelwise.llm.suffix_array import SuffixArray
from reelwise.llm.words import ASCII_NON_ALPHANUMERICS, Words, split_words
from reelwise.operators.joins import join_lookup
from reelwise.operators.ordering import with_running_total

WINDOW = 10
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_FINDINGS = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>, longest_match bigint"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Report each document's overlap with the benchmark items (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (number of matched words), `longest_match` in words,
    `spans` (start, end) of the matched words, and the distinct `item_ids` as sorted strings.

    Text is not truncated. Null or empty text has no words and matches nothing. Items with a null id
    count towards matches but are omitted from `item_ids`. Rows with the same id (including null) and
    text are deduplicated. Other columns are ignored. An empty corpus returns no rows, and an empty
    benchmark produces no matches.
    """
    aggregated = (
        _search_benchmark(docs, benchmark, window)
        .groupBy("doc_id", "digest")
        .agg(
            F.max("n_words").alias("n_words"),
            F.max("longest_match").alias("longest_match"),
            *[
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
                    name
                )
                for name in ("spans", "item_ids")
            ],
        )
    )
    return aggregated.select(
        "doc_id",
        "n_words",
        _count_covered_words("spans").alias("n_hit"),
        "longest_match",
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Drop rows whose text matches the benchmark, regardless of id. Preserves all columns and duplicate rows."""
    digest_col = unique_column_name("digest", docs)
    contaminated = (
        _search_benchmark(docs, benchmark, window)
        .filter(F.col("longest_match") > 0)
        .select(F.col("digest").alias(digest_col))
    )
    clean_docs = join_lookup(
        docs.withColumn(digest_col, text_digest()),
        contaminated.distinct(),
        digest_col,
        "left_anti",
    )
    return clean_docs.select(quoted_columns(docs))


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the longest corpus match and its location for each item position where a match starts.

    Returns `item_id` (as a string), `item_start`, `length`, `doc_id` and `doc_start`. Lengths and zero-based
    offsets are in words. Ties are broken by smallest `doc_id` (nulls first), then by earliest offset.
    """

    def search_shards(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in slice_batches(batches, SHARD_BYTES):
                yield _locate_longest_matches(
                    shard.sort_by("doc_id", null_placement="at_start"), block, window
                )

        schema = "item_id string, item_start bigint, length bigint, doc_id bigint, doc_start bigint"
        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            search_partition, schema
        )

    matches = reduce(DataFrame.union, map(search_shards, _blocks(benchmark)))
    best_match = F.min(
        F.struct(-F.col("length"), "length", "doc_id", "doc_start")
    ).alias("best")
    return (
        matches.groupBy("item_id", "item_start")
        .agg(best_match)
        .select("item_id", "item_start", "best.length", "best.doc_id", "best.doc_start")
    )


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast item ids and words in blocks that exceed BENCHMARK_BLOCK_BYTES by at most one item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("bigint")
    items = with_running_total(items, ["item_id", "text"], item_bytes, "total")
    block_col = floor_div(F.col("total") - 1, BENCHMARK_BLOCK_BYTES)
    for (block_id,) in items.select(block_col).distinct().collect() or [(0,)]:
        table = items.filter(block_col == block_id).toArrow()
        words = split_words(table["text"].combine_chunks(), ASCII_NON_ALPHANUMERICS)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (table["item_id"].combine_chunks(), vars(words))
        )


def _search_benchmark(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return one match summary row per document and benchmark block."""

    def search_shards(block: Broadcast) -> DataFrame:
        summarize_udf = sliced_udf(
            lambda texts: _summarize_matches(texts, block, window),
            _FINDINGS,
            SHARD_BYTES,
        )
        summaries = docs.select(
            "doc_id",
            text_digest().alias("digest"),
            summarize_udf("text").alias("found"),
        )
        return summaries.select("doc_id", "digest", "found.*")

    return reduce(DataFrame.union, map(search_shards, _blocks(benchmark)))


def _iter_matches(
    shard: SuffixArray, items: Words, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the results of `SuffixArray.search`, filtered to runs that meet the minimum match length."""
    item_lengths = np.diff(items.offsets)[arrays.parent_indices(items.offsets)]
    for length, suffixes, low, high in shard.search(items):
        is_match = length >= np.minimum(window, item_lengths[suffixes])
        yield length, suffixes[is_match], low[is_match], high[is_match]


def _summarize_matches(texts: pa.Array, block: Broadcast, window: int) -> pa.Array:
    item_ids = block.value[0]
    items = Words(**block.value[1])
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    shard = SuffixArray(words)
    item_indices = arrays.parent_indices(items.offsets)
    match_lengths = np.zeros(len(shard.order), np.int64)
    items_by_doc = [set() for _ in range(len(texts))]
    for length, suffixes, low, high in _iter_matches(shard, items, window):
        # Ranges for a given match length are identical or disjoint, so deduplicating visits each position once.
        _, unique_indices = np.unique(low, return_index=True)
        match_lengths[
            shard.order[
                arrays.concat_ranges(low[unique_indices], (high - low)[unique_indices])
            ]
        ] = length
        if length <= window:
            for item_index, start, stop in set(zip(item_indices[suffixes], low, high)):
                for doc_index in np.unique(shard.text_at[shard.order[start:stop]]):
                    items_by_doc[doc_index].add(item_index)

    positions = np.flatnonzero(match_lengths)
    starts, ends = arrays.merge_spans(positions, positions + match_lengths[positions])
    doc_offsets = shard.offsets[shard.text_at[starts]]
    matched_ids = [
        item_ids.take(list(indices)).drop_null().to_pylist() if indices else []
        for indices in items_by_doc
    ]
    spans = arrays.build_struct_array(
        start=starts - doc_offsets, end=ends - doc_offsets
    )
    return arrays.build_struct_array(
        n_words=np.diff(words.offsets),
        spans=arrays.build_list_array(spans, np.searchsorted(starts, shard.offsets)),
        item_ids=pa.array(matched_ids, pa.list_(pa.string())),
        longest_match=np.maximum.reduceat(match_lengths, shard.offsets[:-1]),
    )


def _locate_longest_matches(
    docs: pa.RecordBatch, block: Broadcast, window: int
) -> pa.RecordBatch:
    item_ids = block.value[0]
    items = Words(**block.value[1])
    shard = SuffixArray(split_words(docs["text"], ASCII_NON_ALPHANUMERICS))
    lengths, lows, highs = np.zeros((3, len(items.ids)), np.int64)
    for length, suffixes, low, high in _iter_matches(shard, items, window):
        lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high

    suffixes = np.flatnonzero(lengths)
    positions = np.array(
        [shard.order[lows[suffix] : highs[suffix]].min() for suffix in suffixes],
        np.int64,
    )
    item_indices = arrays.parent_indices(items.offsets)[suffixes]
    doc_indices = shard.text_at[positions]
    return pa.record_batch(
        {
            "item_id": item_ids.take(item_indices),
            "item_start": suffixes - items.offsets[item_indices],
            "length": lengths[suffixes],
            "doc_id": docs["doc_id"].take(doc_indices),
            "doc_start": positions - shard.offsets[doc_indices],
        }
    )


def _count_covered_words(spans: str) -> Column:
    """Count the words covered by sorted spans. Spans from different benchmark blocks may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        word_count = acc.words + max_end - F.greatest(acc.reach, span.start)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    ).words
