"""Exact substring deduplication using a suffix array built in Spark by prefix doubling.

A byte is *repeated* if it lies in a window of `min_bytes` bytes that also occurs at another position.
Sorting one suffix per byte would shuffle the corpus dozens of times over, so only suffixes at
content-defined anchors (about one in `min_bytes / 6`) are sorted. Identical passages share anchors.

1. Rank each anchor's suffix by its first phrase.
2. Pair each suffix's rank with the rank 1, 2, 4, ... phrases ahead, then sort and rerank the pairs.
   A suffix is dropped once its rank is unique or its sorted prefix reaches `min_bytes`.
   A suffix that is still tied at that length is a confirmed repeat.
3. Repeats rarely start or end at an anchor, so compare windows that extend beyond the confirmed
   spans byte by byte with the windows of all suffixes that have the same initial rank.

Every sort key includes the position to avoid skew, even if a passage occurs in a third of all documents.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.names import quoted_columns, unique_column_name
from reelwise.llm import arrays
from reelwise.llm.batches import slice_batches, sliced_udf, rebatch_by_key
from reelwise.llm.corpus import text_bytes
from reelwise.llm.phrases import PhraseParser
from reelwise.llm.repeat_edges import find_repeated_windows
from reelwise.operators.joins import join_lookup, semi_join
from reelwise.scratch import materialize_as_parquet

MIN_BYTES = 200

_PHRASES_SCHEMA = (
    "doc bigint, fingerprint bigint, start int, length int, lead int, windows int"
)
_DOC_STRIDE = 2**32

Batches = Iterator[pa.RecordBatch]


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add `repeats`, the maximal repeated spans (start, end) in UTF-8 bytes, and `kept_bytes`, the remaining bytes.

    All occurrences count, including overlapping ones and those within a single document, but spans
    never cross documents. Null, empty and short texts have no spans. Duplicate rows count as repeats.
    All rows are preserved, even with null or duplicate ids, and empty input gives empty output. Existing
    columns with either name are replaced. A task needs memory of about 40 times the longest text.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    docs, doc_key, key_col = (
        docs.drop("repeats", "kept_bytes"),
        _document_key(docs),
        unique_column_name("doc", docs),
    )
    texts = docs.select(doc_key.alias("doc"), text_bytes().alias("text")).filter(
        F.length("text") >= min_bytes
    )
    spans = _find_repeated_spans(texts, PhraseParser(min_bytes)).groupBy(
        F.col("doc").alias(key_col)
    )
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")
    )

    annotated = join_lookup(docs.withColumn(key_col, doc_key), spans, key_col, "left")
    annotated = annotated.select(
        *quoted_columns(docs), F.coalesce("repeats", F.array()).alias("repeats")
    )
    return annotated.withColumn(
        "kept_bytes", sliced_udf(_remove_spans, "binary")("text", "repeats")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the `find_repeats` spans from `text`, including partially covered characters. Nulls are preserved."""

    def strip_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        cleaned = []
        for text, spans in zip(
            texts.cast(pa.large_binary()).to_pylist(), repeats.to_pylist()
        ):
            gaps = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), None],
            )
            cleaned.append(
                None
                if text is None
                else "".join(text[a:b].decode(errors="ignore") for a, b in gaps)
            )
        return pa.array(cleaned, pa.string())

    annotated = find_repeats(docs, min_bytes)
    return annotated.withColumn(
        "text", sliced_udf(strip_repeats, "string")("text", "repeats")
    ).drop("kept_bytes")


def _document_key(docs: DataFrame) -> Column:
    """Return a numeric document key: `doc_id`, or a hash of id and text if any id is null or duplicated."""
    has_unique_ids = docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]
    return (
        F.col("doc_id").cast("bigint")
        if has_unique_ids
        else F.xxhash64("doc_id", "text")
    )


def _find_repeated_spans(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    phrases = texts.mapInArrow(
        lambda batches: map(parser.cut, slice_batches(batches)), _PHRASES_SCHEMA
    )
    phrases = phrases.withColumnRenamed("fingerprint", "rank")
    tied = _rerank(phrases.withColumn("next_rank", F.lit(0).cast("bigint")))
    confirmed_spans = reduce(DataFrame.union, _run_prefix_doubling(tied, parser))

    anchors = tied.filter(F.col("windows") > 0)
    span_start = F.col("start") - F.col("lead")
    span_end = span_start + F.col("windows") - 1 + parser.window
    candidate_spans = anchors.select(
        "doc", span_start.alias("start"), span_end.alias("end"), "rank"
    )
    merged = materialize_as_parquet(
        _merge_document_spans(
            confirmed_spans.unionByName(candidate_spans, allowMissingColumns=True)
        )
    )

    unresolved = materialize_as_parquet(
        semi_join(anchors, merged.filter(F.col("rank").isNotNull()), "rank")
    )
    spans = merged.filter(F.col("rank").isNull())
    return _merge_document_spans(
        spans.unionByName(
            find_repeated_windows(unresolved, texts, parser), allowMissingColumns=True
        )
    )


def _run_prefix_doubling(
    ranked: DataFrame, parser: PhraseParser
) -> Iterator[DataFrame]:
    """Yield, for each doubling iteration, the spans of suffixes that reach the minimum length while still tied."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    end = F.col("start") + F.col("length")
    is_short = F.col("length") < parser.window
    for iteration in count():
        yield ranked.filter(F.col("tied") & ~is_short).select(
            "doc", "start", end.alias("end")
        )
        if ranked.filter(is_short).isEmpty():
            return
        lead_cols = {
            f"next_{name}": F.lead(name, 2**iteration).over(doc_window)
            for name in ("rank", "start", "length")
        }
        # If the lead row is not contiguous, part of the doubled prefix has already been dropped.
        pairs = ranked.withColumns(lead_cols).filter(
            is_short & (F.col("next_start") == end - parser.gram)
        )
        combined_length = F.col("length") + F.col("next_length") - parser.gram
        ranked = _rerank(
            pairs.select(
                "doc", "start", combined_length.alias("length"), "rank", "next_rank"
            )
        )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort by (`rank`, `next_rank`), drop unique pairs, and rank each tied group by the position of its first row.

    A group at a batch boundary may continue in another batch, so it is kept even with a single row. Its
    rank is a negative hash of its pair, which is consistent across batches. `tied` marks confirmed ties.
    """
    output_schema = pairs.drop("next_rank").withColumn("tied", F.lit(True)).schema
    passthrough_cols = [
        name for name in output_schema.names if name not in ("rank", "tied")
    ]

    def rank_ties(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            first, second = (
                batch[name].to_numpy().view(np.uint64) for name in ("rank", "next_rank")
            )
            run_starts = np.flatnonzero(arrays.run_start_mask(first, second))
            sizes = np.diff(run_starts, append=len(batch))
            ranks = batch["place"].to_numpy()[run_starts]
            boundary_starts = run_starts[[0, -1]]
            ranks[[0, -1]] = ~(
                arrays.mix64(
                    arrays.mix64(first[boundary_starts]) + second[boundary_starts]
                )
                >> 1
            ).view(np.int64)
            rank = np.repeat(ranks, sizes)
            tied = np.repeat(sizes > 1, sizes)
            ranked_batch = pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | {"rank": rank, "tied": tied}
            )
            yield ranked_batch.select(output_schema.names).filter(
                pa.array(tied | (rank < 0))
            )

    sorted_pairs = pairs.orderBy("rank", "next_rank", "doc", "start").withColumn(
        "place", F.monotonically_increasing_id()
    )
    return materialize_as_parquet(
        sorted_pairs.mapInArrow(rank_ties, output_schema.toNullable())
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's confirmed spans (null `rank`) and keep the candidate spans they do not fully cover."""

    def merge_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "doc"):
            doc_keys, doc_idx = np.unique(batch["doc"].to_numpy(), return_inverse=True)
            start, end = (
                doc_idx * _DOC_STRIDE + batch[name].to_numpy()
                for name in ("start", "end")
            )
            is_confirmed = np.asarray(batch["rank"].is_null())
            starts, ends = arrays.merge_spans(start[is_confirmed], end[is_confirmed])
            confirmed_end = np.append(-1, ends)[np.searchsorted(starts, start, "right")]
            yield batch.filter(pa.array(confirmed_end < end))
            merged = [
                doc_keys[starts // _DOC_STRIDE],
                starts % _DOC_STRIDE,
                ends % _DOC_STRIDE,
                pa.nulls(len(starts)),
            ]
            yield pa.record_batch(merged, names=batch.schema.names).cast(batch.schema)

    by_doc = (
        spans.select("doc", "start", "end", "rank")
        .repartition("doc")
        .sortWithinPartitions("doc")
    )
    return by_doc.mapInArrow(
        merge_partition, "doc bigint, start int, end int, rank bigint"
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    (data, offsets), (spans, span_offsets) = arrays.flatten_bytes(
        texts
    ), arrays.flatten_lists(repeats)
    start, end = (field.to_numpy() for field in spans.flatten())
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        arrays.concat_ranges(
            offsets[arrays.parent_indices(span_offsets)] + start, end - start
        )
    ] = False
    return arrays.to_binary_array(
        data[keep_mask], offsets - arrays.lengths_to_offsets(end - start)[span_offsets]
    ).cast(pa.binary())
