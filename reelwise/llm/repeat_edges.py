"""Find exact repeat boundaries by comparing the windows around equal-rank anchors byte by byte.

Anchors of equal rank start with the same gram, so only the surrounding bytes (`margins`) are compared.
An anchor's window at index `shift` is a slice of its margins starting at `shift`, and can only match
a window that starts the same distance, `lead - shift`, before its own anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm import arrays
from reelwise.llm.batches import slice_batches, rebatch_by_key
from reelwise.llm.phrases import PhraseParser
from reelwise.operators.joins import Lookup, join_lookup, semi_join
from reelwise.scratch import materialize_as_parquet

# Ranks with more anchors than this are skewed: compare their windows in a Spark aggregation, not in a single task.
ANCHORS_PER_TASK = 50_000

_MARGINS_SCHEMA = (
    "doc bigint, rank bigint, start int, lead int, windows int, margins binary"
)


def find_repeated_windows(
    anchors: DataFrame, texts: DataFrame, phrasing: PhraseParser
) -> DataFrame:
    """Return the span (`doc`, `start`, `end`) covering each anchor's duplicate windows, which always overlap."""
    skewed_ranks = Lookup(
        anchors.groupBy("rank")
        .count()
        .filter(F.col("count") > ANCHORS_PER_TASK)
        .select("rank")
    )
    regular_anchors = _with_margins(
        skewed_ranks.join(anchors, "rank", "left_anti"), texts, phrasing
    )
    by_rank = regular_anchors.repartition("rank").sortWithinPartitions("rank")
    spans = by_rank.mapInArrow(
        partial(_compare_in_task, phrasing), "doc bigint, start int, end int"
    )
    if skewed_ranks.rows.isEmpty():
        return spans
    skewed_anchors = _with_margins(
        skewed_ranks.join(anchors, "rank", "left_semi"), texts, phrasing
    )
    return spans.union(_compare_in_spark(skewed_anchors, phrasing))


def _with_margins(
    anchors: DataFrame, texts: DataFrame, phrasing: PhraseParser
) -> DataFrame:
    # Duplicate rows share a `doc` key, so each one joins to the same deduplicated set of anchors.
    doc_anchors = anchors.groupBy("doc").agg(
        F.collect_set(F.struct("rank", "start", "lead", "windows")).alias("anchors")
    )
    return (
        semi_join(texts, anchors, "doc")
        .join(doc_anchors, "doc")
        .mapInArrow(partial(_extract_margins, phrasing), _MARGINS_SCHEMA)
    )


def _extract_margins(
    phrasing: PhraseParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor with its margins, setting `start` to the start of its first window."""
    for docs in slice_batches(batches):
        data, offsets = arrays.flatten_bytes(docs["text"])
        anchors, anchor_offsets = arrays.flatten_lists(docs["anchors"])
        rank, start, lead, windows = (field.to_numpy() for field in anchors.flatten())
        doc_idx = arrays.parent_indices(anchor_offsets)

        anchor_pos = offsets[doc_idx] + start
        size = windows - 1 + phrasing.window - phrasing.gram
        starts = np.column_stack([anchor_pos - lead, anchor_pos + phrasing.gram])
        lengths = np.column_stack([lead, size - lead])
        margins = arrays.to_binary_array(
            data[arrays.concat_ranges(starts.ravel(), lengths.ravel())],
            arrays.lengths_to_offsets(size),
        )
        columns = [
            docs["doc"].take(doc_idx),
            rank,
            start - lead,
            lead,
            windows,
            margins.cast(pa.binary()),
        ]
        yield pa.record_batch(
            columns, names=["doc", "rank", "start", "lead", "windows", "margins"]
        )


def _compare_in_task(
    phrasing: PhraseParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "rank"):
        data, offsets = arrays.flatten_bytes(batch["margins"])
        contents = sliding_window_view(data, phrasing.window - phrasing.gram)
        rank, start, lead, windows = (
            batch[name].to_numpy() for name in ("rank", "start", "lead", "windows")
        )
        min_shift = windows.copy()
        max_shift = np.full(len(batch), -1, np.int32)
        for distance in range(phrasing.reach):
            shift = lead - distance
            rows = np.flatnonzero((shift >= 0) & (shift < windows))
            keys = np.hstack(
                [rank[rows, None].view(np.uint8), contents[offsets[rows] + shift[rows]]]
            )
            rows = rows[_duplicate_row_mask(keys)]
            min_shift[rows], max_shift[rows] = shift[rows], np.maximum(
                max_shift[rows], shift[rows]
            )
        spans = {
            "doc": batch["doc"],
            "start": start + min_shift,
            "end": start + max_shift + phrasing.window,
        }
        yield pa.record_batch(spans).filter(pa.array(max_shift >= 0))


def _duplicate_row_mask(rows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that occur more than once in a byte matrix."""
    codes = (
        arrays.to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        .dictionary_encode()
        .indices
    )
    return np.bincount(codes)[codes] > 1


def _compare_in_spark(anchors: DataFrame, phrasing: PhraseParser) -> DataFrame:
    """Find duplicate windows, pre-aggregating anchors by `shape` (identical margins) so each is exploded only once."""
    anchors = materialize_as_parquet(
        anchors.select(
            "doc",
            "start",
            F.struct("rank", "lead", "windows", "margins").alias("shape"),
        )
    )
    shape, shift = F.col("shape"), F.col("shift")
    windows = (
        anchors.groupBy("shape")
        .count()
        .withColumn("shift", F.explode(F.sequence(F.lit(0), shape.windows - 1)))
    )
    content = F.substring(shape.margins, shift + 1, phrasing.window - phrasing.gram)
    windows = windows.withColumn(
        "content", F.struct(shape.rank, shape.lead - shift, content)
    )

    duplicates = (
        windows.groupBy("content")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > 1)
    )
    shifts = semi_join(windows, duplicates, "content").groupBy("shape")
    shifts = shifts.agg(F.min("shift").alias("first"), F.max("shift").alias("last"))
    start = F.col("start") + F.col("first")
    end = F.col("start") + F.col("last") + phrasing.window
    return join_lookup(anchors, shifts, "shape").select("doc", start, end)
