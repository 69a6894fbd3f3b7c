"""Store a corpus as a single stream of bit-packed token ids, ordered by document id.

A token directory holds two Parquet tables, so Spark can commit it safely on any file system:

* `blocks`: one file per partition (*part*) of the stream, one row per block of whole documents. A
  block has the packed `data`, the bit width `bits`, its `offset` in the part, its `size`, its
  `doc_ids`, and `ends`, the end offset of each document within the block.
* `parts`: each part's `start` in the stream and its `size`. This table is written last.

A token's position determines its part, block and bit offset, so it can be read without unpacking others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwise.llm import arrays
from reelwise.llm.batches import slice_batches
from reelwise.llm.bit_packing import bits_for, pack, unpack
from reelwise.llm.encoder import Encoder
from reelwise.session import core_count

TEXT_BYTES_PER_PART = 128 * 2**20
IDS_PER_BLOCK = 2**15

_TEXT_BYTES_PER_CALL = 4 * 2**20
_ROW_GROUP_BYTES = 8 * 2**20
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "bits": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "ends": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token directory at `path`."""

    spark: SparkSession
    path: str

    def write(self, docs: DataFrame, tokenizer_file: str, end_id: int) -> None:
        """Tokenize each full text with a `tokenizers` vocabulary, append `end_id`, and write a new directory.

        A null or empty text produces only `end_id`. Null ids sort first, ties are broken by a hash
        of the text, and duplicate rows are preserved. Other columns are ignored, and empty input
        gives an empty stream. The texts are shuffled once and tokenized once.
        """
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        bits = bits_for(max(Encoder(definition).vocabulary_size, end_id + 1))
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        sort_keys = ("doc_id", F.xxhash64("text"))
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        cores = core_count(self.spark)
        num_partitions = cores * (total_bytes // (cores * TEXT_BYTES_PER_PART) + 1)

        sorted_texts = texts.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = sorted_texts.mapInArrow(
            partial(_encode_part, definition, end_id, bits),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{self.path}/blocks"
        )

        sizes = self._blocks().groupBy("part").agg(F.sum("size").alias("size"))
        start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        sizes.select("part", start.alias("start"), "size").write.parquet(
            f"{self.path}/parts"
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's `doc_id`, `start` in the stream, `n_tokens` and `ids`, including the end token.

        With `as_bytes`, the ids are little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
        """
        # The parts table has only one row per writer task, so it is safe to broadcast.
        blocks = self._blocks().join(F.broadcast(self._parts().drop("size")), "part")
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
        return blocks.mapInArrow(partial(_unpack_documents, as_bytes), schema)

    def read_span(self, start: int, stop: int) -> np.ndarray:
        """Read the tokens in `[start, stop)`, such as one training example. The range must fit in memory."""
        chunks = [np.zeros(0, "<u4")]
        part_filter = (F.col("start") < stop) & (F.col("start") + F.col("size") > start)
        for part in sorted(self._parts().where(part_filter).collect()):
            local_start = start - part.start
            local_stop = stop - part.start
            block_filter = (
                (F.col("part") == part.part)
                & (F.col("offset") < local_stop)
                & (F.col("offset") + F.col("size") > local_start)
            )
            for block in sorted(
                self._blocks()
                .where(block_filter)
                .select("offset", "size", "bits", "data")
                .collect()
            ):
                bounds = max(local_start - block.offset, 0), min(
                    local_stop - block.offset, block.size
                )
                chunks.append(unpack(block.data, block.bits, *bounds))
        return np.concatenate(chunks)

    def _blocks(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/blocks")

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts")


def _encode_part(
    definition: str, end_id: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for docs in slice_batches(batches, _TEXT_BYTES_PER_CALL):
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        blocks = []
        for rows in arrays.slices_by_size(offsets, IDS_PER_BLOCK):
            start = offsets[rows.start]
            stop = offsets[rows.stop]
            contents = (
                docs["doc_id"][rows].to_pylist(),
                offsets[1:][rows] - start,
                pack(ids[start:stop], bits),
            )
            blocks.append(
                dict(
                    zip(
                        _BLOCK_SCHEMA.names,
                        (
                            partition_id,
                            tokens_written + start,
                            stop - start,
                            bits,
                            *contents,
                        ),
                        strict=True,
                    )
                )
            )
        tokens_written += len(ids)
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _unpack_documents(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        ids = unpack(block["data"], block["bits"], 0, block["size"])
        offsets = np.append(0, block["ends"])
        if as_bytes:
            ids = arrays.to_binary_array(ids, ids.itemsize * offsets).cast(pa.binary())
        else:
            ids = arrays.build_list_array(ids.astype(np.int32), offsets)
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        starts = block["start"] + block["offset"] + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
