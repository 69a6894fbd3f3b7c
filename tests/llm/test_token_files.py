import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelwise.llm import encoder, queries, token_files
from reelwise.llm.bit_packing import bits_for, pack, unpack
from reelwise.llm.corpus import read_table, tokenizer_path
from reelwise.llm.token_files import TokenFiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_token_ids(texts, file_name=queries.BYTE_VOCABULARY):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_unpack_reads_any_slice_of_packed_ids(bits):
    ids = np.append(np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1)
    packed = pack(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        value << bits * index for index, value in enumerate(ids.tolist())
    )
    assert len(packed) == -(-21 * bits // 8)
    assert all(
        (unpack(packed, bits, start, stop) == ids[start:stop]).all()
        for start in range(22)
        for stop in range(start, 22)
    )


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert list(map(bits_for, [1, 2, 3, 32_000, 65_536, 65_537])) == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([4]), 2)


@pytest.mark.parametrize("file_name", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, file_name):
    monkeypatch.setattr(encoder, "REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x85\xa0 　abé梦🙂7.'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    text_encoder = encoder.Encoder(Path(tokenizer_path(file_name)).read_text())
    for texts in [[None], EDGE_CASE_TEXTS] + [
        ["".join(rng.choices(fragments, k=30)) for _ in range(500)] for _ in range(3)
    ]:
        ids, offsets = text_encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, file_name)


def test_documents_and_spans_read_back_in_id_order(spark, tmp_path):
    rng = random.Random(2)
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 100) for _ in range(30)),
        random_text(rng, 3 * token_files.IDS_PER_BLOCK),
        "last",
    ]
    files.write(
        documents(spark, texts), tokenizer_path(queries.BYTE_VOCABULARY), end_id=70_000
    )
    expected = [ids + [70_000] for ids in reference_token_ids(texts)]
    offsets = accumulate(map(len, expected), initial=0)
    token_stream = np.concatenate(expected)
    assert collect_sorted_rows(files.documents()) == list(
        zip(range(len(texts)), offsets, map(len, expected), expected)
    )
    for start, stop in [
        (0, 3),
        (1_001, 30_003),
        (len(token_stream) - 5, len(token_stream) + 5),
        (9, 9),
    ]:
        assert (
            files.read_span(start, stop).tolist() == token_stream[start:stop].tolist()
        )
    blocks = spark.read.parquet(f"{files.path}/blocks")
    assert blocks.filter("bits != 17 OR length(data) != ceil(size * 17 / 8)").isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [(5, "a"), (None, "a"), (5, "a"), (-1, "a")]],
    ids=["empty", "null_and_repeated"],
)
def test_handles_empty_input_null_ids_and_duplicates(spark, tmp_path, rows):
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    docs = make_df(spark, "doc_id bigint, text string", rows)
    files.write(
        with_clashing_columns(docs), tokenizer_path(queries.BYTE_VOCABULARY), end_id=2
    )
    assert (
        collect_sorted_rows(files.documents().select("doc_id", "start"))
        == [(None, 0), (-1, 2), (5, 4), (5, 6)][: len(rows)]
    )


def test_query_matches_reference_tokenizer(spark, small_sample):
    docs = read_table(spark, small_sample, "documents").orderBy("doc_id").collect()
    encoded = [
        np.array(ids + [2], "<u4")
        for ids in reference_token_ids([doc.text for doc in docs])
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, ids, start in zip(docs, encoded, offsets)
    ]
    assert collect_sorted_rows(queries.packed_tokens(spark, small_sample)) == expected
