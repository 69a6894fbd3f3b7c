"""Tests for PII detection and masking. All addresses and numbers are synthetic or published format examples."""

import hashlib
import random
import re

import pytest

from reelwise.llm import queries
from reelwise.llm.corpus import read_table
from reelwise.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def plain_spans(text):
    """Find spans of the four base PII kinds using simple backtracking regexes as a reference."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_personal_data(spark, texts, **options):
    rows = collect_by_id(find_personal_data(documents(spark, texts), **options))
    return [rows[doc_id].personal_data for doc_id in range(len(texts))]


def test_base_kinds_match_reference_regexes_in_any_context(spark):
    rng = random.Random(1)
    parts = [
        *"ab0149..@@-+ ()é🙂",
        "255.",
        "256.",
        "1.",
        "@x.y",
        "+1 555",
        "4111 1111 1111 1111",
        "0000",
        " order ",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(3_000)] + [
        "a@b.c_d@e.f@g.h",
        "1.2.3.4.5.6.7.0008",
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(queries.BASE_KINDS)
    actual = [
        [span[:3] for span in spans if span.kind in queries.BASE_KINDS]
        for spans in collect_personal_data(spark, texts)
    ]
    assert actual == expected


def test_detection_validates_checksums_and_context(spark):
    cases = {
        "4111 1111 1111 1111": ["card"],
        "4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32 AND MORE": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE88370400440532013000": [],
        "from 2001:db8::8a2e:370:7334, not a::b at 12:30:45": ["ipv6"],
        "219-09-9999": ["ssn"],
        "order 219-09-9999": [],
        "ssn 666-09-9999": [],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
        "saw 202-555-0143": [],
        "NHS no. 943 476 5919": ["nhs_number"],
        "NHS no. 943 476 5918": [],
        "routing 123456780": ["routing_number"],
        "routing 123456781": [],
        "routing" + " far" * 20 + " 123456780": [],
    }
    assert (
        dict(
            zip(
                cases,
                (
                    [span.kind for span in spans]
                    for spans in collect_personal_data(spark, list(cases))
                ),
            )
        )
        == cases
    )


def test_context_words_adjust_confidence_score(spark):
    texts = ["server 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]
    assert [
        spans[0].score for spans in collect_personal_data(spark, texts)
    ] == pytest.approx([1.0, 0.75, 0.5])
    assert list(map(len, collect_personal_data(spark, texts, min_score=0.7))) == [
        1,
        1,
        0,
    ]


def test_long_repetitive_texts_are_fully_scanned_in_linear_time(spark):
    texts = [
        fragment * 500_000 + " 1.2.3.4 a@b.c"
        for fragment in ("a", "7", "1.", "+1", "a:")
    ]
    assert all(
        [span.kind for span in spans[-2:]] == ["ip", "email"]
        for spans in collect_personal_data(spark, texts)
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = ["🙂 é jo@example.com, 10.0.0.1@example.org!", *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        mask_personal_data(with_clashing_columns(documents(spark, texts)))
    )
    assert [rows[doc_id].text for doc_id in sorted(rows)] == [
        "🙂 é <EMAIL>, <EMAIL>!",
        *EDGE_CASE_TEXTS,
    ]
    assert_clashing_columns_preserved(rows.values())


def test_handles_null_ids_duplicate_rows_existing_output_column_and_empty_tables(spark):
    docs = make_df(
        spark, "doc_id bigint, text string, personal_data int", [(None, "a@b.c", 1)] * 2
    )
    assert [len(row.personal_data) for row in find_personal_data(docs).collect()] == [
        1,
        1,
    ]
    assert (
        find_personal_data(documents(spark, [])).isEmpty()
        and mask_personal_data(documents(spark, [])).isEmpty()
    )


def test_personal_data_query_hashes_spans_in_one_pass(spark, small_sample):
    result = queries.personal_data_spans(spark, small_sample)
    assert physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
    rows = collect_by_id(result)
    for doc in read_table(spark, small_sample, "documents").collect():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in plain_spans(doc.text)
        )
        assert (
            rows[doc.doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (rows[doc.doc_id].n_card, rows[doc.doc_id].spans) == (
            serialized_spans.count("card"),
            serialized_spans,
        )
