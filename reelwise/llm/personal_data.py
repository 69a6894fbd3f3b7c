"""Detect and mask personally identifiable information (PII).

Candidate spans are matched by regex, validated with a checksum or range check, and scored using
nearby context words. PII types with a distinctive format have a base score high enough to pass the
default threshold in any context. Ambiguous numbers pass only with a supporting context word.

Texts are processed independently, so no shuffle is needed, and every pattern runs in linear time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm import checksums
from reelwise.llm.batches import sliced_udf

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.25

# Context words that usually indicate a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from code point offset `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    `pattern` finds leftmost, non-overlapping candidates. Those that fail the `confirm` validator are
    dropped without retrying a shorter match. Valid matches get the base `score`, boosted if one of
    the space-separated `context` words is nearby. `cue` is a simple RE2 pattern used to prefilter
    whole batches; it must match every text that `pattern` matches.
    """

    kind: str
    pattern: str
    cue: str
    score: float
    context: str
    confirm: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Span]:
        """Yield validated matches with their context-adjusted scores."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                words = _get_context_words(text, *match.span())
                positive_hits = words.intersection(self.context.split())
                negative_hits = words & NEGATIVE_CONTEXT_WORDS
                score = (
                    self.score
                    + SUPPORT * bool(positive_hits)
                    - DOUBT * bool(negative_hits)
                )
                yield Span(
                    self.kind, *match.span(), round(min(1.0, max(0.0, score)), 6)
                )


# The `email` and `ip` lookbehinds do not affect results; they avoid retrying at every position of a long run.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        score=0.9,
        context="contact email mail mailto write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cue=r"\.[0-9]+\.[0-9]",
        score=0.75,
        context="address client host ip login server",
        confirm=checksums.is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cue="[0-9 -]{12}",
        score=0.8,
        context="amex card carte credit debit karte mastercard payment tarjeta visa",
        confirm=checksums.is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cue=r"\+[0-9]",
        score=0.75,
        context="call fax mobile phone tel telefon telephone",
        confirm=checksums.is_phone_number,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<=[0-9][A-Z]?))\b",
        cue="[A-Z]{2}[0-9]{2}",
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
        confirm=checksums.is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        cue=":[0-9A-Fa-f]*:",
        score=0.6,
        context="address client host ip ipv6 login server",
        confirm=checksums.is_ipv6_address,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cue="-[0-9]{2}-",
        score=0.5,
        context="security social ssn taxpayer",
        confirm=checksums.is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-]|[0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        cue="[0-9]{3}[ .-][0-9]{4}",
        score=0.35,
        context="call fax mobile phone tel telefon telephone",
    ),
    Recognizer(
        "nhs_number",
        r"(?<![\w+-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}(?![\w-])",
        cue="[0-9 -]{10}",
        score=0.25,
        context="nhs patient",
        confirm=checksums.is_nhs_number,
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w+-])[0-9]{9}(?![\w-])",
        cue="[0-9]{9}",
        score=0.2,
        context="aba routing",
        confirm=checksums.is_routing_number,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `personal_data` column of PII spans (kind, start, end, score) scoring at least `min_score`.

    Each text is scanned in full. Spans are sorted by start, then by the order of `recognizers`;
    different kinds may overlap. Null and empty texts have no spans. All rows are preserved, including
    duplicates, and empty input gives empty output. An existing `personal_data` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans(texts, recognizers, min_score), _SPANS_TYPE)

    detect_udf = sliced_udf(
        detect_batch, "array<struct<kind: string, start: int, end: int, score: double>>"
    )
    return docs.withColumn("personal_data", detect_udf("text"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans are merged and labelled with the first span's kind. `length_column` is updated
    only for modified texts. Null, empty and PII-free texts, other columns and the row count are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        row_spans = _find_spans(texts, recognizers, min_score)
        masked = [
            _mask_spans(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(row_spans)
        ]
        return pc.coalesce(pa.array(masked, texts.type), texts)

    masked_text = sliced_udf(mask_batch, "string")("text")
    if length_column is None:
        return docs.withColumn("text", masked_text)
    length = F.when(masked_text != F.col("text"), F.length(masked_text)).otherwise(
        F.col(length_column)
    )
    return docs.withColumns({"text": masked_text, length_column: length})


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = _find_matching_rows(
        texts, "|".join(f"(?:{recognizer.cue})" for recognizer in recognizers)
    )
    candidates = texts.take(candidate_rows)
    for recognizer in recognizers:
        for idx in _find_matching_rows(candidates, recognizer.cue):
            spans = recognizer.find(candidates[idx].as_py())
            row_spans[candidate_rows[idx]].extend(
                span for span in spans if span.score >= min_score
            )
    return [sorted(spans, key=lambda span: span.start) for spans in row_spans]


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    return set(re.findall(r"\w+", context.lower()))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
