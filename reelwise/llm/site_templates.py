"""Extract the main text of web pages by removing site templates (Bar-Yossef and Rajagopalan, WWW 2002).

Each block element's subtree is hashed, Spark counts the pages per host that contain each hash, and
frequent subtrees are removed. Markup heuristics then filter out what frequency counts cannot detect:
rotating ads, user comments, and boilerplate on hosts with only a page or two.

Only hashes are shuffled, keyed by host *and* hash so that large hosts do not cause skew. A template
stays small regardless of host size, because its subtrees must appear on a fixed fraction of pages.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.names import quoted_columns, unique_column_name
from reelwise.llm import arrays
from reelwise.llm.batches import sliced_udf
from reelwise.llm.page_outline import Outline
from reelwise.operators.joins import join_lookup
from reelwise.scratch import materialize_as_parquet

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

# Sentinel hash emitted for every page, so its count is the host's total page count.
_ANY_PAGE = 0


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number (`pages`) and fraction (`share`) of a host's pages that must contain a template subtree."""

    pages: int
    share: float

    def holds(self, page_count: Column, total_pages: Column) -> Column:
        """Return whether `page_count` out of `total_pages` meets both thresholds."""
        return (page_count >= self.pages) & (page_count / total_pages >= self.share)


PAGE_THRESHOLD = TemplateThreshold(pages=3, share=0.5)

# Article text can legitimately repeat, so content marked up as the article has a stricter threshold.
ARTICLE_THRESHOLD = TemplateThreshold(pages=8, share=0.8)


def learn_templates(
    pages: DataFrame,
    page_threshold: TemplateThreshold = PAGE_THRESHOLD,
    article_threshold: TemplateThreshold = ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return one row per `host` that has a template, with its `subtrees` as a list of hashes.

    Pages are deduplicated by content, so a copied or recrawled article is not mistaken for a
    template. Pages whose `url` is null or has no host are ignored.
    """
    hash_udf = sliced_udf(
        _hash_subtrees,
        "content bigint, subtrees array<struct<hash: bigint, in_article: boolean>>",
    )
    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        F.col("host") != ""
    )
    occurrences = pages_with_host.select("host", hash_udf("html").alias("page"))
    occurrences = occurrences.select(
        "host", "page.content", F.inline_outer("page.subtrees")
    )
    counts = occurrences.groupBy("host", "hash", "in_article").agg(
        F.count_distinct("content").alias("pages")
    )
    counts = materialize_as_parquet(
        counts.filter(
            F.col("pages") >= min(page_threshold.pages, article_threshold.pages)
        )
    )

    totals = counts.filter(F.col("hash") == _ANY_PAGE).select(
        "host", F.col("pages").alias("total")
    )
    count_cols = F.col("pages"), F.col("total")
    is_template = F.when(
        F.col("in_article"), article_threshold.holds(*count_cols)
    ).otherwise(page_threshold.holds(*count_cols))
    template_subtrees = join_lookup(
        counts.filter(F.col("hash") != _ANY_PAGE), totals, "host"
    ).filter(is_template)
    return template_subtrees.groupBy("host").agg(
        F.collect_set("hash").alias("subtrees")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace `text` (the main text of the full `html`) and `n_template_blocks` (the number removed).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a single space. `templates` may come from an earlier crawl; by default they are learned from
    `pages`. Null, empty and contentless pages get an empty text, and malformed markup is parsed on a
    best-effort basis. All rows are preserved, including duplicates, and empty input gives empty output.
    """
    templates = learn_templates(pages) if templates is None else templates
    pages = pages.drop("text", "n_template_blocks")
    host_col, template_col, main_col = (
        unique_column_name(name, pages) for name in ("host", "template", "main")
    )
    templates = templates.select(
        F.col("host").alias(host_col), F.col("subtrees").alias(template_col)
    )
    joined = join_lookup(
        pages.withColumn(host_col, _extract_host()), templates, host_col, "left"
    )
    extract_udf = sliced_udf(_delete_subtrees, "text string, n_template_blocks bigint")
    return joined.withColumn(main_col, extract_udf("html", template_col)).select(
        *quoted_columns(pages), f"{main_col}.*"
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))


def _hash_subtrees(sources: pa.Array) -> pa.Array:
    content_hashes, subtrees = [], []
    for outline in map(Outline, sources.fill_null("").to_pylist()):
        content = " ".join(
            outline.blocks[index] for index in outline.declared_content()
        )
        content_hashes.append(
            int.from_bytes(
                hashlib.blake2b(content.encode(), digest_size=8).digest(), signed=True
            )
        )
        subtrees.append(
            [
                (_ANY_PAGE, False),
                *{(subtree.hash, subtree.in_article) for subtree in outline.subtrees},
            ]
        )
    subtree_type = pa.struct({"hash": pa.int64(), "in_article": pa.bool_()})
    return arrays.build_struct_array(
        content=pa.array(content_hashes, pa.int64()),
        subtrees=pa.array(subtrees, pa.list_(subtree_type)),
    )


def _delete_subtrees(sources: pa.Array, templates: pa.Array) -> pa.Array:
    texts, deleted_counts = [], []
    for outline, template in zip(
        map(Outline, sources.fill_null("").to_pylist()), templates.to_pylist()
    ):
        template_hashes = set(template or ())
        deleted = set().union(
            *(
                subtree.blocks
                for subtree in outline.subtrees
                if subtree.hash in template_hashes
            )
        )
        texts.append(
            " ".join(
                outline.blocks[index]
                for index in outline.declared_content()
                if index not in deleted
            )
        )
        deleted_counts.append(len(deleted))
    return arrays.build_struct_array(text=texts, n_template_blocks=deleted_counts)
