"""Main text extraction for web pages, using a style tree per site.

The DOMs of each host are merged by path. For each merged element, the entropy of its children's layout measures how
much its presentation varies, and the entropy of its text blocks across pages measures how much content repeats.
Branches with the same layout and text on many pages have low importance and are pruned from each page. See Yi, Liu
and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003).

A rotating ad has different text on every page, but it fills a slot in the site's template: presentation entropy is
near zero along its path from the root. Such a branch is important only if it adds a lot of unique text to the site.

Entropy cannot distinguish reader comments from an article and gives no signal for a single-page site, so markup hints
also contribute to the importance scores, as described in `page_pruning`.

Trees are stored only as rows of counts per path, so no task has to hold an entire site in memory.
"""

from __future__ import annotations

import string
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
    with_computed_columns,
)
from duebook.llm.page_outline import Element, BoilerplateHint, PageOutline, hash_key
from duebook.llm.page_pruning import (
    BranchStats,
    PruningConfig,
    get_content_blocks,
    select_main_text,
)
from duebook.llm.words import to_python_strings
from duebook.operators.skew import large_lookup_join, lookup_join
from duebook.sources.scratch import materialize, materialize_with_cleanup

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
DIGITS = string.digits.encode()
OUTLINE_SCHEMA = "story long, features array<struct<node: long, feature: long, chars: long, doubted: boolean>>"


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Add the main `text` to each row of `url` and `html`, with one line per block and whitespace collapsed.

    Character references are decoded, and a line break element ends a block. Null HTML or a page without an article
    yields empty text, and pages are never truncated. A page whose URL is null or has no host is treated as its own
    site. Pages with the same content count once in the tree, and duplicate rows get the same text. Other columns pass
    through unless one is named `text`. Empty input returns no rows.
    """
    rows = with_passthrough_columns(pages, **_page_and_site_keys())
    html = passthrough_column(pages, "html")
    branch_stats = materialize_with_cleanup(
        pages.sparkSession,
        lambda: _get_branch_stats_by_page(pages, pruning),
        "style-trees",
    )

    def extract_batch(
        sites: pa.Array, texts: pa.Array, branches: pa.Array
    ) -> list[list[str]]:
        columns = (sites.to_pylist(), to_python_strings(texts), branches.to_pylist())
        return [
            [_extract_page_text(*row, pruning) for row in zip(*columns, strict=True)]
        ]

    rows = large_lookup_join(rows, branch_stats, "page", "left").withColumn(
        "html", html
    )
    return restore_columns(
        with_computed_columns(
            rows, extract_batch, ["site", "html", "branches"], "text string"
        ),
        pages,
        text=F.col("text"),
    )


def style_trees(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return the style trees as `BranchStats` fields for each `site` and `node` that occurs on multiple pages.

    The row where `node` equals `site` holds the site's mean text entropy, excluding boilerplate if that lowers it.
    """
    return _merge_site_trees(_parse_outlines(pages, pruning))


def _page_and_site_keys() -> dict[str, Column]:
    host = F.regexp_extract(F.lower("url"), HOST_PATTERN, 1)
    page_key = F.xxhash64("url", "html")
    return {
        "page": page_key,
        "site": F.when(host != "", F.xxhash64(host)).otherwise(page_key),
    }


def _parse_outlines(pages: DataFrame, pruning: PruningConfig) -> DataFrame:
    rows = pages.select("url", "html").withColumns(_page_and_site_keys())
    return with_computed_columns(
        rows, partial(_extract_page_features, pruning), ["site", "html"], OUTLINE_SCHEMA
    ).drop("url", "html")


def _merge_site_trees(outlines: DataFrame) -> DataFrame:
    unique_pages = outlines.groupBy("site", "story").agg(
        F.min_by("features", "page").alias("features")
    )
    feature_counts = (
        unique_pages.select("site", F.inline("features"))
        .groupBy("site", "node", "feature", "chars", "doubted")
        .count()
    )

    # A text block is uniformly distributed over the pages that contain it, so its entropy is the log of the page count.
    def mean_entropy(weight: Column) -> Column:
        return F.coalesce(
            F.try_divide(F.sum(weight * F.log(count)), F.sum(weight)), F.lit(0.0)
        )

    count = F.col("count")
    total_chars = F.col("count") * F.col("chars")
    style_count = F.when(F.col("chars") == 0, F.col("count"))
    site_entropy = F.least(
        mean_entropy(total_chars), mean_entropy(F.when(~F.col("doubted"), total_chars))
    )
    tree = feature_counts.groupingSets(
        [["site", "node"], ["site"]], "site", "node"
    ).agg(
        F.sum(style_count).alias("pages"),
        (
            F.log(F.sum(style_count))
            - F.sum(style_count * F.log(count)) / F.sum(style_count)
        ).alias("style_entropy"),
        F.when(F.grouping("node") == 1, site_entropy)
        .otherwise(mean_entropy(total_chars))
        .alias("text_entropy"),
        F.try_divide(F.sum("chars"), F.sum(style_count)).alias("new_chars"),
    )
    return tree.filter(F.col("pages") > 1).withColumn(
        "node", F.coalesce("node", "site")
    )


def _get_branch_stats_by_page(pages: DataFrame, pruning: PruningConfig) -> DataFrame:
    """Build the site trees and collect each page's element-level and site-level statistics."""
    outlines = materialize(_parse_outlines(pages, pruning), "outlines")
    tree = materialize(_merge_site_trees(outlines).drop("site"), "tree")
    nodes = outlines.select(
        "page", F.explode(F.array_union(F.array("site"), "features.node")).alias("node")
    )
    node_stats = lookup_join(nodes, tree, "node")
    return node_stats.groupBy("page").agg(
        F.collect_set(F.struct(*tree.columns)).alias("branches")
    )


def _extract_page_features(
    pruning: PruningConfig, sites: pa.Array, texts: pa.Array
) -> list[list]:
    """Return each page's content hash and style tree features: element styles (with `chars` = 0) and text blocks."""
    content_hashes, features = [], []
    for site, html in zip(sites.to_pylist(), to_python_strings(texts), strict=True):
        outline = PageOutline(html, site, pruning.use_markup)
        styles = {
            element.key: hash_key("|".join(element.style), 0)
            for element in outline.elements
        }
        content = get_content_blocks(outline, pruning)
        # Strip digits so that lines differing only in a date or counter are treated as duplicates.
        normalized = (
            (element, text.encode().translate(None, DIGITS))
            for element, text in content
        )
        blocks = {
            (
                element.key,
                xxh3_64_intdigest(text) >> 1,
                len(text) + 1,
                bool(element.doubted),
            )
            for element, text in normalized
        }
        features.append(
            [*((node, style, 0, False) for node, style in styles.items()), *blocks]
        )
        content_hashes.append(_hash_page_content(content))
    return [content_hashes, features]


def _hash_page_content(blocks: list[tuple[Element, str]]) -> int:
    """Hash a page's non-boilerplate text, or only its declared main content if that makes up most of the text."""
    content_blocks = [
        (element, text)
        for element, text in blocks
        if element.doubted < BoilerplateHint.FURNITURE
    ] or blocks
    full_text = "\n".join(text for _, text in content_blocks)
    declared_text = "\n".join(
        text for element, text in content_blocks if element.declared
    )
    return hash_key(
        declared_text if 2 * len(declared_text) > len(full_text) else full_text, 0
    )


def _extract_page_text(
    site: int, html: str, branch_rows: list[dict] | None, pruning: PruningConfig
) -> str:
    branches = {
        node: BranchStats(*stats)
        for node, *stats in map(dict.values, branch_rows or [])
    }
    site_entropy = branches.pop(site, BranchStats()).text_entropy
    return select_main_text(
        PageOutline(html, site, pruning.use_markup), branches, site_entropy, pruning
    )
