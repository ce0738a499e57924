"""Main text extraction from web pages, using per-host voting on the DOM path of the content.

Scoring a page in isolation is unreliable: a long list of replies with no identifying markup can outscore a short
article. However, pages on the same host share templates. Each page votes for the path of its highest-scoring container,
and all pages are then re-extracted using their host's top paths. A voted path is narrowed only if the excluded blocks
look like boilerplate, either on the page itself or because they repeat across the host.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnull,
    lower,
    map_filter,
    map_keys,
    map_values,
    regexp_extract,
    sort_array,
    split,
    struct,
)

from tallyloom.llm.corpus import null_to_empty, materialize
from tallyloom.llm.page_outline import PageOutline, digest

# Two texts sharing a lead may be versions of the same article, so two are not enough to identify a template block.
_MIN_TEMPLATE_TEXTS = 3
_VOTE_SCHEMA = "host STRING, path STRING, content BIGINT, outside MAP<BIGINT, INT>"


def find_content_paths(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Return the ``paths`` with at least ``min_share`` of the votes for each ``host``, by descending vote count.

    Ties are ordered by path. Pages with no host, no text or no top-scoring container do not vote.
    """
    return _learn_host_layouts(pages, min_share).select("host", "paths")


def extract_main_text(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its DOM ``path`` for every row of ``pages``.

    Uses the host's first path from ``find_content_paths`` that has text on the page, falling back to the page's own
    best path. The path is widened if it would exclude a title, lead or other page-specific text, ignoring later
    containers. Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are excluded. Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line.

    A null or empty ``html`` produces empty text. A page without a usable ``url`` is scored in isolation. Duplicate
    rows each vote and are each returned. Other columns are ignored.
    """
    rows = pages.select(
        "page_id",
        col("url").cast("string"),
        _host(),
        null_to_empty("html").alias("html"),
    )
    rows = rows.join(materialize(_learn_host_layouts(pages, min_share)), "host", "left")
    return rows.mapInArrow(
        _extract_articles,
        rows.select("page_id", "url")
        .schema.add("text", "string")
        .add("path", "string"),
    )


def _learn_host_layouts(pages: DataFrame, min_share: float) -> DataFrame:
    """Return the content ``paths`` and the ``template`` (null if empty) for each ``host``.

    The template holds the digests of blocks that appear alongside several distinct article texts and on at least
    ``min_share`` of the voting pages.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie above 0 and at most at 1")
    pages_with_host = pages.select(_host(), null_to_empty("html").alias("html")).filter(
        "host <> ''"
    )
    page_votes = materialize(
        pages_with_host.mapInArrow(_compute_votes, _VOTE_SCHEMA).filter("path <> ''")
    )
    host_totals = materialize(
        page_votes.groupBy("host").agg(count("*").alias("turnout"))
    )

    def filter_by_min_share(counts: DataFrame) -> DataFrame:
        return (
            materialize(counts)
            .join(host_totals, "host")
            .filter(col("count") >= min_share * col("turnout"))
        )

    blocks = page_votes.select(
        "host", "content", explode(map_keys("outside")).alias("block")
    )
    agg_exprs = count("*").alias("count"), count_distinct("content").alias("texts")
    template_blocks = filter_by_min_share(
        blocks.groupBy("host", "block")
        .agg(*agg_exprs)
        .filter(col("texts") >= _MIN_TEMPLATE_TEXTS)
    )
    templates = materialize(
        template_blocks.groupBy("host").agg(collect_list("block").alias("template"))
    )

    non_template_blocks = map_filter(
        "outside",
        lambda block, _: isnull("template") | ~array_contains("template", block),
    )
    widened_path = array_join(
        F.slice(split("path", " "), 1, array_min(map_values(non_template_blocks))), " "
    )
    vote_counts = (
        page_votes.join(templates, "host", "left")
        .groupBy("host", coalesce(widened_path, "path").alias("path"))
        .count()
    )
    ranked = sort_array(collect_list(struct(-col("count"), "path")))
    return (
        filter_by_min_share(vote_counts)
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
        .join(templates, "host", "left")
    )


def _host() -> Column:
    host_pattern = (
        r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return lower(regexp_extract(null_to_empty("url"), host_pattern, 1)).alias("host")


def _compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = {
        "path": pa.string(),
        "content": pa.int64(),
        "outside": pa.map_(pa.int64(), pa.int32()),
    }
    for batch in batches:
        votes = pa.array(
            [_compute_page_vote(html.as_py()) for html in batch["html"]],
            pa.struct(fields),
        )
        yield pa.record_batch([batch["host"], *votes.flatten()], ["host", *fields])


def _compute_page_vote(html: str) -> tuple[str, int | None, list[tuple[int, int]]]:
    outline = PageOutline(html)
    path = outline.narrowest_path() or ""
    outside_blocks = outline.blocks_outside(path)
    return (
        path,
        digest(outline.text_under(path)) if outside_blocks else None,
        list(outside_blocks.items()),
    )


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        articles = [
            _extract_article(
                html.as_py(), paths.as_py() or [], set(template.as_py() or [])
            )
            for html, paths, template in zip(
                batch["html"], batch["paths"], batch["template"]
            )
        ]
        texts, paths = pa.array(
            articles, pa.struct({"text": pa.string(), "path": pa.string()})
        ).flatten()
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": texts,
                "path": paths,
            }
        )


def _extract_article(
    html: str, content_paths: list[str], template: set[int]
) -> tuple[str, str]:
    outline = PageOutline(html)
    matched_path = next(
        (path for path in content_paths if outline.text_under(path)), None
    )
    path = (
        (outline.best_path(template) or "")
        if matched_path is None
        else outline.widened(matched_path, template)
    )
    return outline.text_under(path, template), path
