"""Extracts the main text of web pages by removing boilerplate that recurs across a site.

`html_blocks` drops the boilerplate that can be identified from markup. The rest of a site's template is
detected by frequency: every element subtree is hashed, Spark counts the hashes per host, and subtrees
shared by many pages of a host are deleted. Each page is parsed once, the aggregation shuffles only
hashes, and only pages with blocks to delete are shuffled at all.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from spillgate.llm import batches
from spillgate.llm.batches import Columns
from spillgate.llm.html_blocks import parse_page
from spillgate.llm.joins import bloom_join
from spillgate.llm.scratch import Workspace, store
from spillgate.operators.joins import salted_join

_PAGE_SCHEMA = (
    "page_id long, url string, blocks array<string>,"
    " subtrees array<struct<hash long, start int, end int>>, is_marked boolean"
)
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.2,
    min_share_in_article: float = 0.7,
    count_threshold: int = 5,
    count_threshold_in_article: int = 10_000,
) -> DataFrame:
    """Return each row's `page_id`, `url`, the main `text` of its `html`, and `n_template_blocks` deleted.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. A subtree is part of the template if it appears on at least `min_pages` distinct pages of the
    host, and on either `min_share` of its pages or `count_threshold` pages regardless of host size. If a page
    marks up its article, only the article content is considered, using `min_share_in_article` and
    `count_threshold_in_article` instead, because articles also quote each other.

    Pages with identical text are counted once, so duplicates of an article do not make it a template. Duplicates
    with different adverts are still distinct, so pages that would end up empty are excluded from the count thresholds.

    HTML that is null or has no text yields an empty string. A page whose URL has no host belongs to no site.
    Ids are only passed through, so they may be null or duplicated.
    """
    source = pages.select(
        col("page_id").cast("long"), "url", col("html").cast("binary")
    )
    with_host = batches.map_slices(
        source, _parse_pages, _PAGE_SCHEMA, column="html"
    ).withColumn("host", extract_host(col("url")))
    parsed = store(
        with_host.withColumn("page", xxhash64("host", "is_marked", "subtrees"))
    )

    with Workspace() as workspace:
        eligible_pages = parsed.filter(isnotnull("host") & (size("subtrees") > 0))
        distinct_pages = workspace.store(
            eligible_pages.select(
                "host", "page", "is_marked", "subtrees"
            ).dropDuplicates(["host", "page"])
        )
        with_block_count = distinct_pages.withColumn(
            "n_blocks", array_max("subtrees.end")
        )
        subtrees = with_block_count.select(
            "host", "page", "is_marked", "n_blocks", inline("subtrees")
        )
        subtree_hashes = distinct_pages.select(
            "host", explode(array_distinct("subtrees.hash")).alias("hash")
        )
        subtree_counts = subtree_hashes.groupBy("host", "hash").agg(
            count("*").alias("pages")
        )
        recurring = workspace.store(subtree_counts.filter(col("pages") >= min_pages))
        pages_per_host = distinct_pages.groupBy("host").agg(
            count("*").alias("site_pages")
        )

        share = (col("pages") / col("site_pages")).alias("share")
        shares = salted_join(recurring, pages_per_host, ["host"], ["hash"]).select(
            "host", "hash", "pages", share
        )
        may_meet_share = col("share") >= min(min_share, min_share_in_article)
        may_meet_count = col("pages") >= min(
            count_threshold, count_threshold_in_article
        )
        frequent = workspace.store(shares.filter(may_meet_share | may_meet_count))

        meets_share = col("share") >= when(
            col("is_marked"), min_share_in_article
        ).otherwise(min_share)
        meets_count = col("pages") >= when(
            col("is_marked"), count_threshold_in_article
        ).otherwise(count_threshold)
        candidates = workspace.store(
            salted_join(subtrees, frequent, ["host", "hash"], ["page"]).filter(
                meets_share | meets_count
            )
        )
        template = _exclude_template_only_pages(candidates, workspace).filter(
            meets_share | meets_count
        )
        deleted_blocks = store(_collect_deleted_blocks(template).drop("n_blocks"))

    deleted_indices = coalesce("deleted", array())
    content_indices = array_except(
        transform("blocks", lambda _, index: index), deleted_indices
    )
    return bloom_join(
        parsed.select("page_id", "url", "page", "blocks"), deleted_blocks, "page"
    ).select(
        "page_id",
        "url",
        array_join(
            transform(content_indices, lambda index: get("blocks", index)), "\n"
        ).alias("text"),
        size(deleted_indices).alias("n_template_blocks"),
    )


def extract_host(url: Column) -> Column:
    """Return the lower-cased host without user info or port, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _collect_deleted_blocks(subtrees: DataFrame) -> DataFrame:
    blocks = subtrees.select(
        "page", "n_blocks", explode(sequence("start", col("end") - 1)).alias("block")
    )
    return blocks.groupBy("page", "n_blocks").agg(collect_set("block").alias("deleted"))


def _exclude_template_only_pages(
    candidates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Subtract pages made up entirely of template candidates from each subtree's `pages` count."""
    template_only_pages = _collect_deleted_blocks(candidates).filter(
        size("deleted") == col("n_blocks")
    )
    excluded_subtrees = candidates.join(template_only_pages, "page", "left_semi")
    excluded_counts = workspace.store(
        excluded_subtrees.groupBy("host", "hash").agg(
            count_distinct("page").alias("emptied")
        )
    )
    with_counts = salted_join(
        candidates, excluded_counts, ["host", "hash"], ["page"], "left"
    )
    return with_counts.withColumn("pages", col("pages") - coalesce("emptied", lit(0)))


def _parse_pages(piece: pa.RecordBatch) -> Columns:
    pages = [
        parse_page(html.decode(errors="replace"))
        for html in piece["html"].fill_null(b"").to_pylist()
    ]
    return piece["page_id"], piece["url"], *map(list, zip(*pages))
