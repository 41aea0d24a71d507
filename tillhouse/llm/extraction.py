"""Extract the main text of web pages using a wrapper inferred from pages on the same host.

Pages are shuffled once, by host, and processed in cohorts of bounded size. Every page in a cohort is aligned into
its wrapper, so none is left unmatched. Hosts too large for one task are salted to spread them across tasks.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
)

from tillhouse.llm.articles import extract_articles
from tillhouse.llm.batches import Columns, map_batches, iter_text_chunks
from tillhouse.llm.markup import parse_page
from tillhouse.llm.wrappers import Node, generalise_wrapper, pattern

# A cohort is full when it reaches either limit. A host's final partial cohort is merged into the previous one.
_COHORT_PAGES = 32
_COHORT_CHARACTERS = 4 << 20

# Each host's pages are split into salt buckets (`share`). Bucket size grows with the table to cap the number of split hosts.
_MIN_SHARE_PAGES = 64
_MAX_SPLIT_HOSTS = 100_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]{1,253})"

_Page = dict[str, Any]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (one block per line) for each row of `pages` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Null pages and pages with no article produce an empty string. If a URL has no host, or its host has only one
    page, extraction uses that page's markup alone. Every input row produces an output row, including duplicate
    rows and those with null or duplicate IDs. Empty input returns no rows. Other columns are ignored.
    """

    def extract(cohort: list[_Page], wrapper: Node) -> Columns:
        return {
            name: [page[name] for page in cohort] for name in ("page_id", "url")
        } | {"text": extract_articles(wrapper)}

    return _map_cohorts(pages, extract, "page_id long, url string, text string")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return the wrappers used by `extract_main_text` for inspection: `host`, page count (`pages`) and `pattern`."""

    def describe(cohort: list[_Page], wrapper: Node) -> Columns:
        return {
            "host": [cohort[0]["host"]],
            "pages": [len(cohort)],
            "pattern": [pattern(wrapper)],
        }

    return _map_cohorts(pages, describe, "host string, pages long, pattern string")


def _map_cohorts(
    pages: DataFrame, func: Callable[[list[_Page], Node], Columns], schema: str
) -> DataFrame:
    with_host_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1).alias("host"),
        make_valid_utf8(coalesce("html", lit(""))).alias("text"),
    )
    pages_per_bucket = max(_MIN_SHARE_PAGES, pages.count() // _MAX_SPLIT_HOSTS)
    skewed_hosts_df = (
        with_host_df.groupBy("host").count().filter(col("count") > pages_per_bucket)
    )
    num_buckets = coalesce(ceil(col("count") / pages_per_bucket), lit(1))
    partitioned_df = (
        with_host_df.join(broadcast(skewed_hosts_df), "host", "left")
        .select(
            *with_host_df.columns,
            pmod(xxhash64("page_id", "url", "text"), num_buckets).alias("share"),
        )
        .repartition("host", "share")
        .sortWithinPartitions("host", "share", xxhash64("url", "page_id"), "text")
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for cohort in _iter_cohorts(
            page for chunk in iter_text_chunks(batches) for page in chunk.to_pylist()
        ):
            wrapper = parse_page(cohort[0]["text"], 0)
            for page_index, page in enumerate(cohort[1:], start=1):
                generalise_wrapper(wrapper, parse_page(page["text"], page_index))
            yield func(cohort, wrapper)

    return map_batches(partitioned_df, process_partition, schema)


def _iter_cohorts(pages: Iterator[_Page]) -> Iterator[list[_Page]]:
    for (host, _), bucket_pages in groupby(
        pages, key=lambda page: (page["host"], page["share"])
    ):
        previous_cohort = []
        current_cohort = []
        num_chars = 0
        for page in bucket_pages:
            current_cohort.append(page)
            num_chars += len(page["text"])
            if (
                not host
                or len(current_cohort) >= _COHORT_PAGES
                or num_chars >= _COHORT_CHARACTERS
            ):
                yield from filter(None, [previous_cohort])
                previous_cohort = current_cohort
                current_cohort = []
                num_chars = 0
        yield previous_cohort + current_cohort
