"""Extract the main text of crawled pages using per-host wrapper induction."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import slice_batches_by_size
from tiffin.llm.dom import parse
from tiffin.llm.rows import utf8_bytes
from tiffin.llm.runtime import checkpoint, with_join_hint, prepare
from tiffin.llm.wrappers import extract_host_texts

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MAX_COHORT_BYTES = 16 << 20
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, cohort_pages: int = 48) -> DataFrame:
    """Return one row of `page_id`, `url` and `text` for each input row of `page_id`, `url` and `html`.

    The text contains the article's blocks in page order, one per line, with character references decoded and whitespace
    collapsed. Each host's pages are hash-partitioned into cohorts of about `cohort_pages`, and a wrapper is induced from
    all pages in each cohort. This spreads large hosts across tasks while parsing and shuffling each page only once.

    HTML that is null, empty or has no article yields empty text. If a page's URL has no host, or it is the host's only
    page, extraction uses the page structure alone. Duplicate pages, including duplicate rows, all keep their text. Ties
    between regions of equal weight go to the first. Long pages are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    if cohort_pages < 1:
        raise ValueError("a cohort holds at least one page")
    prepare(pages.sparkSession)
    hostname = F.regexp_extract(F.lower("url"), _HOST, 1)
    page_hash = F.xxhash64("page_id", "url", "html")
    host_hash = F.when(hostname != "", F.xxhash64(hostname))
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        utf8_bytes("html").alias("html"),
        host_hash.alias("host"),
    )
    cohort_counts = pages_with_host.groupBy("host").agg(
        F.round(F.count("*") / cohort_pages).cast("long").alias("cohorts")
    )
    large_hosts = with_join_hint(
        checkpoint(cohort_counts.where("cohorts > 1")), row_bytes=48
    )
    salted_host_key = F.xxhash64(
        "host", F.pmod(page_hash, F.coalesce("cohorts", F.lit(1)))
    )
    cohort_key = (
        F.when(F.col("host").isNull(), page_hash)
        .otherwise(salted_host_key)
        .alias("cohort")
    )
    pages_with_cohort = pages_with_host.join(large_hosts, "host", "left").select(
        cohort_key, "page_id", "url", "html"
    )
    sorted_pages = pages_with_cohort.repartition("cohort").sortWithinPartitions(
        "cohort", "page_id", "url"
    )
    return sorted_pages.mapInArrow(
        partial(_extract_partition, most_pages=3 * cohort_pages),
        "page_id long, url string, text string",
    )


def _extract_partition(
    batches: Iterable[pa.RecordBatch], most_pages: int
) -> Iterator[pa.RecordBatch]:
    for cohort in _iter_cohorts(batches, most_pages):
        texts = extract_host_texts(
            [parse(page["html"].decode(errors="replace")) for page in cohort]
        )
        yield pa.RecordBatch.from_pylist(
            [page | {"text": text} for page, text in zip(cohort, texts)], _TEXT_SCHEMA
        )


def _iter_cohorts(
    batches: Iterable[pa.RecordBatch], most_pages: int
) -> Iterator[list[dict]]:
    """Yield the pages of each cohort, splitting cohorts that exceed the page or byte limit."""
    pages = (
        page
        for batch in slice_batches_by_size(batches, "html", 1 << 20)
        for page in batch.to_pylist()
    )
    for _, group in groupby(pages, itemgetter("cohort")):
        cohort, cohort_bytes = [], 0
        for page in group:
            if len(cohort) == most_pages or cohort_bytes >= _MAX_COHORT_BYTES:
                yield cohort
                cohort, cohort_bytes = [], 0
            cohort.append(page)
            cohort_bytes += len(page["html"])
        yield cohort
