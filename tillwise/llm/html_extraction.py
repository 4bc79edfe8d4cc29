"""Extract the main text of web pages using wrappers inferred from all pages of each host.

The HTML is read twice. The first pass builds page outlines, which are used to compute each host's
profile and infer its wrapper. The second matches each page against that wrapper. Pages with the
same shape are pre-aggregated map-side. A host's shapes are then aligned by a salted tree
aggregation to handle skew, so a host with a third of the crawl spreads over thousands of tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.host_habits import (
    HostProfile,
    page_from_outline,
    hash_text,
    traits_of,
)
from tillwise.llm.html_tree import parse_page
from tillwise.llm.main_text import extract_article_text, settled
from tillwise.llm.per_host import Batches, HostPages, map_with_host_lookup
from tillwise.llm.staging import use_small_batches, stage, stage_and_release
from tillwise.llm.wrappers import Term, align, build_page_expression, from_json, to_json
from tillwise.workspace import prepare_lookup_table

# Number of salted groups per host at each level of the tree aggregation.
_GROUPS_PER_HOST = (4096, 64, 1)
_PARTIAL_WRAPPER_SCHEMA = "host string, part long, wrapper string"
_PAGE_FEATURES_SCHEMA = "host string, story string, names array<string>, texts array<string>, outline string"
_ROWS_PER_BATCH = 256
_HOST_CACHE_SIZE = 1024
_MAX_BUFFERED_SHAPE_CHARS = 1 << 20


def infer_wrappers(pages_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return a materialised table of each ``host``, its recurring ``names`` and JSON ``wrapper``.

    Uses every page with a host in its ``url`` and non-null ``html``. A name or text is recurring
    if it appears on at least ``min_share`` of a host's pages, and those are not all duplicates of
    one article. A wrapper covers every part of every page, and its size depends on the host's
    distinct element types, not its page count. Empty input returns no rows.
    """
    spark = pages_df.sparkSession
    valid_pages_df = pages_df.select(_parse_host(), "html").filter(
        "host != '' AND html IS NOT NULL"
    )

    def build_wrappers() -> DataFrame:
        row_id = monotonically_increasing_id()
        features_df = stage(
            valid_pages_df.mapInArrow(
                _extract_page_features, _PAGE_FEATURES_SCHEMA
            ).withColumn("serial", row_id),
            "traits",
        )
        profiles_df = stage(_build_host_profiles(features_df, min_share), "habits")
        outlines_df = features_df.select("host", "serial", "outline")
        metadata_df = _serialise_host_metadata(profiles_df, "stock")
        partials_df = map_with_host_lookup(
            outlines_df, metadata_df, _aggregate_by_shape, _PARTIAL_WRAPPER_SCHEMA
        )
        for num_groups in _GROUPS_PER_HOST:
            partials_df = (
                partials_df.withColumn("group", pmod("part", lit(num_groups)))
                .repartition("host", "group")
                .sortWithinPartitions("host", "group", "part")
                .mapInArrow(_align_groups, _PARTIAL_WRAPPER_SCHEMA)
            )
        joined_df = partials_df.join(profiles_df.hint("merge"), "host", "left")
        return joined_df.select("host", "names", "wrapper")

    with use_small_batches(spark):
        return stage_and_release(spark, build_wrappers, "wrappers")


def extract_main_text(pages_df: DataFrame, wrappers_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Blocks are joined by line breaks. There is no limit on page length or nesting depth.
    Null HTML or a page without an article yields empty text, and empty input returns no rows. A
    page without a host or a wrapper is analysed in isolation. Rows are not deduplicated, and other
    columns are ignored.
    """
    host_pages_df = pages_df.select(
        _parse_host(), col("page_id").cast("long"), "url", "html"
    )
    metadata_df = _serialise_host_metadata(wrappers_df, "wrapper")
    texts_df = map_with_host_lookup(
        host_pages_df,
        metadata_df,
        _extract_text_batches,
        "page_id long, url string, text string",
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def _parse_host() -> Column:
    """Extract the lower-case host from ``url``, or an empty string if there is none."""
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
    return coalesce(lower(regexp_extract("url", host_pattern, 1)), lit("")).alias(
        "host"
    )


def _build_host_profiles(features_df: DataFrame, min_share: float) -> DataFrame:
    """Return each host's recurring ``names`` with page counts, and recurring texts as ``stock``."""

    def tag_with_kind(kind: str, values: Column | str) -> Column:
        return transform(
            values, lambda v: struct(lit(kind).alias("kind"), v.alias("value"))
        )

    def collect_sorted(kind: str, entry: Column) -> Column:
        return sort_array(collect_list(when(col("kind") == kind, entry)))

    tagged_arrays = (
        tag_with_kind("page", lit([""])),
        tag_with_kind("name", "names"),
        tag_with_kind("text", "texts"),
    )
    has_multiple_stories = (F.min("story") != F.max("story")).alias("stories_differ")
    recurring_df = stage(
        features_df.select(
            "host", xxhash64("story").alias("story"), inline(concat(*tagged_arrays))
        )
        .groupBy("host", "kind", "value")
        .agg(count("*").alias("pages"), has_multiple_stories)
        .filter("stories_differ"),
        "recurring",
    )
    totals_df = recurring_df.filter("kind = 'page'").select(
        "host", col("pages").alias("total")
    )
    # Materialised because adaptive query execution cannot otherwise split a skewed host in the join.
    is_frequent = col("pages") >= min_share * col("total")
    frequent_df = stage(
        recurring_df.join(prepare_lookup_table(totals_df), "host").filter(is_frequent),
        "frequent",
    )
    return frequent_df.groupBy("host").agg(
        collect_sorted("name", struct(col("value").alias("name"), "pages")).alias(
            "names"
        ),
        collect_sorted("text", col("value")).alias("stock"),
    )


def _serialise_host_metadata(hosts_df: DataFrame, column: str) -> DataFrame:
    """Serialise each host's ``names`` and the given column to a JSON string."""
    metadata_json = F.to_json(struct(map_from_entries("names").alias("names"), column))
    return hosts_df.select("host", metadata_json.alias("known"))


def _extract_page_features(batches: Batches) -> Batches:
    string_list_type = pa.list_(pa.string())
    for batch in filter(len, batches):
        pages = (parse_page(page.as_py()) for page in batch["html"])
        stories, names, digests, outlines = zip(*map(traits_of, pages))
        list_columns = {
            "names": pa.array(names, string_list_type),
            "texts": pa.array(digests, string_list_type),
        }
        yield pa.record_batch(
            {
                "host": batch["host"],
                "story": stories,
                **list_columns,
                "outline": outlines,
            }
        )


def _to_record_batches(rows: Iterator[tuple[str, int, Term]]) -> Batches:
    records = (
        {"host": host, "part": part, "wrapper": to_json(term)}
        for host, part, term in rows
    )
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _aggregate_by_shape(host_pages: HostPages) -> Batches:
    parse_profile = lru_cache(_HOST_CACHE_SIZE)(HostProfile.from_json)

    def iter_partial_aggregates() -> Iterator[tuple[str, int, Term]]:
        aggregates, buffered_chars = {}, 0
        for metadata_json, pages in host_pages:
            host = pages["host"][0].as_py()
            profile = parse_profile(metadata_json)
            for outline in pages["outline"].to_pylist():
                expression = build_page_expression(page_from_outline(outline), profile)
                key = host, int(hash_text(shape := str(expression)), 16) >> 1
                buffered_chars += 0 if key in aggregates else len(shape)
                aggregates[key] = (
                    align(aggregates[key], expression)
                    if key in aggregates
                    else expression
                )
            if buffered_chars >= _MAX_BUFFERED_SHAPE_CHARS:
                yield from ((*key, aggregate) for key, aggregate in aggregates.items())
                aggregates, buffered_chars = {}, 0
        yield from ((*key, aggregate) for key, aggregate in aggregates.items())

    return _to_record_batches(iter_partial_aggregates())


def _align_groups(batches: Batches) -> Batches:
    """Merge each sorted group as a stream, combining identical shapes before aligning the rest."""

    def merge_group(rows: Iterator[dict]) -> Term:
        partial_wrappers = (
            reduce(align, (from_json(row["wrapper"]) for row in part_rows))
            for _, part_rows in groupby(rows, itemgetter("part"))
        )
        return reduce(align, partial_wrappers)

    rows = (row for batch in batches for row in batch.to_pylist())
    groups = groupby(rows, itemgetter("host", "group"))
    return _to_record_batches(
        (*key, merge_group(group_rows)) for key, group_rows in groups
    )


def _extract_text_batches(host_pages: HostPages) -> Batches:
    @lru_cache(_HOST_CACHE_SIZE)
    def parse_metadata(metadata_json: str | None) -> tuple[Term, HostProfile]:
        wrapper = (
            from_json(json.loads(metadata_json)["wrapper"], settled)
            if metadata_json
            else Term("")
        )
        return wrapper, HostProfile.from_json(metadata_json)

    def extract_batch(
        metadata_json: str | None, pages: pa.RecordBatch
    ) -> pa.RecordBatch:
        texts = [
            extract_article_text(
                parse_page(page.as_py() or ""), *parse_metadata(metadata_json)
            )
            for page in pages["html"]
        ]
        return pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    return (extract_batch(*host_batch) for host_batch in host_pages)
