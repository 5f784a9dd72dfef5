"""Extract the main text of web pages by removing each site's template.

Every subtree of every page is hashed, Spark counts how many of a host's pages contain each one,
and frequent subtrees are removed. This drops menus, banners and footers regardless of their markup.
Boilerplate that frequency cannot detect, such as rotating ads, user comments and the template of a
single-page host, is then removed based on its markup; see :mod:`tideline.llm.page_layout`.

Each page is parsed once, into a materialized table of blocks and digests. No HTML is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tideline.llm import steps
from tideline.llm.arrays import (
    HashIndex,
    to_list_array,
    span_coverage_mask,
    distinct,
    list_lengths,
    lengths_to_offsets,
    owners,
)
from tideline.llm.batches import Columns, map_slices
from tideline.llm.page_layout import PageLayout

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Schema of a parsed page. A subtree's key is its digest XOR the host hash; the low bit flags prose.
_PARSED_COLUMN_TYPES = {
    "content": "bigint",
    "lines": "string",
    "is_main": "array<boolean>",
    "keys": "array<bigint>",
    "firsts": "array<int>",
    "ends": "array<int>",
}


@dataclass(frozen=True)
class TemplateThreshold:
    """How many of a host's pages must contain a subtree for it to be classified as template.

    Sites rotate banners and vary menus by section, so a few pages are enough, regardless of host
    size. Authors also reuse text, so prose within the main content must appear on most pages.
    """

    min_pages: int = 5
    min_prose_share: float = 0.8


def extract_main_text(
    pages: DataFrame, threshold: TemplateThreshold = TemplateThreshold()
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and the counts of removed text blocks for each row.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``n_template_blocks`` counts blocks removed by frequency, and ``n_marked_blocks`` the remaining
    blocks removed by markup. Blocks are joined with newlines, and whitespace within them is
    collapsed to one space. Null or empty HTML yields empty text, a page without a host has no
    template, and duplicate rows are preserved. Memory use is tens of times the page size.
    """
    pages = pages.select(
        "page_id", F.col("url").cast("string"), F.col("html").cast("string")
    )
    id_schema = f"page_id {pages.dtypes[0][1]}, url string"
    schema = ", ".join(
        [id_schema, "host bigint", *map(" ".join, _PARSED_COLUMN_TYPES.items())]
    )
    parsed = map_slices(pages.withColumn("host", _host_hash()), _parse_batch, schema)
    parsed = steps.store(
        parsed.withColumn("page", F.monotonically_increasing_id()), "parsed"
    ).rows
    templates, n_templates = steps.store(
        find_site_templates(parsed, threshold), "templates"
    )

    schema = f"{id_schema}, text string, n_template_blocks int, n_marked_blocks int"
    if n_templates <= steps.MAX_BROADCAST_IDS:
        broadcast_index = pages.sparkSession.sparkContext.broadcast(
            _build_hash_index(templates.toArrow()["key"])
        )
        return map_slices(
            parsed,
            lambda batch: _remove_boilerplate(batch, broadcast_index.value),
            schema,
        )
    matches = parsed.select("page", F.explode("keys").alias("key")).join(
        templates, "key", "left_semi"
    )
    matches = matches.groupBy("page").agg(F.collect_set("key").alias("own"))
    joined = parsed.join(matches, "page", "left")
    return map_slices(
        joined,
        lambda batch: _remove_boilerplate(
            batch, _build_hash_index(batch["own"].flatten())
        ),
        schema,
    )


def find_site_templates(parsed: DataFrame, threshold: TemplateThreshold) -> DataFrame:
    """Return the ``key`` of each subtree that appears on enough of its host's distinct pages.

    Duplicate pages count once, so a mirrored article is not classified as template.
    """
    n_pages = F.count_distinct("content")
    counts = (
        parsed.select("host", "content", F.explode("keys").alias("key"))
        .groupBy("host", "key")
        .agg(n_pages.alias("n"))
        .filter(F.col("n") >= threshold.min_pages)
    )
    totals = parsed.groupBy("host").agg(n_pages.alias("n_pages"))
    is_prose = F.col("key").bitwiseAND(1) == 1
    on_most_pages = F.col("n") >= threshold.min_prose_share * F.col("n_pages")
    counts = steps.store(counts, "subtree-counts").rows
    totals = steps.store(totals, "hosts").rows
    return counts.join(totals, "host").filter(~is_prose | on_most_pages).select("key")


def _host_hash() -> Column:
    hostname = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    return F.when(hostname != "", F.xxhash64(hostname))


def _parse_batch(batch: pa.RecordBatch) -> Columns:
    rows = map(_parse_page, batch["html"].to_pylist(), batch["host"].to_pylist())
    passthrough = {name: batch[name] for name in ("page_id", "url", "host")}
    return passthrough | dict(zip(_PARSED_COLUMN_TYPES, map(list, zip(*rows))))


def _parse_page(html: str | None, host: int | None) -> tuple:
    layout = PageLayout(html)
    subtrees = [] if host is None else list(layout.subtrees())
    content = "\n".join(block.text for block in layout.blocks if block.is_main)
    return (
        xxh64_intdigest(content.encode()) >> 1,
        "\n".join(block.text for block in layout.blocks) or None,
        [block.is_main for block in layout.blocks],
        [(subtree.digest ^ host) & ~1 | subtree.is_prose for subtree in subtrees],
        [subtree.first for subtree in subtrees],
        [subtree.end for subtree in subtrees],
    )


def _build_hash_index(keys: pa.Array | pa.ChunkedArray) -> HashIndex:
    return HashIndex(distinct(keys.to_numpy().view(np.uint64)))


def _remove_boilerplate(batch: pa.RecordBatch, template_index: HashIndex) -> Columns:
    """Remove the blocks in template subtrees, then those whose markup indicates boilerplate."""
    is_main, keys, starts, ends = (
        batch[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("is_main", "keys", "firsts", "ends")
    )
    n_blocks = list_lengths(batch["is_main"])
    matched, _ = template_index.find(keys.view(np.uint64))
    offsets = lengths_to_offsets(n_blocks)[owners(list_lengths(batch["keys"]))[matched]]
    is_template = span_coverage_mask(
        len(is_main), offsets + starts[matched], offsets + ends[matched]
    )

    def count_per_page(mask: np.ndarray) -> np.ndarray:
        return np.bincount(owners(n_blocks)[mask], minlength=len(batch))

    keep_mask = is_main & ~is_template
    blocks = pc.split_pattern(batch["lines"], "\n").flatten().filter(keep_mask)
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": pc.binary_join(to_list_array(blocks, count_per_page(keep_mask)), "\n"),
        "n_template_blocks": count_per_page(is_template),
        "n_marked_blocks": count_per_page(~is_main & ~is_template),
    }
