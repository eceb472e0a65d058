"""Extract the main text of web pages by removing each site's template.

Every block element's subtree is hashed, Spark counts the hashes per host, and subtrees that recur
across many of a host's pages are removed, regardless of how they are named. Boilerplate that varies
between pages, such as ads and reader comments, can't be detected by frequency and is removed based
on its markup instead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from examlake.llm.batches import as_strings, chunk_bounds, map_texts
from examlake.llm.documents import with_fields
from examlake.llm.hosts import join_host_parts, find_recurring_parts
from examlake.llm.markup import Page

LAYOUT_RATIO = 0.05
PROSE_RATIO = 0.8

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]+\]|[^/?#:\s]+)"
)
_OUTLINE_TYPE = pa.struct({"content": pa.int64(), "parts": pa.list_(pa.int64())})
_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "n_template_subtrees": pa.int64()})


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def _compute_outline(html: str) -> tuple[int, list[int]]:
    page = Page(html)
    return xxh3_64_intdigest(page.main_text().encode()) >> 1, list(
        page.subtree_hashes()
    )


def _extract_page_text(html: str, template: list[int] | None) -> tuple[str, int]:
    page = Page(html)
    matched_hashes = page.subtree_hashes().intersection(template or ())
    return page.main_text(matched_hashes), len(matched_hashes)


def detect_site_templates(
    pages: DataFrame,
    layout_ratio: float = LAYOUT_RATIO,
    prose_ratio: float = PROSE_RATIO,
) -> DataFrame:
    """Return each host's template subtrees as `host, part, pages, host_pages, ratio`.

    A subtree must recur and appear on at least `layout_ratio` of the host's pages. Articles quote
    and repeat each other, so paragraphs and anything inside article markup must reach `prose_ratio`
    instead. Pages are deduplicated by content so that a frequently copied article is not mistaken
    for the template.
    """
    if min(layout_ratio, prose_ratio) <= 0:
        raise ValueError("A template needs ratios above 0.")
    outline_udf = map_texts(
        lambda chunk: [_compute_outline(html) for html in chunk], _OUTLINE_TYPE
    )
    outlines = (
        pages.select(extract_host("url").alias("host"), "html")
        .dropna()
        .select("host", outline_udf("html").alias("outline"))
        .select("host", "outline.*")
    )
    min_ratio = F.when(F.col("part") % 2 == 1, prose_ratio).otherwise(layout_ratio)
    return find_recurring_parts(outlines, identity="content").where(
        F.col("ratio") >= min_ratio
    )


def extract_main_text(
    pages: DataFrame,
    layout_ratio: float = LAYOUT_RATIO,
    prose_ratio: float = PROSE_RATIO,
) -> DataFrame:
    """Add `text` and `n_template_subtrees` to every row of a DataFrame with `url` and `html`.

    The text has one line per block, in page order, with character references decoded and whitespace
    collapsed to single spaces. It is empty, never null, if the page is null, empty or all template.
    Pages without a host have no template and are filtered by markup alone. Duplicate rows are kept
    and get the same text. Pages are parsed in full and without recursion, regardless of length or
    nesting depth.

    Empty input returns no rows. Other columns are preserved unless an output column has the same
    name.
    """

    @F.arrow_udf(from_arrow_type(_EXTRACTION_TYPE))
    def extract_text(html: pa.Array, templates: pa.Array) -> pa.Array:
        chunks = [pa.array([], _EXTRACTION_TYPE)]
        for rows in chunk_bounds(html):
            results = map(
                _extract_page_text, as_strings(html[rows]), templates[rows].to_pylist()
            )
            chunks.append(pa.array(list(results), _EXTRACTION_TYPE))
        return pa.concat_arrays(chunks)

    templates = detect_site_templates(pages, layout_ratio, prose_ratio)
    joined, lookup = join_host_parts(
        pages, extract_host("url"), templates, F.xxhash64("url", "html")
    )
    return with_fields(joined, extract_text("html", lookup.parts)).drop(lookup)
