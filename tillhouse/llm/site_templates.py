"""Extract the main text of web pages by removing site templates and boilerplate.

Based on Gibson, Punera and Tomkins, "The Volume and Evolution of Web Page Templates" (2005). Every
block-level subtree is hashed, Spark counts the hashes per host, and those that recur on many of a
host's pages form its template. Boilerplate that varies between pages, such as adverts and
comments, does not recur, so markup heuristics then separate the article from the rest.

Pages are parsed twice so that the counting step shuffles only hashes.
"""

from collections.abc import Container
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from tillhouse.llm import ragged
from tillhouse.llm.documents import normalized_text
from tillhouse.llm.html_tree import HEADINGS, Element, Page, Role
from tillhouse.llm.workers import Columns, map_batches, with_batch_columns
from tillhouse.operators.columns import make_unique_name
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

# Outside a marked-up article, a block with at least this link density is treated as a menu.
MENU_LINK_DENSITY = 0.6

_PROSE_TAGS = HEADINGS | {"p"}
_SUBTREES_TYPE = "array<struct<digest: bigint, min_share: double>>"


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and share of a host's pages that must contain a subtree for it to be template.

    Prose (paragraphs, headings and anything inside an article) has the highest threshold, because
    authors quote each other and themselves. Boilerplate identified by markup ("furniture") has the
    lowest, because menus and footers come in many variants. The thresholds also bound the size of
    a host's template to the average number of subtrees per page divided by the share.
    """

    min_pages: int = 4
    min_furniture_share: float = 0.01
    min_share: float = 0.2
    min_prose_share: float = 0.6

    def share_for(self, element: Element) -> float:
        is_prose = (
            element.in_article
            or element.role is Role.ARTICLE
            or element.tag in _PROSE_TAGS
        )
        return self.min_prose_share if is_prose else self.min_share


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null for a null or relative URL."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return nullif(lower(regexp_extract(url, pattern, 1)), lit(""))


def learn_templates(
    pages: DataFrame, recurrence: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the ``template`` subtree hashes for each ``host`` that has a template.

    ``pages`` must have ``url`` and ``html`` columns. Pages are deduplicated by content within each
    host, so an article served at many URLs is not mistaken for a template. Pages without a host
    are ignored.
    """
    host_pages = pages.select(
        extract_host(col("url")).alias("host"), normalized_text("html")
    )
    hashed = map_batches(
        host_pages.filter(col("host").isNotNull()),
        partial(_hash_subtrees, recurrence=recurrence),
        f"host string, content {_SUBTREES_TYPE}, furniture {_SUBTREES_TYPE}",
    )
    deduplicated = hashed.groupBy("host", "content").agg(
        F.min("furniture").alias("furniture")
    )
    subtrees = concat("content", "furniture").alias("subtrees")
    page_subtrees = materialize(deduplicated.select("host", subtrees), "subtrees")
    page_counts = materialize(
        page_subtrees.groupBy("host").agg(count("*").alias("all_pages")), "hosts"
    )
    recurring = (
        page_subtrees.select("host", inline("subtrees"))
        .groupBy("host", "digest")
        .agg(count("*").alias("pages"), F.max("min_share").alias("min_share"))
        .filter(col("pages") >= recurrence.min_pages)
    )
    templates = (
        lookup(
            materialize(recurring, "recurring"), page_counts, "host", spread_by="digest"
        )
        .filter(col("pages") >= col("min_share") * col("all_pages"))
        .groupBy("host")
        .agg(sort_array(collect_list("digest")).alias("template"))
    )
    return materialize(templates, "templates")


def extract_text(
    pages: DataFrame, templates: DataFrame, use_markup: bool = True
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and the ``n_template_blocks`` removed.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines; ``<br>`` ends a block. A null page, or one without main text,
    yields an empty string. If the host is null or has no template, only markup heuristics apply.
    Duplicate rows are kept, and other columns pass through unless they share a name with an added
    column.

    :param use_markup: whether to also remove boilerplate identified by markup.
    """
    row = struct("*").alias("page")
    host = extract_host(col("url")).alias("host")
    joined = lookup(pages.select(row, host), templates, "host", spread_by="page")
    template_col = make_unique_name("template", pages.columns, "_")
    joined = joined.select("page.*", coalesce("template", array()).alias(template_col))
    return with_batch_columns(
        joined,
        partial(_extract_text_batch, use_markup=use_markup),
        [normalized_text("html"), col(template_col)],
        "text string, n_template_blocks bigint",
    ).drop(template_col)


def extract_main_text(
    html: str, template: Container[int] = (), use_markup: bool = True
) -> tuple[str, int]:
    """Return the main text of one page and the number of template blocks removed."""
    page = Page(html)
    template_mask = _coverage_mask(
        page, [element for element in page.elements if element.digest in template]
    )
    keep_mask = bytearray(not is_template for is_template in template_mask)
    if use_markup:
        keep_mask = _article_mask(
            page, bytearray(map(min, keep_mask, _non_boilerplate_mask(page)))
        )
    return "\n".join(compress(page.blocks, keep_mask)), sum(template_mask)


def _non_boilerplate_mask(page: Page) -> bytearray:
    """Return a mask of blocks not marked up as menus, adverts, comments or other boilerplate."""
    cum_chars = [0, *accumulate(map(len, page.blocks))]
    cum_landmarks = _cumulative_start_counts(
        page, [e for e in page.elements if e.tag == "h1" or e.role is Role.MAIN]
    )
    boilerplate, article_headers = [], []
    for element in page.elements:
        if element.role is Role.HEADER and element.in_article:
            article_headers.append(element)
        elif element.role in (Role.HEADER, Role.FURNITURE) or _is_comment(element):
            # Some sites wrap the whole page in a form, or name a wrapper after its sidebar.
            has_most_text = 2 * _range_sum(cum_chars, element) > cum_chars[-1]
            if not (has_most_text and _range_sum(cum_landmarks, element)):
                boilerplate.append(element)
    headings = [element for element in page.elements if element.tag in HEADINGS]
    flags = zip(
        *(
            _coverage_mask(page, elements)
            for elements in (boilerplate, article_headers, headings)
        )
    )
    return bytearray(
        not excluded and (heading or not header) for excluded, header, heading in flags
    )


def _article_mask(page: Page, keep_mask: bytearray) -> list[bool]:
    """Restrict ``keep_mask`` to blocks inside marked-up articles. Fall back to the non-menu blocks
    of the smallest element that contains a title and most of the text."""
    cum_kept = [0, *accumulate(keep_mask)]
    remaining = [element for element in page.elements if _range_sum(cum_kept, element)]
    cum_titles = _cumulative_start_counts(page, [e for e in remaining if e.tag == "h1"])
    titled = [
        e for e in remaining if _range_sum(cum_titles, e) and e.tag not in HEADINGS
    ]
    cum_chars = [
        0,
        *accumulate(len(text) * keep for text, keep in zip(page.blocks, keep_mask)),
    ]

    scope = [e for e in titled if e.role is Role.ARTICLE]
    articles = [e for e in remaining if e.role is Role.ARTICLE]
    if not scope and (
        not titled
        or 2 * sum(_range_sum(cum_chars, e) for e in articles) > cum_chars[-1]
    ):
        scope = articles
    if not scope:
        for index, (text, link_chars) in enumerate(
            zip(page.blocks, page.link_characters)
        ):
            is_title = cum_titles[index + 1] > cum_titles[index]
            keep_mask[index] &= is_title or link_chars < MENU_LINK_DENSITY * len(text)
        candidates = [
            e
            for e in titled
            if _range_sum(cum_kept, e) > 1
            and 2 * _range_sum(cum_chars, e) > cum_chars[-1]
        ]
        scope = candidates[:1] or [e for e in remaining if e.role is Role.MAIN]
    return (
        list(map(min, keep_mask, _coverage_mask(page, scope)))
        if scope
        else list(keep_mask)
    )


def _is_comment(element: Element) -> bool:
    """Return whether the element is a nested article, the HTML convention for user comments."""
    return element.role is Role.ARTICLE and element.in_article


def _coverage_mask(page: Page, elements: list[Element]) -> list[bool]:
    """Return a mask of blocks inside any of ``elements``, in linear time regardless of nesting."""
    deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _cumulative_start_counts(page: Page, elements: list[Element]) -> list[int]:
    starts = {element.first for element in elements}
    return [0, *accumulate(index in starts for index in range(len(page.blocks)))]


def _range_sum(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]


def _hash_subtrees(
    hosts: pa.Array, pages: pa.Array, recurrence: TemplateThresholds
) -> Columns:
    """Return each page's distinct subtree hashes with their minimum share thresholds.

    Boilerplate is returned separately so that differing adverts do not prevent page deduplication.
    Only the outermost subtree of each boilerplate section is counted."""
    content_rows, boilerplate_rows = [], []
    for page in map(Page, ragged.to_object_array(pages)):
        cum_kept = [0, *accumulate(_non_boilerplate_mask(page))]
        content, boilerplate, boilerplate_start = {}, {}, len(page.blocks)
        for element in reversed(page.elements):
            n_kept = _range_sum(cum_kept, element)
            if n_kept == element.end - element.first:
                content[element.digest] = recurrence.share_for(element)
            elif not n_kept and element.first < boilerplate_start:
                boilerplate[element.digest] = recurrence.min_furniture_share
                boilerplate_start = element.first
        content_rows.append(sorted(content.items()))
        boilerplate_rows.append(
            [entry for entry in boilerplate.items() if entry[0] not in content]
        )
    return hosts, content_rows, boilerplate_rows


def _extract_text_batch(
    pages: pa.Array, templates: pa.ListArray, use_markup: bool
) -> Columns:
    results = [
        extract_main_text(html, set(template.tolist()), use_markup)
        for html, template in zip(
            ragged.to_object_array(pages), ragged.to_object_array(templates)
        )
    ]
    return [text for text, _ in results], [n_removed for _, n_removed in results]
