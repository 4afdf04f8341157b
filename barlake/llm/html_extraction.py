"""Main text extraction from web pages, based on line-block text density.

After stripping the markup (see ``html_lines``), text lengths are summed over a sliding window of
lines. The sum rises sharply where the article begins and drops to zero where it ends, while notices
and teasers form small, distant peaks. The method follows Chen, "General Web Content Extraction
Based on the Line Block Distribution Function" (2010).
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from barlake.llm.corpus import read_table, sanitize_text
from barlake.llm.html_lines import StrippedPage
from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_LINES = 3
SURGE_SHARE = 0.5

# Minimum fraction of the text for the title's container to count as content, not just a heading.
_TITLED_SHARE = 1 / 3


def main_text(
    html: str, block_lines: int = BLOCK_LINES, min_weight_ratio: float = SURGE_SHARE
) -> str:
    """Extract the text from the first to the last significant dense region, one block per line.

    A dense region is a run of nonzero sliding-window sums. It is significant if it has at least
    ``min_weight_ratio`` of the text of the page's largest region, so short articles are found too.
    Lists of links count as one blank line. Text outside the page's marked content has zero weight.
    A title immediately before the first significant region is included.
    """
    page = StrippedPage(html, block_lines)
    if not page.articles and not any(line.own_length for line in page.lines):
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        page = StrippedPage(html, block_lines, trust_names=False)
    line_indices = _non_menu_line_indices(page)
    content_indices = _find_main_content_lines(page)
    weights = [
        page.lines[i].own_length if i in content_indices else 0 for i in line_indices
    ]
    regions = _find_dense_regions(weights, block_lines)
    max_weight = max((weight for _, _, weight in regions), default=0)
    significant_regions = [
        (start, end)
        for start, end, weight in regions
        if weight >= min_weight_ratio * max_weight
    ]
    if not significant_regions:
        return ""
    text_start = significant_regions[0][0]
    text_end = significant_regions[-1][1]
    selected_lines = [
        page.lines[i] for i in line_indices[text_start:text_end] if i is not None
    ]
    if not any(line.is_title for line in selected_lines):
        selected_lines[:0] = [
            line
            for line in page.lines[: line_indices[text_start]][-1:]
            if line.is_title
        ]
    return "\n".join(line.text for line in selected_lines)


def extract_main_text(
    pages: DataFrame,
    block_lines: int = BLOCK_LINES,
    min_weight_ratio: float = SURGE_SHARE,
) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each page's full ``html``.

    The text is empty for null or empty pages and for pages without an article. Rows are processed
    independently with no shuffle, and other columns pass through unchanged.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [
            main_text(html.as_py(), block_lines, min_weight_ratio)
            for html in html_batch
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract(sanitize_text("html")))


def _non_menu_line_indices(page: StrippedPage) -> list[int | None]:
    """Return the indices of the lines outside menus, with None for each blank line.

    A single linked line may be a source or a heading; several in a row are navigation.
    """
    is_link = [3 * line.own_length < len(line.text) for line in page.lines]
    line_indices, blank_count = [], 0
    for i in range(len(page.lines)):
        in_menu = is_link[i] and sum(is_link[max(i - 1, 0) : i + 2]) > 1
        blank_count = max(blank_count, page.blanks[i], in_menu)
        if not in_menu:
            line_indices += [*[None] * blank_count, i]
            blank_count = 0
    return line_indices


def _find_main_content_lines(page: StrippedPage) -> set[int]:
    """Return line indices of ``<main>`` or the page, narrowed to a sole article or title container."""
    lines = dict(enumerate(page.lines))
    main_indices = {i for i, line in lines.items() if line.in_main}
    content_indices = main_indices or set(lines)
    article_indices = {i for i in content_indices if lines[i].in_article}
    if page.articles == 1 and (article_indices or not main_indices):
        return article_indices
    cum_lengths = [
        0,
        *accumulate(
            line.own_length * (i in content_indices) for i, line in lines.items()
        ),
    ]
    cum_titles = [0, *accumulate(line.is_title for line in page.lines)]
    for container in page.boxes:
        has_every_title = (
            cum_titles[container.stop] - cum_titles[container.start]
            == cum_titles[-1]
            > 0
        )
        if (
            has_every_title
            and cum_lengths[container.stop] - cum_lengths[container.start]
            >= _TITLED_SHARE * cum_lengths[-1]
        ):
            return content_indices.intersection(container)
    return content_indices


def _find_dense_regions(
    weights: list[int], block_lines: int
) -> list[tuple[int, int, int]]:
    """Return the start, exclusive end and total weight of each run of nonzero window sums."""
    regions = []
    window_sum = 0
    region_weight = 0
    start = 0
    padding = [0] * block_lines
    for i, (incoming, outgoing) in enumerate(
        zip(weights + padding, padding + weights, strict=True)
    ):
        window_sum += incoming - outgoing
        if window_sum:
            start = start if region_weight else i
            region_weight = region_weight + window_sum
        elif region_weight:
            regions.append((start, i - block_lines + 1, region_weight))
            region_weight = 0
    return regions


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text, with boilerplate removed."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint")
    return extracted_df.select("page_id", "url", "text", n_chars.alias("n_chars"))
