"""Extracts the main content of web pages based on text density.

With the markup stripped, an article is a run of long, closely spaced lines, whereas boilerplate is
short, link-heavy, or separated by layout elements. Summing line lengths over a sliding window gives
a density curve that rises where the article starts and drops where it ends. Density can also drop
mid-article, at a table or a new section; such gaps are bridged within the article's container.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.llm.corpus import Batches, slice_by_bytes, map_batches, sanitize_text
from rankmargin.llm.html_lines import (
    BOILERPLATE_WEIGHT,
    ROOT_TAGS,
    SUBHEADING_TAGS,
    Element,
    Line,
    extract_lines,
)

# Minimum number of consecutive links, with no text between them, that counts as a menu.
MIN_MENU_LINKS = 3
SENTENCE_TERMINATORS = tuple(".!?。")
# Elements that hold part of an article and are never treated as its container.
FRAGMENT_TAGS = frozenset({"section", "table"})


@dataclass(frozen=True)
class LineBlockConfig:
    """Sliding window size in lines, and density thresholds as fractions of the page's peak.

    A dense region must reach ``surge_share`` and ends where density drops to ``dive_share``.
    """

    window: int = 2
    surge_share: float = 0.2
    dive_share: float = 0.01


class _DenseRegion(NamedTuple):
    """A range of lines with high text density, its weighted length, and its headline's index."""

    start: int
    stop: int
    mass: float
    headline: int | None


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article's ``paragraphs``, and their space-joined ``text``.

    Character references are decoded and whitespace within a paragraph is collapsed. Each input row,
    including duplicates, yields one output row, so empty input gives empty output. Null ids and
    urls are passed through, and other columns are ignored. A null, empty or boilerplate-only page
    has no paragraphs and empty text. Time and memory are linear in page length, with no shuffle.
    """

    def extract_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches, "html"):
            paragraphs = [
                extract_main_paragraphs(html, config)
                for html in batch["html"].to_pylist()
            ]
            yield {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "paragraphs": paragraphs,
            }

    source = pages.select(
        F.expr("bigint(page_id) AS page_id"), "url", sanitize_text("html")
    )
    extracted = map_batches(
        source, extract_batches, "page_id bigint, url string, paragraphs array<string>"
    )
    return extracted.withColumn("text", F.array_join("paragraphs", " "))


def extract_main_paragraphs(
    html: str, config: LineBlockConfig = LineBlockConfig()
) -> list[str]:
    """Return the text of the main article's lines, excluding boilerplate and menus."""
    lines = extract_lines(html)
    in_menu = _flag_menu_lines(lines)
    regions = list(_find_dense_regions(lines, in_menu, config))
    if not regions:
        return []
    main_region = _select_main_region(lines, regions)
    # The cutoff is relative to the article, which may itself be nested in a boilerplate-like element.
    min_weight = (
        10
        * BOILERPLATE_WEIGHT
        * max(line.block.weight for line in lines[main_region.start : main_region.stop])
    )
    is_content = [
        line.block.weight > min_weight and not is_menu
        for line, is_menu in zip(lines, in_menu)
    ]
    expanded_indices = _expand_main_region(lines, regions, main_region, in_menu)
    boundary_candidates = [
        i for i in expanded_indices if is_content[i] and _can_end_an_article(lines[i])
    ]
    extent = range(
        min([main_region.start, *boundary_candidates]),
        max([main_region.stop - 1, *boundary_candidates]) + 1,
    )
    content_indices = [i for i in extent if is_content[i]]
    if len(content_indices) > 1 and _is_section_heading(
        lines[content_indices[-1]], content_indices[-1]
    ):
        content_indices.pop()
    return [lines[i].text for i in content_indices]


def _find_dense_regions(
    lines: list[Line], in_menu: list[bool], config: LineBlockConfig
) -> Iterator[_DenseRegion]:
    """Yield dense regions by thresholding a rolling sum of weighted line lengths.

    Blank rows are inserted at layout boundaries so that density drops there.
    """
    rows: list[int | None] = []
    for i, line in enumerate(lines):
        if line.box is not lines[i - 1].box:
            rows += [None] * config.window
        rows.append(i)
    weighted_lengths = [0 if i is None else lines[i].mass for i in rows]
    # Use a trailing window, so density rises exactly at a line with text.
    densities = [
        sum(weighted_lengths[max(0, row + 1 - config.window) : row + 1])
        for row in range(len(rows))
    ]
    # An article containing the page's only title sets the thresholds, even if other text is longer.
    paragraph_indices = _find_paragraph_lines(lines)
    peak = max(
        [density for density, i in zip(densities, rows) if i in paragraph_indices]
        or densities,
        default=0,
    )
    high_threshold = max(1, config.surge_share * peak)
    low_threshold = config.dive_share * peak
    prev_stop = 0
    for _, run in groupby(
        range(len(rows)), key=lambda row: densities[row] > low_threshold
    ):
        run = list(run)
        if max(densities[row] for row in run) >= high_threshold:
            text_indices = [rows[row] for row in run if weighted_lengths[row]]
            start = text_indices[0]
            stop = text_indices[-1] + 1
            headline = _find_headline(lines, in_menu, prev_stop, start, stop)
            yield _DenseRegion(
                start, stop, sum(weighted_lengths[row] for row in run), headline
            )
            prev_stop = stop


def _find_paragraph_lines(lines: list[Line]) -> set[int]:
    titled_articles = [
        line.block.article for line in lines if line.heading == 2 and line.mass >= 1
    ]
    if len(titled_articles) != 1 or not titled_articles[0]:
        return set()
    indices = range(titled_articles[0].start, titled_articles[0].stop)
    return {i for i in indices if lines[i].block.name == "p" and lines[i].mass >= 1}


def _find_headline(
    lines: list[Line], in_menu: list[bool], search_start: int, start: int, stop: int
) -> int | None:
    """Return the line index of a region's headline, preferring h1 over h2.

    Uses the first heading in the region's container, or else the nearest one after the last menu.
    """
    search_start = max(
        (i for i in range(search_start, start) if in_menu[i]), default=search_start
    )
    min_weight = 10 * BOILERPLATE_WEIGHT * lines[start].block.weight
    headings = [i for i in range(search_start, stop - 1) if lines[i].heading]
    headings = [i for i in headings if lines[i].block.weight > min_weight]
    container_headings = [i for i in headings if lines[i].box is lines[start].box]
    return max(
        container_headings or headings[::-1],
        key=lambda i: lines[i].heading,
        default=None,
    )


def _select_main_region(lines: list[Line], regions: list[_DenseRegion]) -> _DenseRegion:
    """Return the region with the best headline, or else one whose container kind is text-heavy.

    Ties go to the earliest region.
    """
    length_by_kind: Counter = Counter()
    for region in regions:
        length_by_kind[lines[region.start].box.kind] += region.mass
    max_length = max(length_by_kind.values())

    def score_region(region: _DenseRegion) -> tuple:
        in_article = bool(lines[region.start].block.article)
        if region.headline is None:
            return (
                False,
                length_by_kind[lines[region.start].box.kind] >= max_length / 2,
                in_article,
            )
        return True, in_article, lines[region.headline].heading

    return max(regions, key=score_region)


def _expand_main_region(
    lines: list[Line],
    regions: list[_DenseRegion],
    main_region: _DenseRegion,
    in_menu: list[bool],
) -> Iterator[int]:
    """Yield the line indices that extend the main region to the article's whole container.

    If the container is the entire page, only structurally similar lines and dense regions qualify.
    """
    last_menu_index = next(
        (i for i in range(main_region.start - 1, -1, -1) if in_menu[i]), -1
    )

    def is_page_level(element: Element) -> bool:
        spans_page = (
            element.stop - element.start == len(lines)
            or element.start <= last_menu_index
        )
        return spans_page and element.name not in ("article", "main")

    main_box = lines[main_region.start].box
    start = main_region.start if main_region.headline is None else main_region.headline
    container = _find_article_container(lines, regions, main_region, is_page_level)
    if not is_page_level(container):
        include_headline = (
            container.outer
            and container.outer.start <= start
            and not is_page_level(container.outer)
        )
        yield from range(
            min(start, container.start) if include_headline else container.start,
            container.stop,
        )
        return
    has_single_line_boxes = (
        main_region.headline is not None and main_box.stop - main_box.start == 1
    )
    for i in range(
        container.start if main_box.name == "section" else start, container.stop
    ):
        line_box = lines[i].box
        is_continuation = line_box.name in FRAGMENT_TAGS or (
            has_single_line_boxes and line_box.kind == main_box.kind
        )
        if (
            i == start
            or line_box is main_box
            or line_box is container
            or is_continuation
        ):
            yield i
    for region in regions:
        is_same_kind = lines[region.start].box.kind == main_box.kind
        is_article_content = (
            container.name not in ROOT_TAGS or region.mass > main_region.mass
        )
        if start <= region.start < container.stop and (
            is_same_kind or is_article_content
        ):
            yield from range(region.start, region.stop)


def _find_article_container(
    lines: list[Line],
    regions: list[_DenseRegion],
    main_region: _DenseRegion,
    is_page_level: Callable[[Element], bool],
) -> Element:
    """Return the innermost layout element with the main region, its headline and sibling fragments."""
    container = lines[main_region.start].box
    if container.article:
        return container.article
    may_have_siblings = main_region.headline is None or container.looks.classes
    region_boxes = (lines[region.start].box for region in regions)
    if may_have_siblings and any(
        box is not container and box.kind == container.kind for box in region_boxes
    ):
        container = container.outer
    while container.outer and container.name != "main":
        is_fragment = (
            container.name in FRAGMENT_TAGS or container.stop - container.start == 1
        )
        lacks_headline = (
            main_region.headline is not None and main_region.headline < container.start
        )
        preceding_lines = lines[
            max(container.outer.start, container.start - 3) : container.start
        ]
        follows_title = any(
            line.heading == 2 for line in preceding_lines
        ) and not is_page_level(container.outer)
        if not (is_fragment or lacks_headline or follows_title):
            break
        container = container.outer
    return container


def _flag_menu_lines(lines: list[Line]) -> list[bool]:
    """Return a flag per line indicating whether it is part of a run of links.

    A paragraph, or a table cell in an article, counts as prose if it is a single link or a sentence.
    """

    def is_link_only(line: Line) -> bool:
        is_text_block = line.block.name in (
            ("p", "td", "th") if line.block.article else ("p",)
        )
        is_prose = is_text_block and (
            line.links <= 1 or line.text.endswith(SENTENCE_TERMINATORS)
        )
        return not line.own_chars and not is_prose

    flags = []
    for is_link_run, run in groupby(lines, is_link_only):
        link_counts = [line.links for line in run]
        flags += [is_link_run and sum(link_counts) >= MIN_MENU_LINKS] * len(link_counts)
    return flags


def _is_section_heading(line: Line, index: int) -> bool:
    """Return whether the line is a subheading of later lines, to be dropped if they all are."""
    return line.block.name in SUBHEADING_TAGS and index + 1 < line.box.stop


def _can_end_an_article(line: Line) -> bool:
    return bool(line.own_chars or line.heading or line.block.name == "p")
