"""Extract the main text of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). The paragraphs of an article share
one tag path, which accumulates long, punctuated text, whereas menu paths contain short links.

1. Compute text length and punctuation counts for each path, both in total and per block.
2. Combine the four ratios into one score, weighted by the tags and element names on the path.
   Prose is not excluded by an ambiguous name alone. The weight of a thread (repeated containers with one
   byline each) is divided by its size, so many comments never outweigh the article. A thread after the
   article's last paragraph gets zero weight unless it is a dialogue.
3. Smooth the scores over the path tree, which boosts the headings, lists and captions located
   among high-scoring paragraphs.
4. Select the blocks whose paths reach a given fraction of the maximum score.

Pages are processed independently, so there is no shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.box_names import BoilerplateLevel
from tillroll.llm.corpus import Corpus
from tillroll.llm.html_blocks import HEADING_TAGS, Block, Page, TagPath
from tillroll.llm.tasks import Columns, map_texts

THRESHOLD = 0.6

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_ARTICLE_NAMES = frozenset("article entry main post story".split())
# Text content elements, as opposed to layout containers.
_TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？।؟،]")
# Patterns for comment section headings, keywords in comment bylines, and interview turn labels.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\w+ )?(?:comments?|repl(?:y|ies))\W*\d*\W*|\d+ responses?\b.*|(?:what )?readers?\W.*|(?:leave|add|post) a \w+",
    re.IGNORECASE,
)
_COMMENT_CUE_PATTERN = re.compile(
    r"(?i)\b(?:ago|commented|posted|replied|reply|said|says|today|wrote|yesterday|20\d\d)\b"
)
_TURN_LABEL_PATTERN = re.compile(
    r".*[?:？：]|(?:q|a|question|answer|interviewer)\W*", re.IGNORECASE
)

_ARTICLE_WEIGHT = 6
_HEADLINE_WEIGHT = 3
# Weight for containers that have no heading and end before the headline.
_PREAMBLE_WEIGHT = 0.25
# Weight for prose in an ambiguously named container, with no other evidence that it is part of the article.
_AMBIGUOUS_WEIGHT = 0.25
# Blocks that average fewer characters than this may be bylines.
_BYLINE_CHARS = 60
# The fraction of a path's score that propagates beyond its container.
_SMOOTHING_DECAY = 0.5


@dataclass(slots=True)
class _PathStats:
    """Aggregated block statistics for one path, plus features derived from its ancestors and descendants.

    `has_*` flags describe direct children and `holds_*` flags describe the whole subtree. The first and last
    block may belong to descendants. `bylines` contains the texts of the subtree's short-text paths, keyed by
    block count. `in_text` is true inside an article element, or inside a main element that acts as one.
    """

    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    chars_below: int = 0
    links_below: int = 0
    marks_below: int = 0
    paths_below: int = 0
    first_block: float = math.inf
    last_block: int = -1
    short_texts: list[str] = field(default_factory=list)
    bylines: dict[int, list[str]] = field(default_factory=dict)
    has_headline: bool = False
    has_paragraphs: bool = False
    holds_article: bool = False
    holds_article_element: bool = False
    holds_heading: bool = False
    holds_thread: bool = False
    in_article: bool = False
    in_text: bool = False
    in_thread: bool = False
    weight: float = 1.0
    smoothed: float = 0.0

    @property
    def strength(self) -> float:
        """The path's score: the weighted geometric mean of total and per-block length and punctuation counts."""
        n_blocks = max(self.blocks, 1)
        return (
            self.weight
            * (
                self.chars**2
                / n_blocks
                * (1 + self.marks)
                * (1 + self.marks / n_blocks)
            )
            ** 0.25
        )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the blocks of a page whose paths reach `threshold` times the maximum score, one per line."""
    page = Page(html)
    path_stats = _aggregate_path_stats(page)
    _assign_weights(path_stats)
    _exclude_trailing_comments(path_stats, page.blocks)
    _smooth_scores(path_stats)
    min_score = threshold * max(stats.smoothed for stats in path_stats.values())
    has_headline = any(
        path.tag == "h1" and stats.weight and stats.smoothed >= min_score
        for path, stats in path_stats.items()
    )

    def is_content(block: Block) -> bool:
        stats = path_stats[block.path]
        tag = block.path.tag
        is_link = stats.link_chars > 2 * stats.chars and 2 * block.link_chars > len(
            block.text
        )
        is_menu = (
            is_link
            and tag not in HEADING_TAGS
            and not (stats.in_article and tag == "p")
        )
        # A headline is often one or two containers away from the body. If it is a link, it is the site name.
        threshold_scale = (
            _SMOOTHING_DECAY**2 if tag == "h1" and not (is_link or has_headline) else 1
        )
        return (
            stats.weight > 0
            and not is_menu
            and stats.smoothed >= min_score * threshold_scale > 0
        )

    content = list(filter(is_content, page.blocks))
    if (
        len(content) > 1
        and content[-1].path.tag in HEADING_TAGS
        and _COMMENTS_HEADING_PATTERN.fullmatch(content[-1].text)
    ):
        content.pop()
    return "\n".join(block.text for block in content)


def extract_main_text(
    pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return the `keep` columns and the main `text` extracted from each row's `html`.

    The text contains the article and its headline, and excludes menus, headers, footers, sidebars, notices,
    ads, forms, scripts, styles, markup and reader comments. Character references are decoded. Whitespace
    within a block is collapsed to one space, and blocks are joined with newlines. `<br>` also ends a block.
    A null or empty page, or one without an article, yields an empty string. Duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows. Pages are never truncated.
    """

    def extract(html_array: pa.Array) -> Columns:
        return [[main_text(html or "") for html in html_array.to_pylist()]]

    return map_texts(pages.select(*keep, "html"), extract, "text string", column="html")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every page, with its length in code points."""
    return extract_main_text(Corpus(spark, data_dir).pages).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _aggregate_path_stats(page: Page) -> dict[TagPath, _PathStats]:
    path_stats = {path: _PathStats() for path in page.paths}
    for index, block in enumerate(page.blocks):
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.chars += len(block.text) - block.link_chars
        stats.link_chars += block.link_chars
        stats.marks += len(_PUNCTUATION_PATTERN.findall(block.text))
        stats.first_block, stats.last_block = min(stats.first_block, index), index
        stats.short_texts += [block.text] * (len(block.text) < 2 * _BYLINE_CHARS)
    for path, stats in reversed(path_stats.items()):
        is_heading = path.tag in HEADING_TAGS and stats.chars > 0
        stats.chars_below += stats.chars
        stats.links_below += stats.link_chars
        stats.marks_below += stats.marks
        stats.paths_below += stats.blocks > 0
        is_short = stats.chars + stats.link_chars < _BYLINE_CHARS * stats.blocks
        if is_short and not (is_heading and path.tag in ("h1", "h2", "h3")):
            stats.bylines[stats.blocks] = stats.short_texts
        has_prose = stats.chars_below > _BYLINE_CHARS * path.elements
        stats.holds_thread |= (
            _is_thread(path, stats) and has_prose and not stats.holds_heading
        )
        stats.holds_article |= path.hold_headline or path.tag == "main"
        if path.parent and (stats.holds_article or not _is_marked_boilerplate(path)):
            parent = path_stats[path.parent]
            parent.chars_below += stats.chars_below
            parent.links_below += stats.links_below
            parent.marks_below += stats.marks_below
            parent.paths_below += stats.paths_below
            parent.first_block = min(parent.first_block, stats.first_block)
            parent.last_block = max(parent.last_block, stats.last_block)
            parent.bylines |= stats.bylines
            parent.has_headline |= path.tag == "h1"
            parent.has_paragraphs |= path.tag == "p" and stats.blocks > 1 and has_prose
            parent.holds_heading |= stats.holds_heading or is_heading
            parent.holds_thread |= stats.holds_thread
            parent.holds_article |= stats.holds_article
            parent.holds_article_element |= (
                stats.holds_article_element or path.tag == "article"
            )
    return path_stats


def _assign_weights(path_stats: dict[TagPath, _PathStats]) -> None:
    """Assign zero weight to boilerplate paths, and boost paths inside an article or next to a headline."""
    root, *_ = path_stats.values()
    headline_index = min(
        (
            stats.first_block
            for path, stats in path_stats.items()
            if path.tag == "h1" and stats.chars
        ),
        default=0,
    )
    for path, stats in path_stats.items():
        if not path.parent:
            continue
        parent = path_stats[path.parent]
        stats.in_article = parent.in_article or path.tag == "article"
        acts_as_article = path.tag == "main" and (
            stats.has_headline or not stats.holds_article_element
        )
        stats.in_text = parent.in_text or stats.in_article or acts_as_article
        stats.in_thread = parent.in_thread or _is_thread(path, stats)
        is_header = path.tag == "header" or "header" in path.names
        introduces_text = parent.weight > 1 or (
            path.hold_headline and parent.has_paragraphs and parent is not root
        )
        is_site_header = (
            is_header and not introduces_text and path.names.isdisjoint(_ARTICLE_NAMES)
        )
        # Some sites wrap everything in a form, or in a container with a name like "with-sidebar".
        is_wrapper = stats.holds_article and 2 * stats.chars_below > root.chars_below
        # If an article has only a headline and a container, that container is the body regardless of its name.
        is_body = (
            parent.in_article
            and parent.chars_below < 2 * _BYLINE_CHARS < stats.chars_below
            and not parent.marks_below
        )
        is_exempt = is_wrapper or (is_body and path.mark is BoilerplateLevel.FURNITURE)
        is_ambiguous = path.mark is BoilerplateLevel.DOUBTFUL and not (
            stats.holds_article or path.tag in HEADING_TAGS
        )
        if (
            path.tag in _BOILERPLATE_TAGS
            or is_site_header
            or (_is_marked_boilerplate(path) and not is_exempt)
        ):
            stats.weight = 0.0
        elif (is_ambiguous and not _is_prose(stats)) or (
            not stats.in_article and _is_link_container(path, stats)
        ):
            stats.weight = 0.0
        elif (
            is_ambiguous
            and path.tag != "article"
            and not (parent.in_text or parent.has_headline)
        ):
            stats.weight = parent.weight * _AMBIGUOUS_WEIGHT
        elif path.tag == "article" and parent.in_article and not is_wrapper:
            # In HTML, a nested article represents a comment on the enclosing one.
            stats.weight = 0.0
        elif _is_thread(path, stats) and not parent.in_article:
            stats.weight = parent.weight / path.elements
        elif path.tag in ("article", "main"):
            stats.weight = min(parent.weight, _ARTICLE_WEIGHT) * _ARTICLE_WEIGHT
        elif (
            stats.last_block < headline_index <= parent.last_block
            and not stats.holds_heading
        ):
            stats.weight = parent.weight * _PREAMBLE_WEIGHT
        else:
            stats.weight = parent.weight and max(
                parent.weight, _HEADLINE_WEIGHT * stats.has_headline
            )


def _exclude_trailing_comments(
    path_stats: dict[TagPath, _PathStats], blocks: list[Block]
) -> None:
    """Assign zero weight to comment or teaser containers that follow the article's last paragraph."""
    body_candidates = [
        stats
        for path, stats in path_stats.items()
        if stats.weight > 1
        and stats.chars > _BYLINE_CHARS * stats.blocks
        and not (stats.in_thread or path.tag in HEADING_TAGS)
    ]
    if not body_candidates:
        return
    article_end = max(body_candidates, key=lambda stats: stats.strength).last_block
    for path, stats in path_stats.items():
        if not path.parent:
            continue
        parent = path_stats[path.parent]
        follows_article = (
            article_end < stats.first_block < len(blocks) and not stats.holds_article
        )
        if not parent.weight or (
            follows_article and _is_comment_section(path, stats, parent, blocks)
        ):
            stats.weight = 0.0


def _is_comment_section(
    path: TagPath, stats: _PathStats, parent: _PathStats, blocks: list[Block]
) -> bool:
    """Return whether a trailing container holds comments. Inside an article element, a byline is not enough."""
    previous, first = blocks[stats.first_block - 1 : stats.first_block + 1]
    is_short = len(first.text) < _BYLINE_CHARS
    if any(
        block.path.tag in HEADING_TAGS
        and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        for block in (previous, first)
    ):
        return path.tag in ("article", "div", "ol", "section", "ul")
    is_labelled = (
        is_short
        and first.path.tag in ("div", "h4", "h5", "h6", "p")
        and not first.text.endswith(".")
    )
    if path.tag in _TEXT_TAGS or not (
        stats.holds_thread or (is_labelled and stats.paths_below > 1)
    ):
        return False
    bylines = stats.bylines[max(stats.bylines)] if stats.holds_thread else [first.text]
    if (
        all(map(_COMMENT_CUE_PATTERN.search, bylines))
        and first.path.tag not in HEADING_TAGS
    ):
        return True
    if _is_dialogue(bylines):
        return False
    if not stats.holds_thread:
        return not parent.in_article and (
            first.path.tag not in HEADING_TAGS or path.tag == "article"
        )
    return not parent.in_article or len(set(bylines)) > 1 or not _is_thread(path, stats)


def _is_dialogue(labels: list[str]) -> bool:
    """Return whether the labels are questions or the names of a few alternating speakers."""
    is_alternating = len(set(labels)) < min(len(labels), 4) and all(
        prev != curr for prev, curr in pairwise(labels)
    )
    return is_alternating or 2 * sum(
        bool(_TURN_LABEL_PATTERN.fullmatch(label)) for label in labels
    ) >= len(labels)


def _is_link_container(path: TagPath, stats: _PathStats) -> bool:
    """Return whether a container holds only links and an optional heading."""
    is_container = path.tag in ("div", "section") and not stats.holds_article
    return is_container and stats.chars_below < min(
        _BYLINE_CHARS, stats.links_below / 2
    )


def _is_prose(stats: _PathStats) -> bool:
    """Return whether a container holds prose, as opposed to links, labels or a thread."""
    return (
        stats.marks_below > 0
        and stats.chars_below > max(_BYLINE_CHARS, 4 * stats.links_below)
        and not stats.holds_thread
    )


def _is_marked_boilerplate(path: TagPath) -> bool:
    """Return whether the tag or names of the path's last element mark it as boilerplate."""
    return (
        path.tag in _BOILERPLATE_TAGS
        or path.tag == "form"
        or path.mark >= BoilerplateLevel.FURNITURE
    )


def _is_thread(path: TagPath, stats: _PathStats) -> bool:
    """Return whether the path matches multiple containers that each have a short byline alongside their text."""
    has_bylines = (
        path.elements > 1 and path.elements in stats.bylines and stats.paths_below > 1
    )
    return (
        has_bylines and path.tag in ("article", "div", "li") and not stats.holds_article
    )


def _smooth_scores(path_stats: dict[TagPath, _PathStats]) -> None:
    """Propagate each path's score throughout its container, and with decay to the enclosing containers."""
    for path, stats in reversed(path_stats.items()):
        stats.smoothed = max(stats.smoothed, stats.strength)
        if path.parent:
            parent = path_stats[path.parent]
            is_text_part = (
                path.tag in _TEXT_TAGS
                or parent.in_text
                or (path.tag == "section" and parent.has_headline)
            )
            parent.smoothed = max(
                parent.smoothed,
                stats.smoothed * (1 if is_text_part else _SMOOTHING_DECAY),
            )
    max_score = max(stats.smoothed for stats in path_stats.values())
    headline_containers = {
        (path.parent, path.tag, path.names)
        for path in path_stats
        if path.hold_headline and path.names
    }
    paragraph_parents = {path.parent for path in path_stats if path.tag == "p"}
    subtree_scores = {path: stats.smoothed for path, stats in path_stats.items()}
    for path, stats in path_stats.items():
        if path.parent:
            parent = path_stats[path.parent]
            # A lead or continuation is a sibling of the headline, or has the same names as the headline's container.
            is_headline_sibling = (
                parent.has_headline
                and path.parent.parent
                and path in paragraph_parents
                and _is_prose(stats)
            )
            is_continuation = is_headline_sibling or (
                not path.hold_headline
                and (path.parent, path.tag, path.names) in headline_containers
            )
            stats.smoothed = max(
                stats.smoothed,
                parent.smoothed,
                min(subtree_scores[path.parent] / _SMOOTHING_DECAY, max_score)
                * bool(is_continuation),
            )
