"""Split an HTML page into text blocks, each associated with its tag path.

Parsing is linear in the page size, even for malformed HTML with unclosed, unmatched or truncated tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from tillroll.llm.box_names import BoilerplateLevel, mark_of, split_name_words

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?"""
)
_NUMBERED_NAME_PATTERN = re.compile(r"\b[A-Za-z]++\d++")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Element categories, as defined by HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}


@dataclass(eq=False, slots=True)
class TagPath:
    """A chain of block elements starting at the root. Elements with matching tags and names share a path.

    `names` holds the tokens of the last element's class, id and role, and `mark` is its boilerplate level.
    A container with the role `main` or `article` uses that role as its `tag`.
    `elements` counts the elements that share the path. Elements containing an `h1` (`hold_headline`) get a
    separate path, which distinguishes an article from its siblings when none has a class, id or role.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[str]
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    hold_headline: bool = False
    elements: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int


class Page:
    """A parsed page, with `blocks` in document order and `paths` ordered parents first.

    Text in hidden inline elements and inline ads is excluded from its block.
    """

    def __init__(self, html: str) -> None:
        self.paths = [TagPath(None, "body", frozenset())]
        self.blocks: list[Block] = []
        # Stack of open elements: (tag, path of its content, whether its text is skipped).
        self._open = [("", self.paths[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[offset:])
        self._end_block()
        self._share_paths()

    def _share_paths(self) -> None:
        """Deduplicate paths. This runs after parsing, once it is known which elements contain an `h1`."""
        by_key: dict[tuple, TagPath] = {}
        merged: dict[TagPath | None, TagPath] = {}
        for path in self.paths:
            path.parent = merged.get(path.parent)
            merged[path] = by_key.setdefault(
                (path.parent, path.tag, path.names, path.mark, path.hold_headline), path
            )
            merged[path].elements += 1
        self.paths = list(by_key.values())
        for block in self.blocks:
            block.path = merged[block.path]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags["p"]:
                self._end("p")
            self._end_implied(_IMPLIED_END_TAGS.get(tag, ()))
        elif tag in ("br", "hr"):
            self._end_block()
        is_empty = tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        )
        if (
            is_empty
            or tag in ("html", "head", "body")
            or (tag == "a" and "href" not in attributes.lower())
        ):
            return
        _, path, is_skipped = self._open[-1]
        if tag in _BLOCK_TAGS:
            path = ancestor = TagPath(path, *_parse_element(tag, attributes))
            self.paths.append(path)
            while tag == "h1" and ancestor and not ancestor.hold_headline:
                ancestor.hold_headline, ancestor = True, ancestor.parent
        elif tag in _NON_TEXT_TAGS or (tag != "a" and self._intrudes(tag, attributes)):
            is_skipped = True
        self._open.append((tag, path, is_skipped))
        self._open_tags[tag] += 1

    def _intrudes(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate. Code is exempt, as its `comment` spans are content."""
        is_code = self._open_tags["pre"] or self._open_tags["code"]
        return (
            not is_code
            and _parse_element(tag, attributes)[2] is BoilerplateLevel.FOREIGN
        )

    def _end(self, tag: str) -> None:
        if tag in ("p", "br"):
            self._end_block()
        if not self._open_tags[tag]:
            return
        # An inline end tag never closes a block element that was opened inside it.
        while tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS:
            closed_tag = self._open[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_implied(self, tags: set[str]) -> None:
        while (innermost := self._open[-1][1].tag) in tags:
            self._end(innermost)

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(text := unescape(text))
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _parse_element(
    tag: str, attributes: str
) -> tuple[str, frozenset[str], BoilerplateLevel]:
    """Return the tag, name tokens and boilerplate level for an element's path."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, elem_id, role = (attrs.get(name, "") for name in ("class", "id", "role"))
    names = frozenset(
        [
            *split_name_words(f"{classes} {elem_id} {role}"),
            *_NUMBERED_NAME_PATTERN.findall(classes.lower()),
        ]
    )
    levels = [
        *map(mark_of, f"{classes} {role}".split()),
        mark_of(elem_id, tag == "section" or tag in HEADING_TAGS),
    ]
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    has_role = tag in ("div", "section") and role.lower() in ("article", "main")
    return (
        role.lower() if has_role else tag,
        names,
        BoilerplateLevel.FOREIGN if is_hidden else max(levels),
    )
