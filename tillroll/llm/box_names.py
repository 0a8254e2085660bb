"""Boilerplate detection based on an HTML element's classes, ID and role.

Each class name is evaluated as a whole and classified by its last word, ignoring layout words:
`fb-comments` and `comment-list` indicate comments, while `side-effects` and `share-enabled` are ambiguous.
"""

from __future__ import annotations

import re
from enum import IntEnum

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Keywords for elements that are never article content, regardless of how much text they contain.
_NON_ARTICLE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts comment commentlist comments disqus replies reply respond "
    "sponsor sponsored".split()
)
# Keywords for site boilerplate, such as navigation and banners.
_BOILERPLATE_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "share sidebar signup subscribe toolbar topbar widget".split()
)
# Keywords that indicate boilerplate on their own but also appear in the names of article sections.
_STANDALONE_BOILERPLATE_WORDS = frozenset(
    "recommended related sharing side social".split()
)
_AMBIGUOUS_WORDS = _STANDALONE_BOILERPLATE_WORDS | {"alert", "discussion"}
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content form holder inner "
    "item items left links list main outer panel post posts primary right secondary section slot stories text thread "
    "top unit wrap wrapper".split()
)
# Classes with one of these prefixes describe a property or topic rather than the element's purpose.
_QUALIFIERS = frozenset("cat category has no tag topic with without".split())
_HIDDEN_CLASSES = frozenset(
    "d-none hidden is-hidden screen-reader-text sr-only visually-hidden".split()
)


class BoilerplateLevel(IntEnum):
    """Confidence that an element is not part of the article."""

    NONE = 0
    DOUBTFUL = 1
    FURNITURE = 2
    FOREIGN = 3


def split_name_words(name: str) -> list[str]:
    """Split a name such as `site-header` or `cookieNotice` into lowercase words."""
    return [word.lower() for word in _WORD_PATTERN.findall(name)]


def mark_of(name: str, is_anchor: bool = False) -> BoilerplateLevel:
    """Return the boilerplate level of a class, role or ID.

    Set `is_anchor` for a section or heading ID generated from its title.
    """
    words = split_name_words(name)
    if name.lower() in _HIDDEN_CLASSES and not is_anchor:
        return BoilerplateLevel.FOREIGN
    keywords = [word for word in words if word not in _LAYOUT_WORDS]
    if not keywords or words[0] in _QUALIFIERS:
        return BoilerplateLevel.NONE
    if keywords[-1] in _NON_ARTICLE_WORDS and (len(keywords) == 1 or not is_anchor):
        return BoilerplateLevel.FOREIGN
    if (
        keywords[-1] in _BOILERPLATE_WORDS
        or set(keywords) <= _STANDALONE_BOILERPLATE_WORDS
    ) and not is_anchor:
        return BoilerplateLevel.FURNITURE
    has_hint = any(
        word in vocab
        for word in keywords
        for vocab in (_NON_ARTICLE_WORDS, _BOILERPLATE_WORDS, _AMBIGUOUS_WORDS)
    )
    return BoilerplateLevel.DOUBTFUL if has_hint else BoilerplateLevel.NONE
