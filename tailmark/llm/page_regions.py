"""Classify a page's blocks as boilerplate, main content or side content based on their markup.

Tags and attribute names are only hints. A form or a ``sidebar-right`` may wrap the whole page, and an ``article`` may
be a teaser, so each hint is weighed against the element's share of the page's text.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

# Block zones. ``FURNITURE`` is boilerplate and ``STORY`` is main content. ``ASIDE`` is unmarked text on a page whose
# main content is marked elsewhere.
FURNITURE, ASIDE, UNMARKED, STORY = range(4)

# Minimum share of the page's text for a suspected boilerplate element to be treated as a wrapper.
WRAPPER_SHARE = 2 / 3

# Minimum share of the page's text for an element's content hint to be trusted.
ARTICLE_SHARE = 1 / 3

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords in class, id and role attributes that indicate user comments, other boilerplate, content and generic layout.
_COMMENT_WORDS = frozenset("comment comments related replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo share sidebar social sponsor sponsored subscribe teaser widget".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
_LAYOUT_WORDS = frozenset(
    "area bar block body box container inner item list section slot text wrap wrapper".split()
)

# Matches a name in an attribute value, excluding state modifiers such as has-sidebar or comments-open.
_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?!(?:category|has|no|tag|with)-)[\w-]++(?<!-open)(?<!-closed)(?<!abled)"
)


class RegionHint(Enum):
    CERTAIN = auto()
    NAMED = auto()
    SUSPECTED = auto()
    CONTENT = auto()
    MAIN = auto()


@dataclass(eq=False)
class Region:
    """An element with a hint, or the page root. ``own_chars`` counts non-link text outside any nested region."""

    parent: "Region | None" = None
    hint: RegionHint | None = None
    kind: tuple[str, str] = ("", "")
    own_chars: int = 0
    zone: int = UNMARKED

    def __post_init__(self):
        self.is_content = self.hint in (RegionHint.CONTENT, RegionHint.MAIN)
        self.in_content = self.is_content or bool(
            self.parent and self.parent.in_content
        )

    def lies_in(self, other: "Region") -> bool:
        region = self
        while region not in (other, None):
            region = region.parent
        return region is other


def infer_region_hint(
    tag: str, attributes: Mapping[str, str], parent: Region
) -> RegionHint | None:
    """Infer an element's hint from its tag and attributes.

    A name indicates boilerplate if its last non-layout word is a boilerplate keyword, and is suspect if another is.
    """
    if tag == "main" or attributes.get("role") == "main":
        return RegionHint.MAIN
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.in_content):
        return RegionHint.CERTAIN
    raw_names = _NAME_PATTERN.findall(
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
    )
    names = [re.findall("[a-z]+", name.partition("-with-")[0]) for name in raw_names]
    names = [
        words
        for name in names
        if (words := [word for word in name if word not in _LAYOUT_WORDS])
    ]
    has_content_name = any(_CONTENT_WORDS.issuperset(words) for words in names)
    boilerplate_words = (
        _BOILERPLATE_WORDS if parent.in_content else _BOILERPLATE_WORDS | {"header"}
    )
    if not has_content_name and any(
        not _COMMENT_WORDS.isdisjoint(words) for words in names
    ):
        return RegionHint.CERTAIN
    if any(words[-1] in boilerplate_words for words in names):
        return RegionHint.SUSPECTED if has_content_name else RegionHint.NAMED
    if tag == "form" or any(not boilerplate_words.isdisjoint(words) for words in names):
        return RegionHint.SUSPECTED
    return RegionHint.CONTENT if tag == "article" or has_content_name else None


def assign_zones(regions: list[Region]) -> None:
    """Set each region's zone in place. ``regions`` must be in document order, starting with the page root."""
    page, *descendants = regions

    def sum_subtrees(counts: Mapping[Region, int]) -> dict[Region, int]:
        sums = dict.fromkeys(regions, 0) | counts
        for region in reversed(descendants):
            sums[region.parent] += sums[region]
        return sums

    def mark_boilerplate(is_boilerplate) -> dict[Region, int]:
        """Mark matching regions as boilerplate and return the remaining character count of each subtree.

        The mark propagates to descendants but stops at a ``MAIN`` region.
        """
        for region in descendants:
            if is_boilerplate(region) or (
                region.parent.zone == FURNITURE and region.hint is not RegionHint.MAIN
            ):
                region.zone = FURNITURE
        return sum_subtrees(
            {region: region.own_chars for region in regions if region.zone != FURNITURE}
        )

    content_counts = sum_subtrees(
        {region: 1 for region in descendants if region.is_content}
    )
    remaining_chars = mark_boilerplate(
        lambda region: region.hint is RegionHint.CERTAIN
        or (region.hint is RegionHint.NAMED and not content_counts[region])
    )
    content_chars = sum_subtrees(
        {
            region: region.own_chars
            for region in descendants
            if region.in_content and region.zone != FURNITURE
        }
    )

    def is_wrapper(region: Region) -> bool:
        return (
            remaining_chars[region] >= WRAPPER_SHARE * remaining_chars[page]
            and 2 * content_chars[region] >= content_chars[page]
        )

    remaining_chars = mark_boilerplate(
        lambda region: region.hint in (RegionHint.NAMED, RegionHint.SUSPECTED)
        and not is_wrapper(region)
    )
    candidates = [
        region
        for region in descendants
        if region.is_content
        and remaining_chars[region] >= ARTICLE_SHARE * max(remaining_chars[page], 1)
    ]
    if not candidates:
        return
    main_content = max(candidates, key=remaining_chars.get)
    articles = [
        region
        for region in candidates
        if region.kind[0] == "article"
        and 2 * remaining_chars[region] >= remaining_chars[main_content]
    ]
    main_content = next(
        (article for article in articles if article.lies_in(main_content)), main_content
    )
    page.zone = ASIDE
    for region in descendants:
        is_main_content = (
            region.kind == main_content.kind
            and 4 * remaining_chars[region] >= remaining_chars[main_content]
        )
        if region.zone != FURNITURE:
            region.zone = (
                STORY if is_main_content or region.parent.zone == STORY else ASIDE
            )
