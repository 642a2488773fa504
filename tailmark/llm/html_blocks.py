"""Split HTML, including malformed markup, into text blocks with the features used to classify them."""

import html
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tailmark.llm.batches import iter_text_chunks
from tailmark.llm.page_regions import (
    RegionHint,
    Region,
    assign_zones,
    infer_region_hint,
)
from tailmark.llm.words import STOP_WORDS

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

_BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "n_chars": pa.int64(),
            "link_density": pa.float64(),
            "stop_word_density": pa.float64(),
            "zone": pa.int32(),
            "is_heading": pa.bool_(),
        }
    )
)


class _Element(NamedTuple):
    """An open HTML element and the state inherited from its ancestors."""

    tag: str
    region: Region
    is_heading: bool = False
    is_link: bool = False
    is_unseen: bool = False


def split_blocks(page: Column, stop_words: frozenset[str] = STOP_WORDS) -> Column:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = (
            chunk["text"].to_pylist()
            for chunk in iter_text_chunks([pa.record_batch({"text": pages})])
        )
        arrays = [
            pa.array(
                [list(_parse_blocks(page, stop_words)) for page in chunk], _BLOCKS_TYPE
            )
            for chunk in chunks
        ]
        return pa.chunked_array(arrays, _BLOCKS_TYPE).combine_chunks()

    return parse_pages(page)


def _parse_blocks(page: str, stop_words: frozenset[str]) -> Iterator[tuple]:
    regions, blocks = [Region()], []
    for fragments in filter(None, _iter_text_runs(page, regions)):
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            words = [word.strip(string.punctuation) for word in text.lower().split()]
            n_link_chars = sum(
                len(" ".join(fragment.split()))
                for fragment, element in fragments
                if element.is_link
            )
            stop_word_density = sum(map(stop_words.__contains__, words)) / len(words)
            _, element = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            element.region.own_chars += len(text) - n_link_chars
            blocks.append(
                (text, len(text), n_link_chars / len(text), stop_word_density, element)
            )
    assign_zones(regions)
    return (
        (*features, element.region.zone, element.is_heading)
        for *features, element in blocks
    )


def _iter_text_runs(
    page: str, regions: list[Region]
) -> Iterator[list[tuple[str, _Element]]]:
    """Yield the text fragments of each block. A single ``<br>`` becomes a space; two in a row end the block."""
    stack = [_Element("", regions[0])]
    open_counts = Counter()
    fragments = []
    position = 0
    after_break = False
    for match in _MARKUP_PATTERN.finditer(page + "</html>"):
        fragment = page[position : match.start()]
        position = match.end()
        if fragment and not stack[-1].is_unseen:
            fragments.append((_decode_entities(fragment), stack[-1]))
            after_break &= fragment.isspace()
        if not (tag := (match["tag"] or "").lower()):
            continue
        is_boundary = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            or (tag == "br" and after_break)
        )
        if open_counts[tag] and (
            match["end"]
            or (tag in _IMPLICITLY_CLOSED_TAGS and (tag == "p" or stack[-1].tag == tag))
        ):
            while (closed_tag := stack.pop().tag) != tag:
                open_counts[closed_tag] -= 1
            open_counts[tag] -= 1
        if is_boundary and not stack[-1].is_unseen:
            yield fragments
            fragments = []
        if tag == "br":
            fragments.append((" ", stack[-1]))
            after_break = True
        elif not (
            match["end"]
            or tag in _VOID_TAGS
            or (tag in _NON_TEXT_TAGS and match["attributes"].endswith("/"))
        ):
            stack.append(_open_element(stack[-1], tag, match["attributes"], regions))
            open_counts[tag] += 1
    yield fragments


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating long numeric references to stay within Python's integer digit limit."""
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _open_element(
    parent: _Element, tag: str, raw_attributes: str, regions: list[Region]
) -> _Element:
    """Build the element for a start tag. A non-inline element with a region hint also appends to ``regions``."""
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    region = parent.region
    is_heading = tag in _HEADING_TAGS
    hint = (
        None
        if is_heading or tag in ("html", "body")
        else infer_region_hint(tag, attributes, region)
    )
    if hint and tag not in _INLINE_TAGS:
        regions.append(
            region := Region(
                region, hint, (tag, attributes.get("class", "").partition(" ")[0])
            )
        )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_excluded = (
        is_hidden
        or tag in _NON_TEXT_TAGS
        or (hint in (RegionHint.CERTAIN, RegionHint.NAMED) and tag in _INLINE_TAGS)
    )
    is_link = parent.is_link or (tag == "a" and "href" in attributes)
    return _Element(
        tag,
        region,
        parent.is_heading or is_heading,
        is_link,
        parent.is_unseen or is_excluded,
    )
