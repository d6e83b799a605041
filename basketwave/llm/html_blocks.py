"""Split a page's visible text into blocks annotated with markup features. Any string is accepted as input."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

PLAIN, MAIN, ARTICLE, FURNITURE = range(4)

HEADING_TAGS = frozenset(b"h1 h2 h3 h4 h5 h6".split())

# Inline elements do not end a text block; void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q rp "
    "rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("p li dd dt td th tr option".split())
# Tags, and words in a class, id or role, that indicate boilerplate (the FURNITURE region) rather than article text.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Boilerplate whose text is unique to a page, so it can only be detected from its markup.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
# Generic layout words that do not change the meaning of a class, such as "buttons" in share-buttons.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form inner item items "
    "left link links list panel post posts right section site text top wrap wrapper".split()
)
# Classes such as has-sidebar, tag-social and comments-open are modifiers on a wrapper or article, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    "(has|with|no|tag|category)-.*|.*-(open|closed|enabled|disabled)"
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?"""
    r"|<[!?][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_PATTERN = re.compile("(?<=[a-z])(?=[A-Z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block. ``tag`` is the enclosing element's tag, and ``setting`` names the block's context element.

    The context element is the outermost enclosing article, or else the element's parent. ``span`` holds the
    offsets at which it opens and closes, and so covers the start offsets of all context elements nested in it.
    An article block is ``suspect`` under a label that could mean either boilerplate or a topic, such as related-work.
    """

    text: bytes
    tag: bytes
    setting: bytes
    span: list[int]
    region: int
    mostly_links: bool
    suspect: bool


@dataclass(slots=True)
class _BlockContainer:
    """The page root or a boilerplate element. ``blocks`` excludes the blocks of nested containers."""

    number: int
    outer: _BlockContainer | None
    may_wrap: bool = True
    has_article: bool = False
    blocks: list[Block] = field(default_factory=list)

    def body_size(self) -> int:
        """Return the size of the body text in bytes, excluding headings and link-heavy blocks."""
        return sum(
            len(block.text)
            for block in self.blocks
            if not block.mostly_links and block.tag not in HEADING_TAGS
        )


class _OpenElement(NamedTuple):
    """An open element. ``place`` is its own text's tag, setting and span; ``inner`` is its children's setting and span.

    The ``span`` list is shared with the blocks it contains, and its end offset is set when the element closes.
    """

    tag: str
    span: list[int]
    place: tuple
    inner: tuple
    region: int
    linked: bool
    suspect: bool
    holder: _BlockContainer


def extract_blocks(html: str) -> list[Block]:
    """Return the blocks in page order as UTF-8, with character references decoded and whitespace collapsed and trimmed.

    An element that looks like boilerplate but holds the main content, such as a form around the whole page,
    is treated as a wrapper. One pass finds all wrappers, regardless of their number or the length of the text.
    """
    parser = _read(html, set())
    wrappers = parser.wrappers()
    return (_read(html, wrappers) if wrappers else parser).blocks


def _read(html: str, wrappers: set[int]) -> _PageParser:
    parser = _PageParser(wrappers, len(html))
    offset = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower(), offset)
        elif tag:
            parser.open(tag.lower(), attributes, offset)
    parser.add_text(html[offset:])
    parser.end_block()
    return parser


class _PageParser:
    """Parser state for one page: the stack of open elements and the block in progress."""

    def __init__(self, wrappers: set[int], length: int) -> None:
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._holders = [_BlockContainer(0, None)]
        self._end = length + 1
        page_span = [0, self._end]
        self._path = [
            _OpenElement(
                "",
                page_span,
                (b"", b"", page_span),
                (b"", page_span),
                PLAIN,
                False,
                False,
                self._holders[0],
            )
        ]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._home = self._path[0]

    def wrappers(self) -> set[int]:
        """Return the offsets of the boilerplate elements wrapping the main content; empty if an article is outside them all.

        The main content is in the container with the most body text: the page root, or one that has an article,
        the page's highest-level heading, or failing that its only paragraphs. Adverts and comments never qualify.
        """
        root, *boilerplate_containers = self._holders
        if root.has_article:
            return set()
        for boilerplate in boilerplate_containers:
            boilerplate.may_wrap &= boilerplate.outer.may_wrap
        eligible = [
            container
            for container in self._holders
            if container.may_wrap and container.body_size()
        ]
        tag_sets = [{block.tag for block in container.blocks} for container in eligible]
        title_tag = min(
            HEADING_TAGS.intersection(set().union(*tag_sets)),
            default=None if root.body_size() else b"p",
        )
        candidates = [
            container
            for container, tags in zip(eligible, tag_sets)
            if container.has_article or title_tag in tags
        ]
        container, offsets = (
            max([root, *candidates], key=_BlockContainer.body_size),
            set(),
        )
        while container is not root:
            offsets.add(container.number)
            container = container.outer
        return offsets

    def add_text(self, text: str) -> None:
        element = self._path[-1]
        if self._pieces and element.region != self._home.region:
            # Skip inline boilerplate, such as a button, without splitting the block.
            if element.region == FURNITURE:
                return
            self.end_block()
        self._home = element
        self._pieces.append(
            unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
        )
        self._linked += len(self._pieces[-1].strip().encode()) if element.linked else 0

    def end_block(self) -> None:
        if self._pieces:
            text = b" ".join("".join(self._pieces).encode().split())
            element = self._home
            if text:
                self.blocks.append(
                    Block(
                        text,
                        *element.place,
                        element.region,
                        2 * self._linked > len(text),
                        element.suspect,
                    )
                )
                element.holder.blocks.append(self.blocks[-1])
            self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag not in _INLINE_TAGS:
            self.close("p", offset)
            if tag in _IMPLICITLY_CLOSED_TAGS and self._path[-1].tag == tag:
                self.close(tag, offset)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent = self._path[-1]
        container = parent.holder
        in_code = self._open["pre"] or self._open["code"]
        # Ignore attributes inside code listings, where classes are used for syntax highlighting.
        name, region, signals, suspect = _classify_element(
            tag, "" if in_code else attributes, parent.region
        )
        if offset in self._wrappers:
            region = ARTICLE if tag == "article" else parent.region
        elif signals:
            container = _BlockContainer(
                offset,
                container,
                may_wrap=not signals & {"hidden", *_ADVERT_WORDS, *_COMMENT_WORDS},
            )
            self._holders.append(container)
        elif region != FURNITURE:
            container = self._holders[0]
        container.has_article |= tag == "article"
        span = [offset, self._end]
        text_context = parent.place
        child_context = parent.inner
        if tag not in _INLINE_TAGS:
            if parent.region != ARTICLE:
                child_context = name, span
            text_context = tag.encode(), *(
                child_context if region != parent.region else parent.inner
            )
        in_link = parent.linked or tag == "a"
        suspect = parent.suspect or suspect
        self._path.append(
            _OpenElement(
                tag,
                span,
                text_context,
                child_context,
                region,
                in_link,
                suspect,
                container,
            )
        )
        self._open[tag] += 1

    def close(self, tag: str, offset: int) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            element = self._path.pop()
            element.span[1] = offset
            self._open[element.tag] -= 1
            # A menu or footer can only wrap the rest of the page if its end tag is missing.
            if (
                element.tag == tag != "form"
                and tag in _BOILERPLATE_TAGS
                and element.holder.number == element.span[0]
            ):
                element.holder.may_wrap = False


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, around: int
) -> tuple[bytes, int, frozenset[str], bool]:
    """Return an element's whitespace-free name, the region it opens, its boilerplate signals and its suspect flag."""
    normalized = _CAMEL_CASE_PATTERN.sub("-", attributes).lower()
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(normalized)
    }
    labels = [
        (source, set(re.findall("[a-z]+", label)))
        for source in ("class", "id", "role")
        for label in values.get(source, "").split()
        if not _MODIFIER_CLASS_PATTERN.fullmatch(label)
    ]
    label_words = {word for _, words in labels for word in words}
    # Strip long numbers, which identify a page or post rather than a type of element.
    name = re.sub(
        "[0-9]{3,}",
        "",
        ".".join([tag, *(values.get("class", "").split() or sorted(label_words))]),
    ).encode()
    if tag in ("html", "body"):
        return tag.encode(), PLAIN, frozenset(), False
    if tag == "main" or values.get("role") == "main":
        return name, ARTICLE if around == ARTICLE else MAIN, frozenset(), False

    is_article = tag == "article" or values.get("itemprop") == "article-body"
    definite_words = label_words
    if is_article or around == ARTICLE:
        definite_words = {
            word
            for source, words in labels
            if _is_definite_boilerplate(tag, source, words)
            for word in words
        }
    signals = _BOILERPLATE_WORDS & definite_words | _BOILERPLATE_TAGS & {tag}
    if around == ARTICLE:
        # A header inside an article holds its title, so it is not boilerplate.
        signals = signals - {"header"}
        label_words = label_words - {"header"}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        signals |= {"hidden"}
    region = FURNITURE if signals else max(around, ARTICLE if is_article else PLAIN)
    return (
        name,
        region,
        signals,
        around == ARTICLE
        and tag not in _INLINE_TAGS
        and bool(label_words & _BOILERPLATE_WORDS),
    )


def _is_definite_boilerplate(tag: str, source: str, words: set[str]) -> bool:
    """Check whether a label on or in an article is unambiguous. Ids there are often generated from section headings."""
    if source == "id" and tag.encode() in HEADING_TAGS:
        return False
    is_advert_or_comment = words & _ADVERT_WORDS or (
        words & _COMMENT_WORDS and tag not in _INLINE_TAGS
    )
    return bool(is_advert_or_comment) or (
        (source != "id" or tag != "section")
        and words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
    )
