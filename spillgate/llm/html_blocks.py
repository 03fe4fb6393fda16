"""Parses an HTML page into text blocks and hashes the element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_digest

# HTML tags grouped by their role in a page.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Open elements that each start tag implicitly closes. In addition, every block tag closes an open <p>.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role that indicate boilerplate, and prefixes that only describe a state or a topic.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
MODIFIERS = frozenset("category has is no tag with without".split())

ELSEWHERE, MAIN, ARTICLE = range(3)
_ZONES = {"main": MAIN, "article": ARTICLE}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Unterminated markup matches to the end of the page, so no text is scanned twice. The standard library's
# parser takes quadratic time on such pages, and raises on some others.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_LONG_NUMERIC_ENTITY = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Subtree(NamedTuple):
    """An element's hash and the range of blocks it contains, from `start` to `end` (exclusive)."""

    hash: int
    start: int
    end: int


class Page(NamedTuple):
    blocks: list[str]
    subtrees: list[Subtree]
    is_marked: bool


def parse_page(html: str) -> Page:
    """Extract the candidate main-content blocks and their subtrees, based on the markup alone.

    If the page marks up an article or, failing that, a main section, keep only its blocks and the headline.
    """
    parser = _PageParser()
    parser.read(html)
    zone = max((block.zone for block in parser.blocks), default=ELSEWHERE)
    blocks, new_offsets = [], [0]
    for block in parser.blocks:
        if block.zone == zone or block.is_headline and block.zone == MAIN:
            blocks.append(block.text)
        new_offsets.append(len(blocks))
    reindexed = (
        Subtree(tree.hash, new_offsets[tree.start], new_offsets[tree.end])
        for tree in parser.subtrees
    )
    return Page(
        blocks, [tree for tree in reindexed if tree.start < tree.end], zone == ARTICLE
    )


class _Block(NamedTuple):
    text: str
    zone: int
    is_headline: bool


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int
    is_unseen: bool = False
    is_furniture: bool = False
    is_link: bool = False
    first_block: int = 0
    first_subtree: int = 0
    holds_story: bool = False
    content: list[bytes] = field(default_factory=list)


class _PageParser:
    """Non-recursive HTML parser. Tracks open elements on a stack to tolerate deep nesting and unclosed tags."""

    def __init__(self) -> None:
        self.blocks: list[_Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", ELSEWHERE)]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._has_link = self._has_prose = False

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            is_end_tag, tag, attributes = markup.groups("")
            tag, pos = tag.lower(), markup.end()
            if tag and not is_end_tag:
                self._start(tag, attributes)
            if (
                is_end_tag
                or attributes == "/"
                or attributes.endswith((" /", '"/', "'/"))
            ):
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
        self._add_text(html[pos:])
        while len(self._open) > 1:
            self._close_element()
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._end(innermost)
            self._end_block()
        if tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS:
            return
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        element = self._describe(tag, values)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        # The end tag of an inline element such as <b> cannot close a block that was opened inside it.
        closes_blocks = tag in BLOCK_TAGS or tag in NON_TEXT_TAGS
        while self._open_tags[tag] > target_depth >= 0 and (
            closes_blocks or self._open[-1].tag not in BLOCK_TAGS
        ):
            self._close_element()

    def _add_text(self, raw: str) -> None:
        if not raw or self._open[-1].is_unseen:
            return
        text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw
        self._text.append(text)
        if self._open[-1].is_link:
            self._has_link = True
        elif not self._has_prose:
            self._has_prose = any(map(str.isalnum, text))

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        zone = max(
            parent.zone,
            _ZONES.get(tag, ELSEWHERE),
            _ZONES.get(attributes.get("role"), ELSEWHERE),
        )
        markers = BOILERPLATE_TAGS & {tag}
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if attributes and tag not in ("html", "body"):
            labels = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            for label in labels.split():
                tokens = [token.lower() for token in _NAME_PART.findall(label)]
                if MODIFIERS.isdisjoint(tokens[:1]):
                    markers |= BOILERPLATE_NAMES.intersection(tokens)
        # A header inside the main content holds the article's headline, so it is not site boilerplate.
        is_boilerplate = bool(markers - {"header"} if zone else markers)
        is_ignored = (
            parent.is_unseen
            or is_hidden
            or tag in NON_TEXT_TAGS
            or is_boilerplate
            and tag not in BLOCK_TAGS
        )
        is_link = parent.is_link or tag == "a" and "href" in attributes
        return _Element(
            tag,
            zone,
            is_ignored,
            is_boilerplate,
            is_link,
            len(self.blocks),
            len(self.subtrees),
        )

    def _close_element(self) -> None:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
        self._open.pop()
        self._open_tags[element.tag] -= 1
        parent = self._open[-1]

        # Keep a wrapper around <main> or the article's headline even if its name suggests boilerplate.
        is_main_content = (
            element.tag == "main" or element.tag == "h1" and element.zone == ARTICLE
        )
        if is_main_content or element.holds_story and element.tag != "aside":
            parent.holds_story = True
        elif element.is_furniture and element.tag in BLOCK_TAGS:
            del (
                self.blocks[element.first_block :],
                self.subtrees[element.first_subtree :],
            )
        if element.tag in BLOCK_TAGS and element.first_block < len(self.blocks):
            self._add_subtree(
                element.tag.encode() + b"".join(element.content), element.first_block
            )

    def _end_block(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        zone = self._open[-1].zone
        is_headline = self._open_tags["h1"] > 0
        is_menu = (
            self._has_link
            and not self._has_prose
            and not is_headline
            and zone == ELSEWHERE
        )
        if text and not is_menu:
            self.blocks.append(_Block(text, zone, is_headline))
            self._add_subtree(text.encode(), len(self.blocks) - 1)
        self._text.clear()
        self._has_link = self._has_prose = False

    def _add_subtree(self, content: bytes, start: int) -> None:
        """Record a subtree. Leaves hash their text; elements hash their tag and child hashes, but not attributes."""
        digest = xxh3_64_digest(content)
        self._open_blocks[-1].content.append(digest)
        self.subtrees.append(
            Subtree(int.from_bytes(digest, signed=True), start, len(self.blocks))
        )
