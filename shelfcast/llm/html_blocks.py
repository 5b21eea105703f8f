"""Parse a web page's visible text into blocks, each linked to its node in the element tree.

The standard library's parser takes quadratic time on unclosed tags, which are common in crawls. The
markup regex used here cannot fail once a tag has started to match, so parsing takes linear time.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes like "has-comments" or "tag-social" describe an element's features or topic, not its role.
_QUALIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:has|with|without|no)[-_]\S*", re.IGNORECASE
)
_TOPIC_CLASS = re.compile(r"(?<![\w-])(?:tag|category)-\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
# Python cannot parse integers with thousands of digits, so truncate to eight (still out of range).
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Tag names grouped by HTML layout behaviour.
TEXT_TAGS = frozenset("p pre blockquote figcaption".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "html body main article section div center header footer nav aside form dialog menu".split()
)
_LIST_AND_TABLE_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th".split()
)
_OTHER_BLOCK_TAGS = frozenset(
    "head address figure details summary fieldset legend hgroup hr".split()
)
_BLOCK_TAGS = (
    TEXT_TAGS | HEADING_TAGS | CONTAINER_TAGS | _LIST_AND_TABLE_TAGS | _OTHER_BLOCK_TAGS
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "noscript template iframe object svg canvas audio video select button".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tag names, classes, ids and roles that indicate an element's purpose, by priority.
FURNITURE = "furniture"
HEADER = "header"
ARTICLE = "article"
MAIN = "main"
_CUE_WORDS = {
    FURNITURE: frozenset(
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar "
        "footer foot contentinfo copyright aside sidebar side complementary widget related "
        "recommended notice cookie cookies consent gdpr alert dialog modal popup "
        "ad ads advert adverts advertisement advertising banner promo sponsor sponsored "
        "form search login signup newsletter subscribe share sharing social "
        "comment comments reply replies disqus".split()
    ),
    HEADER: frozenset("header masthead topbar".split()),
    ARTICLE: frozenset("article story post entry".split()),
    MAIN: frozenset("main content".split()),
}
_TAG_CUES = {
    tag: cue for cue, words in _CUE_WORDS.items() for tag in words & CONTAINER_TAGS
}

# Headings that start a comments or teaser section, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ )?((reader |user )?comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"( \(\d+\))?|leave a (comment|reply)|(related|popular|recent) (articles|posts|stories)",
    re.IGNORECASE,
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with a semantic cue from its tag, attributes or opening heading."""

    tag: str
    parent: Element | None
    cue: str | None
    n_blocks_before: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its link density (fraction of text in links)."""

    text: str
    element: Element
    link_share: float


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements, both in document order."""
    parser = _BlockParser()
    parts = _MARKUP.split(page.removeprefix("\ufeff")) + [None] * _MARKUP.groups
    for text, _, slash, tag, attributes in zip(*[iter(parts)] * (_MARKUP.groups + 1)):
        if text:
            parser.add_text(text)
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    """Tracks a stack of open tags, each with its block-level element and link and hidden flags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("html", None, None)]
        self.stack = [("", self.elements[0], False, False)]
        self.n_open: defaultdict[str, int] = defaultdict(int)
        self.pending: list[str] = []
        self.n_linked = 0

    def add_text(self, text: str) -> None:
        _, _, in_link, is_hidden = self.stack[-1]
        if is_hidden:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self.pending.append(text)
        if in_link:
            self.n_linked += len(text.strip())

    def end_block(self) -> None:
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                link_density = min(self.n_linked / len(text), 1.0)
                self.add_block(Block(text, self.stack[-1][1], link_density))
            self.pending, self.n_linked = [], 0

    def add_block(self, block: Block) -> None:
        tag = block.element.tag
        parent = block.element.parent
        if (
            tag in HEADING_TAGS
            and tag != "h1"
            and parent.n_blocks_before == len(self.blocks)
        ):
            is_generic_container = (
                parent.tag in ("div", "section") and parent.cue is None
            )
            if is_generic_container and _BOILERPLATE_HEADING.fullmatch(block.text):
                parent.cue = FURNITURE
        self.blocks.append(block)

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                current_tag := self.stack[-1][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            return

        _, element, in_link, is_parent_hidden = self.stack[-1]
        cue, is_hidden = _TAG_CUES.get(tag), False
        if tag == "a":
            in_link = "href" in attributes.lower()
        elif attributes:
            cue, is_hidden = _parse_attributes(tag, attributes)
        if is_block:
            element = Element(tag, element, cue, len(self.blocks))
            self.elements.append(element)
        elif cue == FURNITURE and not (self.n_open["pre"] or self.n_open["code"]):
            is_hidden = True
        self.stack.append(
            (
                tag,
                element,
                in_link,
                is_parent_hidden or is_hidden or tag in _NON_TEXT_TAGS,
            )
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants; ignore unmatched end tags."""
        closed_tag = None
        while closed_tag != tag and self.n_open[tag]:
            closed_tag = self.stack[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self.stack.pop()
            self.n_open[closed_tag] -= 1


def _parse_attributes(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Return an element's semantic cue and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if tag in ("html", "body") or not values:
        return _TAG_CUES.get(tag), False
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    # Ignore a heading's id, which is just an anchor derived from the heading text.
    cue_attributes = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    names = _QUALIFIER_CLASS.sub(
        "", " ".join(values.get(name, "") for name in cue_attributes)
    )
    cue = _infer_cue(tag, names)
    if cue == FURNITURE and _infer_cue(tag, _TOPIC_CLASS.sub("", names)) == ARTICLE:
        return ARTICLE, is_hidden
    return cue, is_hidden


def _infer_cue(tag: str, names: str) -> str | None:
    words = {tag, *map(str.lower, _NAME_PART.findall(names))}
    return next((cue for cue, keywords in _CUE_WORDS.items() if words & keywords), None)
