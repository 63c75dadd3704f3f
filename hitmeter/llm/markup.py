"""Parse raw HTML into a well-nested stream of block-level tags and text.

Scripts, styles and comments are removed, inline tags are replaced by their text, and missing end
tags are inferred. A tag's label consists of its name, its first class, and its role, if declared.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

from hitmeter.llm.wrappers import TEXT_LABEL, Slot, Term, Wrapper

# Tags nested deeper than this still separate blocks, but add no structure.
MAX_DEPTH = 60

# Role suffixes for labels.
ARTICLE, MAIN, CLUTTER = " @article", " @main", " @clutter"

TOKEN_PATTERN = re.compile(
    r"""
      <!--.*?(?:-->|\Z)
    | <[!?][^>]*>?
    | <(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML block-level elements, grouped into prose, containers of other blocks, and boilerplate
# that is never part of an article.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre address".split()
)
CONTAINER_TAGS = frozenset(
    "article main section div center figure figcaption details summary hgroup "
    "table caption thead tbody tfoot tr td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu aside header footer form fieldset dialog".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
BREAK_TAGS = frozenset("br hr html head body".split())
CONTROL_TAGS = frozenset("button select label svg object video audio canvas".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "tbody": {"p", "td", "th", "tr", "thead"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)


def parse_page(page: str, numbered: bool = False) -> tuple[Wrapper, list[str]]:
    """Parse a page into a wrapper and text blocks. If `numbered`, slots store block indices."""
    parser, position = _PageParser(numbered), 0
    for token in TOKEN_PATTERN.finditer(page):
        start, end = token.span()
        if start > position:
            parser.text(page[position:start])
        position = end
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(page[position:])
    return parser.finish(), parser.blocks


@lru_cache(maxsize=4_096)
def _parse_name_and_role(attributes: str) -> tuple[str, str]:
    """Derive an element's name (with digits stripped) and role from its attributes."""
    values = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    name = "".join(re.sub(r"[^a-z\s_-]", "", names).split()[:1])[:40]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", names)):
        return name, CLUTTER
    if values.get("itemprop") == "articlebody":
        return name, ARTICLE
    return name, MAIN if values.get("role") == "main" else ""


class _OpenElement:
    """A block-level element that has not been closed yet."""

    __slots__ = ("tag", "attributes", "children", "has_title")

    def __init__(self, tag: str, attributes: str) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Term] = []
        self.has_title = tag in ("h1", "main")


class _PageParser:
    """Builds a wrapper from a page's tokens, consumed in document order."""

    def __init__(self, numbered: bool) -> None:
        self.blocks: list[str] = []
        self._numbered = numbered
        self._open = [_OpenElement("", "")]
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted_by: list[str] = []

    def text(self, raw: str) -> None:
        if not self._muted_by:
            # Replace oversized numeric entities, which could exceed Python's int conversion limit.
            part = (
                html.unescape(re.sub(r"&#\d{99,};?", "\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(part)
            self._link_chars += len(part) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end_element()
            if len(self._open) <= MAX_DEPTH:
                self._open.append(_OpenElement(tag, attributes))
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            is_boilerplate = (
                tag in CONTROL_TAGS or _parse_name_and_role(attributes)[1] == CLUTTER
            )
            if is_boilerplate or tag in self._muted_by[-1:]:
                self._muted_by.append(tag)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if any(element.tag == tag for element in reversed(self._open)):
                while self._end_element() != tag:
                    pass
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted_by[-1:]:
            self._muted_by.pop()

    def finish(self) -> Wrapper:
        self._end_block()
        while len(self._open) > 1:
            self._end_element()
        return tuple(self._open[0].children)

    def _end_block(self) -> None:
        self._muted_by.clear()
        if not self._parts:
            return
        if block := " ".join("".join(self._parts).split()):
            block_indices = (len(self.blocks),) if self._numbered else ()
            link_chars = min(self._link_chars, len(block))
            slot = Slot(
                1,
                1,
                len(block),
                link_chars,
                zlib.crc32(block.encode()),
                values=block_indices,
            )
            self._open[-1].children.append(Term(TEXT_LABEL, (), slot))
            self.blocks.append(block)
        self._parts, self._link_chars = [], 0

    def _end_element(self) -> str:
        element = self._open.pop()
        parent, tag = self._open[-1], element.tag
        parent.has_title |= element.has_title
        if element.children:
            name, role = _parse_name_and_role(element.attributes)
            if tag == "div" and not name:
                # Distinguish unnamed divs by their first child.
                name = ">" + element.children[0].label.split()[0]
            label = f"{tag} {name}" if name else tag
            role = self._role(element, role)
            # Text is never extracted from boilerplate, so keep only a placeholder.
            children = () if role == CLUTTER else tuple(element.children)
            parent.children.append(Term(label + role, children))
        return tag

    def _role(self, element: _OpenElement, declared_role: str) -> str:
        """Resolve an element's role from its tag and attributes.

        A class never makes boilerplate of a heading, or of a container or form holding the title.
        """
        tag = element.tag
        if tag in BOILERPLATE_TAGS:
            is_article_header = tag == "header" and any(
                ancestor.tag == "article" for ancestor in self._open
            )
            return (
                ""
                if element.has_title and (tag == "form" or is_article_header)
                else CLUTTER
            )
        if (
            declared_role == CLUTTER
            and not element.has_title
            and tag not in HEADING_TAGS
        ):
            return CLUTTER
        return {"article": ARTICLE, "main": MAIN}.get(
            tag, declared_role.replace(CLUTTER, "")
        )
