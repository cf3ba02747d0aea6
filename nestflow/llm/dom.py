"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "article center details div fieldset hgroup main section".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
INLINE_TAGS = frozenset(
    "a b em font i ins label small span strong sub sup time".split()
)

# For each element with an optional end tag, the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
}

# Matches comments, non-content elements, declarations and tags. Unclosed markup consumes the rest
# of the page and no alternative backtracks, so matching takes linear time.
MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|noscript|template|textarea|select|button|svg|iframe|object|audio|video)
        (?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
      | [!?][^>]*+>?
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)

# Used to truncate numeric character references: Python rejects very long integer strings, and
# eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Words in a class, id or role attribute that indicate adverts and other boilerplate.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup related replies share sharing sidebar subscribe toolbar""".split()
)


@dataclass(eq=False)
class Element:
    """A block element. Elements at the same DOM path within a site share a ``node`` hash."""

    tag: str
    node: int
    parent: "Element | None" = None
    is_furniture: bool = False
    in_article: bool = False
    style: list[str] = field(default_factory=list)
    unnamed_children: int = 0


def _hash_label(label: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(), seed) >> 1


def _unescape_html(text: str) -> str:
    return (
        html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


class Page:
    """A parsed page: ``elements`` in pre-order, ``blocks`` as (element, text, link text length)."""

    def __init__(self, site: str, markup: str):
        self.elements = [Element("body", _hash_label(site))]
        self.blocks: list[tuple[Element, str, int]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._text, self._linked, self._muted = [], 0, []

        in_link = False
        parts = iter([None] * MARKUP_PATTERN.groups + MARKUP_PATTERN.split(markup))
        for _, slash, tag, attributes, text in zip(
            *[parts] * (MARKUP_PATTERN.groups + 1)
        ):
            tag = tag and tag.lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                if not slash:
                    self._start(tag, attributes)
                if slash or tag == "hr":
                    self._end(tag)
                    in_link = False
            elif tag in INLINE_TAGS:
                self._phrase(tag, bool(slash), attributes)
                if tag == "a":
                    in_link = not slash and "href" in attributes.lower()
            elif tag == "br":
                self._text.append(" ")
            if text and not self._muted:
                self._text.append(_unescape_html(text))
                self._linked += len(self._text[-1]) * in_link
        self._end_block()

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append((self._open[-1], text, min(self._linked, len(text))))
        self._text, self._linked, self._muted = [], 0, []

    def _phrase(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Skip the text of a hidden or advert inline element until it closes or the block ends."""
        if tag in self._muted[:1]:
            if is_end_tag:
                self._muted.pop()
            else:
                self._muted.append(tag)
        elif not (
            self._muted or is_end_tag or attributes.endswith("/")
        ) and _is_hidden_or_advert(attributes):
            self._muted.append(tag)

    def _end(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._end(self._open[-1].tag)
        parent = self._open[-1]
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        has_boilerplate_attrs = is_hidden or not BOILERPLATE_NAMES.isdisjoint(names)
        label = f"{tag} {has_boilerplate_attrs} {names}"
        parent.style.append(label)
        # Layout columns with no class, id or role can only be distinguished by sibling order.
        if not names and not parent.in_article and (tag == "div" or tag in TABLE_TAGS):
            parent.unnamed_children += 1
            label += str(parent.unnamed_children)
        is_boilerplate = (
            has_boilerplate_attrs
            or tag in BOILERPLATE_TAGS
            and not (tag == "header" and parent.in_article)
        )
        in_article = parent.in_article or tag == "article"
        element = Element(
            tag, _hash_label(label, parent.node), parent, is_boilerplate, in_article
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in a tag's class, id and role attributes, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = (
        "hidden" in values
        or HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    return (
        sorted({part.lower() for part in NAME_PART_PATTERN.findall(identifiers)}),
        is_hidden,
    )


def _is_hidden_or_advert(attributes: str) -> bool:
    """Return whether an inline element is hidden or an advert.

    Other boilerplate names, such as "comment", are ignored because they also occur on real content.
    """
    names, is_hidden = (
        _parse_attributes(attributes)
        if RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
        else ([], False)
    )
    return is_hidden or not ADVERT_NAMES.isdisjoint(names)
