"""Linear-time HTML tokenizer that produces a flat sequence of tag and text tokens.

Each token's feature is its kind and its zone. The zone is ``inside`` within an element marked up as
main content, and ``outside`` elsewhere. Boilerplate (``furniture``), such as a menu or an advert,
is collapsed into a single token, so its words are neither scored nor extracted.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

INSIDE = "inside"
OUTSIDE = "outside"
FURNITURE = "furniture"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Elements that cannot have content, per the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Block-level tags, which cause a line break, grouped by kind. All other tags are "inline".
_BLOCKS = {
    "paragraph": "p br blockquote pre figure figcaption address",
    "heading": "h1 h2 h3 h4 h5 h6 hgroup header",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "box": "html head body div section center hr details summary fieldset",
    "landmark": "article main",
}
_KIND = {tag: kind for kind, tags in _BLOCKS.items() for tag in tags.split()}
TAG_KINDS = (*_BLOCKS, "inline", "link", FURNITURE)

# Maps a start tag to the innermost open elements it implicitly closes, per the HTML standard.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that identify boilerplate or content.
_BOILERPLATE_BLOCK_TAGS = set("nav aside footer form menu dialog".split())
_BOILERPLATE_INLINE_TAGS = set(
    "button select label svg template object audio video canvas".split()
)
_BOILERPLATE_WORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer contentinfo
    sidebar aside complementary widget related recommended share sharing social byline
    notice cookie cookies consent gdpr alert dialog modal popup newsletter subscribe signup search
    ad ads advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored
    comment comments reply replies""".split()
)
_PAGE_HEADER_WORDS = {"header", "masthead", "topbar"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

# A class containing one of these, such as "has-sidebar", describes the page, not the element.
_MODIFIER_WORDS = {"has", "no", "with", "without", "tag", "category"}


class Token(NamedTuple):
    """A tag or text span. ``count`` is the word count, or 1 for a tag. Block tags have no text."""

    kind: str
    zone: str
    count: int
    text: str | None


def tokenize(page: str, reveal_furniture: bool = False) -> Iterator[Token]:
    """Yield tokens, repairing unbalanced tags as a browser would and dropping truncated markup."""
    open_elements, position = _OpenElements(), 0
    for markup in _MARKUP.finditer(page + "<!>"):
        text = page[position : markup.start()]
        position = markup.end()
        if text and (reveal_furniture or open_elements.zone != FURNITURE):
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            kind = "linked_word" if open_elements.counts["a"] else "word"
            yield Token(kind, open_elements.zone, len(text.split()), text)
        _, is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        parent_zone, tag_zone = (
            open_elements.close(tag)
            if is_end_tag
            else open_elements.open(tag, attributes)
        )
        kind = "box" if tag in _BOILERPLATE_BLOCK_TAGS else _KIND.get(tag)
        text = None if kind else ""
        if reveal_furniture or tag_zone != FURNITURE:
            yield Token(
                kind or ("link" if tag == "a" else "inline"), parent_zone, 1, text
            )
        elif parent_zone != FURNITURE and not is_end_tag:
            yield Token(FURNITURE, parent_zone, 1, text)


class _OpenElements:
    """Stack of open elements. ``open`` and ``close`` return ``(parent_zone, tag_zone)``."""

    def __init__(self) -> None:
        self._path = [("", OUTSIDE)]
        self.counts: Counter[str] = Counter()

    @property
    def zone(self) -> str:
        return self._path[-1][1]

    def open(self, tag: str, attributes: str) -> tuple[str, str]:
        if (
            tag == "a"
            or tag != "br"
            and (tag in _KIND or tag in _BOILERPLATE_BLOCK_TAGS)
        ):
            self.close("a" if tag == "a" else "p")
        while self._path[-1][0] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self.close(self._path[-1][0])
        parent_zone = self.zone
        tag_zone = _classify_zone(tag, attributes, parent_zone)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._path.append((tag, tag_zone))
            self.counts[tag] += 1
        return (
            OUTSIDE if parent_zone == FURNITURE != tag_zone else parent_zone
        ), tag_zone

    def close(self, tag: str) -> tuple[str, str]:
        closed_tag, tag_zone = None, self.zone
        while self.counts[tag] and closed_tag != tag:
            closed_tag, tag_zone = self._path.pop()
            self.counts[closed_tag] -= 1
        return OUTSIDE if self.zone == FURNITURE != tag_zone else self.zone, tag_zone


def _classify_zone(tag: str, attributes: str, parent_zone: str) -> str:
    if tag == "main":
        return INSIDE
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_BLOCK_TAGS
        or tag in _BOILERPLATE_INLINE_TAGS
    ):
        return FURNITURE
    if tag in ("html", "body"):
        return parent_zone
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    keywords = {tag}
    labels = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    for label in labels.split():
        parts = {part.lower() for part in _NAME_PART.findall(label)}
        if parts.isdisjoint(_MODIFIER_WORDS):
            keywords |= parts
    is_hidden = "hidden" in attr_values or _NOT_DISPLAYED.search(
        attr_values.get("style", "")
    )
    if is_hidden or keywords & _BOILERPLATE_WORDS:
        return FURNITURE
    if keywords & _CONTENT_WORDS:
        return INSIDE
    return (
        FURNITURE
        if parent_zone == OUTSIDE and keywords & _PAGE_HEADER_WORDS
        else parent_zone
    )
