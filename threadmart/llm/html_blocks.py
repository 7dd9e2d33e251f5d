"""Parse an HTML page into text blocks annotated with context from the enclosing markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert banner complementary contentinfo dialog form menu menubar navigation search"
)
# Words in a class or id that mark an element as boilerplate.
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer discussion disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar"
)
# Classes with these words describe an element's contents or category rather than its role, e.g. "has-sidebar".
_MODIFIER_WORDS = _parse_name_set("category has no tag with without")
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?|main([-_]*content)?",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# Python refuses to parse integers with thousands of digits. Eight digits already exceed the largest code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its inherited state. It contains the blocks with indices in ``[first, beyond)``.

    ``frame`` marks an enclosing header or form, which some sites wrap around a title or a whole page. ``article`` is
    the innermost element marked as main content, and ``furniture`` is the innermost element marked as boilerplate.
    """

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    article: "Element | None" = field(default=None, repr=False)
    furniture: "Element | None" = field(default=None, repr=False)
    unread: bool = False
    frame: str | None = None
    link: bool = False
    heading: str | None = None
    first: int = 0
    beyond: int = 0


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_density: float
    element: Element


def split_into_blocks(html: str) -> list[Block]:
    """Split visible text into blocks at block-level tags and double line breaks, in document order."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


@lru_cache(maxsize=4096)
def _classify_element(names: str) -> str | None:
    """Classify an element by its class or id names as 'furniture' (boilerplate), 'header', 'article' or None."""
    word_sets = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names.split()
    ]
    words = set().union(*(words for words in word_sets if not words & _MODIFIER_WORDS))
    if words & _BOILERPLATE_WORDS:
        return "furniture"
    if "header" in words:
        return "header"
    return "article" if any(map(_ARTICLE_NAME.fullmatch, names.split())) else None


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._open[-1].unread:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self._finish_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open_blocks[-1].tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread and element.furniture is self._open_blocks[-1].furniture:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if element.link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard parser would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        role = attributes.get("role")
        category = None
        if (
            attributes
            and tag not in ("html", "body", "main")
            and tag not in _HEADING_TAGS
            and not self._open_tags["code"]
        ):
            category = _classify_element(
                " ".join(
                    attributes.get(name, "") for name in ("class", "id", "itemprop")
                )
            )
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE.search(attributes["style"])
        )
        is_main = "main" in (tag, role)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or category == "furniture"
        )
        element = Element(
            tag,
            parent=parent,
            article=parent.article,
            unread=parent.unread or tag in _SKIPPED_TAGS or bool(is_hidden),
            frame=(
                "form"
                if tag == "form"
                else "header" if "header" in (tag, category) else parent.frame
            ),
            link=parent.link or (tag == "a" and "href" in attributes),
            heading=tag if tag in _HEADING_TAGS else parent.heading,
            first=len(self.blocks),
        )
        if not is_main:
            element.furniture = element if is_boilerplate else parent.furniture
        if is_main or "article" in (tag, category):
            element.article, element.frame = element, None
        return element

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._open_blocks[-1]:
            if not element.unread:
                self._finish_block()
            self._open_blocks.pop()
        element.beyond = len(self.blocks)

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._linked / len(text), self._open_blocks[-1])
                )
            self._pieces, self._linked, self._after_break = [], 0, False
