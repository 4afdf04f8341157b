"""Strip HTML markup from a page while preserving its layout as lines of text.

Pages are often minified, so lines are split on block elements rather than source line breaks. Each
text block becomes one line. Removed markup is recorded as blank lines: one for a menu, ad or other
boilerplate, and several at the boundaries of a container with more than one line.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from barlake.shipping import register_module_by_value

register_module_by_value(__name__)

# Matches a comment, tag or declaration. Unclosed markup runs to the end of input, as in a browser.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<closes>/?)(?P<name>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role.
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_CONTAINER_TAGS = _name_set(
    "article aside center div footer form header main nav section td"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _name_set(
    "address blockquote body br caption dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hgroup hr li menu ol p pre summary table tbody tfoot th thead tr ul"
)
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas datalist dialog footer form header label menu nav object select "
    "svg template video"
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": _name_set("a"),
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Roles, classes and ids that identify boilerplate or article content.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe teaser toolbar topbar"
)
# These indicate boilerplate only on an exact match: "left-side" may contain the article.
_BOILERPLATE_NAMES = _name_set("foot side widget widgets")
# A class such as "has-sidebar" or "tag-cookies" is a modifier and does not indicate boilerplate.
_MODIFIER_WORDS = _name_set("category has no tag with without")
_ARTICLE_CLASSES = _name_set(
    "article-body article-content entry-content post-body post-content"
)

_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Line:
    """A block's text, its length excluding link text, and its context in the page structure."""

    text: str
    own_length: int
    is_title: bool
    in_main: bool
    in_article: bool


@dataclass(slots=True)
class _Element:
    name: str
    first_line: int = 0
    is_furniture: bool = False
    in_main: bool = False
    in_article: bool = False
    in_link: bool = False


class StrippedPage:
    """A page parsed into ``lines``; ``blanks`` counts the blank lines before each line index.

    Container boundaries produce ``gap`` blank lines, except inside an article. ``boxes`` holds the
    line ranges of those containers, innermost first. Character references are decoded and
    whitespace is collapsed. Malformed markup is parsed leniently, in linear time. If
    ``trust_names`` is false, classes, ids and forms are not used to detect boilerplate.
    """

    def __init__(self, html: str, gap: int, trust_names: bool = True) -> None:
        self.lines: list[Line] = []
        self.blanks: Counter[int] = Counter()
        self.boxes: list[range] = []
        self.articles = 0
        self._gap, self._trust_names = gap, trust_names
        self._elements = [_Element("")]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while tag := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : tag.start()])
            position = tag.end()
            name = (tag["name"] or "").lower()
            if tag["closes"]:
                self._end(name)
            elif name in _RAW_TEXT_TAGS and not tag["attributes"].endswith("/"):
                end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, position)
                position = end_tag.start() if end_tag else len(html)
            elif name:
                self._start(name, tag["attributes"])
        self._add_text(html[position:])
        self._end_line()
        while len(self._elements) > 1:
            self._end(self._elements[-1].name)

    def _add_text(self, text: str) -> None:
        current = self._elements[-1]
        if text and not current.is_furniture:
            if "&" in text:
                text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if current.in_link and not self._open["h1"]:
                self._linked += len(" ".join(text.split()))

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
            if name != "br":
                self._end("p")
        while self._elements[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._end(self._elements[-1].name)
        if name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or name == "a" or attributes[-1:] != "/"
        ):
            self._elements.append(self._describe(name, attributes, self._elements[-1]))
            self._open[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        # An inline end tag must not close any block elements still open inside it.
        while self._open[name] and (
            name in _BLOCK_TAGS or self._elements[-1].name not in _BLOCK_TAGS
        ):
            element = self._elements.pop()
            self._open[element.name] -= 1
            if element.name in _BLOCK_TAGS:
                self._leave_blanks(element, self._elements[-1])
            if element.name == name:
                break

    def _end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                non_link_length = max(0, len(text) - self._linked)
                current = self._elements[-1]
                is_title = self._open["h1"] > 0
                self.lines.append(
                    Line(
                        text,
                        non_link_length,
                        is_title,
                        current.in_main,
                        current.in_article,
                    )
                )
            self._parts, self._linked = [], 0

    def _leave_blanks(self, element: _Element, parent: _Element) -> None:
        is_article = (
            element.in_article and not parent.in_article and not element.is_furniture
        )
        is_subsection = parent.in_article or (
            parent.in_main and element.name == "section"
        )
        is_multiline_container = (
            element.name in _CONTAINER_TAGS and len(self.lines) - element.first_line > 1
        )
        self.articles += is_article
        num_blanks = int(element.is_furniture)
        if is_article or (is_multiline_container and not is_subsection):
            self.boxes.append(range(element.first_line, len(self.lines)))
            num_blanks = self._gap
        for line_index in (element.first_line, len(self.lines)) if num_blanks else ():
            self.blanks[line_index] = max(self.blanks[line_index], num_blanks)

    def _describe(self, name: str, attributes: str, parent: _Element) -> _Element:
        is_main = name == "main"
        is_article = name == "article"
        is_link = False
        # A header inside the content holds its title, so it is not boilerplate.
        is_content_header = name == "header" and (parent.in_article or parent.in_main)
        is_boilerplate = name in _BOILERPLATE_TAGS and not is_content_header
        is_boilerplate &= self._trust_names or name != "form"
        if attributes and name not in ("html", "body"):
            attr_map = {
                k.lower(): v.strip("\"'")
                for k, v in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            is_main |= attr_map.get("role") == "main"
            is_article |= attr_map.get("itemprop") == "articleBody"
            is_article |= not _ARTICLE_CLASSES.isdisjoint(
                attr_map.get("class", "").split()
            )
            is_link = name == "a" and "href" in attr_map
            is_boilerplate |= _is_excluded_by_attributes(attr_map) or (
                self._trust_names and _has_boilerplate_name(name, attr_map, parent)
            )
        return _Element(
            name,
            len(self.lines),
            (parent.is_furniture or is_boilerplate) and not is_main,
            parent.in_main or is_main,
            parent.in_article or is_article,
            parent.in_link or is_link,
        )


def _is_excluded_by_attributes(attr_map: dict[str, str]) -> bool:
    return bool(
        "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
        or attr_map.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
    )


def _has_boilerplate_name(
    name: str, attr_map: dict[str, str], parent: _Element
) -> bool:
    """Return whether the element's class or id marks it as boilerplate.

    Only block elements are checked, since a span may have the class "comment" in highlighted code.
    A heading's id often just repeats its text, so ids are checked only on containers.
    """
    if name not in _BLOCK_TAGS:
        return False
    in_content = parent.in_article or parent.in_main
    labels = attr_map.get("class", "").split() + [attr_map.get("id", "")] * (
        name in _CONTAINER_TAGS
    )
    return not _BOILERPLATE_NAMES.isdisjoint(labels) or any(
        words & _BOILERPLATE_WORDS or ("header" in words and not in_content)
        for words in (
            {part.lower() for part in _NAME_PART_PATTERN.findall(label)}
            for label in labels
        )
        if words.isdisjoint(_MODIFIER_WORDS)
    )
