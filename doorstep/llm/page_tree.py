"""Parse a web page into block elements and their text, tolerating malformed nesting."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
GROUP_TAGS = frozenset("ul ol dl blockquote figure table thead tbody tfoot tr".split())
CONTAINER_TAGS = frozenset(
    "div article section main td th center details hgroup fieldset".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
CONTROL_TAGS = frozenset("button select svg canvas object video audio template".split())
_RAW_TEXT_TAG_PATTERN = (
    "script|style|title(?![^<]*+</svg)|textarea|noscript|iframe|noframes"
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
_IMPLICIT_END_TAGS |= {"th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS

# Class, id and role keywords by how strongly they indicate boilerplate: comment sections (5),
# words rarely used otherwise (4), generic UI boxes (3), and words that can also be a topic (2).
_BOILERPLATE_WORDS_BY_LEVEL = {
    5: "comment comments disqus replies",
    4: """ad ads adsbygoogle advert adverts advertisement advertising breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies footer gdpr masthead menu modal nav navbar
    navigation newsletter pager pagination promo sidebar signup sponsored subscribe toolbar topbar
    widget""",
    3: "alert alertdialog banner dialog header notice popup",
    2: "discussion recommended related reply respond share sharing social sponsor",
}
BOILERPLATE_LEVELS = {
    word: level
    for level, words in _BOILERPLATE_WORDS_BY_LEVEL.items()
    for word in words.split()
}
# Keywords that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>])(?:/>|[^<>]*+(?<=[\s"']/)>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Boilerplate keywords that are still reliable inside a compound name, such as `commentlist`.
_COMPOUND_BOILERPLATE_NAME = re.compile(
    r"\b(?:comment(?!a)|advert|cookie|footer|sidebar)|(?:comments|footer|menu|nav|sidebar)\b"
)
_SENTENCE_END = re.compile(r"""[.!?…。]["'”’»)]?$""")
_STATE_CLASS = re.compile(r"(?i)(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class ElementAttributes(NamedTuple):
    """Parsed attributes of an element. `names` holds the words in its class, id and role.

    `suspicion` is the highest boilerplate score of any name; a name scores one less if it also has
    neutral words. `declares_article` is true if some name has an article keyword and no
    boilerplate keyword. `anchor` is the element's id.
    """

    names: frozenset[str] = frozenset()
    suspicion: int = 0
    declares_article: bool = False
    hidden: bool = False
    anchor: str = ""


class Element:
    """A block element with sibling index `place`. Its text is `blocks[first:last]`."""

    def __init__(
        self, tag: str, parent: "Element | None", attrs: ElementAttributes, first: int
    ):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.last = first
        self.names, self.suspicion, declares_article, self.hidden, self.anchor = attrs
        self.declares_article = declares_article or tag in ("article", "main")
        self.place = len(parent.children) if parent else 0
        self.children: list[Element] = []
        self.has_control = False

    @property
    def names_article(self) -> bool:
        return not self.names.isdisjoint(ARTICLE_WORDS)

    @property
    def is_header(self) -> bool:
        markers = self.names.intersection(BOILERPLATE_LEVELS) | (
            BOILERPLATE_TAGS & {self.tag}
        )
        return markers == {"header"} and self.tag in (
            "header",
            "div",
            "section",
            "hgroup",
        )


@dataclass
class TextBlock:
    """Text between block boundaries, with whitespace collapsed and HTML entities decoded.

    `is_sentence` is true for non-heading text with terminal punctuation and words outside links.
    """

    owner: Element
    text: str
    link_chars: int
    links: int
    is_sentence: bool


class BlockPrefixSums:
    """Prefix sums of a per-block value, giving any element's total in constant time."""

    def __init__(self, values: Iterable[float]):
        self._sums = [0, *accumulate(values)]

    def __getitem__(self, element: Element) -> float:
        return self._sums[element.last] - self._sums[element.first]


class PageTree:
    """A parsed page, with `elements` (root first) and text `blocks` in document order."""

    def __init__(self, page_html: str):
        self.elements = [Element("body", None, ElementAttributes(), 0)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._links = 0
        self._in_link = False
        self._muted = _InlineRun()
        self._suspected = _InlineRun()
        self._after_break = self._has_own_words = False

        tokens = _MARKUP.split(page_html)
        self._add_text(tokens[0])
        for slash, tag, raw_attrs, text in zip(*(tokens[i::5] for i in range(2, 6))):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attrs)
            if text:
                self._add_text(text)
        while self._current:
            self._close()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        attrs = _parse_attributes(raw_attrs) if raw_attrs else ElementAttributes()
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLICIT_END_TAGS.get(tag, ())
            while (
                (open_tag := self._current.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in tags_to_close
            ):
                self._close()
            self._end_block()
            element = Element(tag, self._current, attrs, len(self.blocks))
            self._current.children.append(element)
            self.elements.append(element)
            self._current = element
            self._open[tag] += 1
        elif tag == "br" and not self._after_break:
            self._add_text(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (raw_attrs.endswith("/") and tag != "a")
        ):
            pass
        elif self._muted.depth or attrs.hidden or tag in CONTROL_TAGS:
            self._muted.enter(tag, self._current)
            self._current.has_control |= tag == "button"
        else:
            maybe_boilerplate = tag == "label" or (
                attrs.suspicion > 1 and not self._open["pre"]
            )
            if maybe_boilerplate or self._suspected.depth:
                self._suspected.enter(tag, self._current)
            if tag == "a":
                self._in_link = "href" in raw_attrs.lower()
                self._links += self._in_link and not self._suspected.depth

    def _end_tag(self, tag: str) -> None:
        if self._muted.leave(tag):
            return
        self._suspected.leave(tag)
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._close().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self) -> Element:
        """Close and return the current element, ending any links and controls left open in it."""
        self._end_block()
        element = self._current
        element.last, self._current, self._in_link = (
            len(self.blocks),
            element.parent,
            False,
        )
        self._open[element.tag] -= 1
        for run in (self._muted, self._suspected):
            if element is run.within:
                run.depth = 0
        return element

    def _add_text(self, raw_text: str) -> None:
        if not self._muted.depth:
            text = _unescape_html(raw_text) if "&" in raw_text else raw_text
            self._parts.append((text, self._suspected.depth > 0))
            self._after_break = self._after_break and text.isspace()
            if self._in_link:
                self._link_chars += 0 if self._suspected.depth else len(text.strip())
            elif not self._has_own_words:
                self._has_own_words = any(map(str.isalpha, text))

    def _end_block(self) -> None:
        if self._parts:
            owner = self._current
            if text := " ".join(
                _strip_inline_boilerplate(
                    self._parts, owner.tag in HEADING_TAGS
                ).split()
            ):
                link_chars = min(self._link_chars, len(text))
                has_body_text = self._has_own_words and owner.tag not in HEADING_TAGS
                is_sentence = has_body_text and bool(_SENTENCE_END.search(text[-2:]))
                self.blocks.append(
                    TextBlock(owner, text, link_chars, self._links, is_sentence)
                )
            self._parts, self._link_chars, self._links, self._has_own_words = (
                [],
                0,
                0,
                False,
            )


@dataclass
class _InlineRun:
    """An open inline tag, its nesting `depth`, and its enclosing block element (`within`)."""

    tag: str = ""
    depth: int = 0
    within: Element | None = None

    def enter(self, tag: str, container: Element) -> None:
        if not self.depth:
            self.tag, self.within = tag, container
        self.depth += tag == self.tag

    def leave(self, tag: str) -> bool:
        matches_open_tag = self.depth > 0 and tag == self.tag
        self.depth -= matches_open_tag
        return matches_open_tag


def _strip_inline_boilerplate(parts: list[tuple[str, bool]], is_heading: bool) -> str:
    """Join a block's text, dropping likely boilerplate between sentences but not within one."""
    runs = [
        (key, "".join(text for text, _ in group))
        for key, group in groupby(parts, lambda p: p[1])
    ]
    retained, between_sentences = [], not is_heading
    for i, (maybe_boilerplate, text) in enumerate(runs):
        next_char = runs[i + 1][1].lstrip()[:1] if i + 1 < len(runs) else ""
        if not (
            maybe_boilerplate
            and between_sentences
            and (next_char.isupper() or not next_char)
        ):
            retained.append(text)
            if suffix := text.rstrip()[-2:]:
                between_sentences = bool(_SENTENCE_END.search(suffix))
    return "".join(retained)


def _classify_names(value: str) -> tuple[frozenset[str], int, bool]:
    names = set()
    boilerplate_score = 0
    declares_article = False
    for name in _STATE_CLASS.sub("", value).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        words.update(
            _COMPOUND_BOILERPLATE_NAME.findall(
                " ".join(words.difference(BOILERPLATE_LEVELS))
            )
        )
        levels = [BOILERPLATE_LEVELS.get(word, 0) for word in words]
        boilerplate_score = max(
            boilerplate_score,
            min(sum(levels), max(_BOILERPLATE_WORDS_BY_LEVEL)) - (0 in levels),
        )
        declares_article |= not any(levels) and not words.isdisjoint(ARTICLE_WORDS)
        names |= words
    return frozenset(names), boilerplate_score, declares_article


def _parse_attributes(raw_attrs: str) -> ElementAttributes:
    name_attrs, hidden = {}, False
    for name, value in _ATTRIBUTE.findall(raw_attrs):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            name_attrs[name] = value
        elif name == "style":
            hidden |= bool(_HIDDEN_STYLE.search(value))
        else:
            hidden |= name == "hidden" or (name == "aria-hidden" and "true" in value)
    return ElementAttributes(
        *_classify_names(" ".join(name_attrs.values())),
        hidden,
        name_attrs.get("id", ""),
    )


def _unescape_html(raw_text: str) -> str:
    """Decode HTML entities, first replacing overlong numeric ones that `int` could reject."""
    return html.unescape(
        re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text)
    )
