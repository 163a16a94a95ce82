"""Weight page elements from 1 (content) down to 0 (boilerplate such as menus, notices and comments).

Tags, class names, links, labels and comment-thread structure are boilerplate signals. An element's
prose and its position in the main article are content signals. There are no length thresholds, and
class names alone never exclude the article that contains the page's headline.
"""

import re
from collections import Counter, defaultdict
from math import inf

from doorstep.llm.page_tree import (
    BOILERPLATE_TAGS,
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    PageTree,
    BlockPrefixSums,
)

MENU_LINK_DENSITY = 0.7
# Text in elements below this weight is dropped, even inside the article.
MIN_CONTENT_WEIGHT = 0.5

# Common labels for comments, related links and ads, and common phrases in legal notices, in
# English, German, French and Spanish.
_SECTION_LABEL = re.compile(
    r"""(?:\d+\ )?(?:
        (?:reader\ |user\ |no\ )?comments?|responses|replies|leave\ a\ (?:comment|reply)
        |(?:leser)?kommentare?|commentaires?|comentarios?
        |related(?:\ articles|\ posts|\ stories)?|you\ (?:may|might)\ also\ like|most\ read
        |ähnliche\ artikel|à\ lire\ aussi|artículos\ relacionados
    )(?:\ ?\(\d+\))?\ ?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_ADVERT_LABEL = re.compile(
    r"(?i)\W*(?:advertisement|sponsored|anzeige|publicité|publicidad)\W*"
)
_NOTICE = re.compile(
    r"""^(?:copyright\W*)?©|©\W*\d{4}|all\ rights\ reserved|utilizamos\ cookies
    |\b(?:we|this|our|wir|diese|unsere|nous|ce|notre|est[ae])\ [^.]{0,40}?
        (?:uses?|verwende[nt]|utili[sz]\w+)\ (?:des\ )?cookies""",
    re.VERBOSE,
)
_NOTICE_KEYWORDS = ("©", "reserved", "cookies")

_BOX_TAGS = frozenset("div section center".split())
_POST_TAGS = frozenset("div li article".split())
_TABLE_TAGS = frozenset("thead tbody tfoot tr td th caption".split())


def compute_element_weights(tree: PageTree) -> dict[Element, float]:
    """Compute each element's weight by discounting its parent's weight by its boilerplate score."""
    detector = _BoilerplateDetector(tree)
    weights = {tree.elements[0]: 1.0}
    for element in tree.elements[1:]:
        weight = weights[element.parent]
        weights[element] = weight and weight * min(
            max(1 - detector.evidence(element), 0), 1
        )
    return weights | detector.weights_in_article_heads(weights)


class _BoilerplateDetector:
    def __init__(self, tree: PageTree):
        blocks = self._blocks = tree.blocks
        self._root, *self._elements = tree.elements
        self._chars = BlockPrefixSums(len(b.text) for b in blocks)
        self._link_chars = BlockPrefixSums(
            0 if b.is_sentence else b.link_chars for b in blocks
        )
        self._links = BlockPrefixSums(b.links for b in blocks)
        self._link_lines = BlockPrefixSums(
            b.links > 0 and not b.is_sentence for b in blocks
        )
        self._headlines = BlockPrefixSums(b.owner.tag == "h1" for b in blocks)
        self._headings = BlockPrefixSums(b.owner.tag in HEADING_TAGS for b in blocks)
        self._sentences = BlockPrefixSums(b.is_sentence for b in blocks)
        self._prose = BlockPrefixSums(
            (len(b.text) - b.link_chars) * (b.owner.tag != "h1") for b in blocks
        )
        self._in_sentences = BlockPrefixSums(
            len(b.text) * b.is_sentence for b in blocks
        )
        self._in_notices = BlockPrefixSums(
            len(b.text) * _is_notice(b.text) for b in blocks
        )

        self._holds_main = set()
        self._holds_declared = set()
        self._holds_control = set()
        for element in reversed(self._elements):
            for containers, matches in (
                (self._holds_main, element.tag == "main"),
                (self._holds_declared, element.declares_article),
                (self._holds_control, element.has_control),
            ):
                if matches or element in containers:
                    containers.update((element, element.parent))
        self._prose_of_shape = Counter()
        self._in_article = set()
        self._article_heads = set()
        for element in self._elements:
            self._prose_of_shape[_element_signature(element)] += self._prose[element]
            if element.tag in ("article", "main") or element.parent in self._in_article:
                self._in_article.add(element)
            if element.is_header and (
                element.parent in self._in_article or element.names_article
            ):
                self._article_heads.add(element)

        self._story = self._find_story()
        self._spine = set(_with_ancestors(self._story))
        self._article_heads -= self._spine
        story_range = range(self._story.first, self._story.last) if self._story else ()
        self._headline = next(
            (i for i in story_range if blocks[i].owner.tag == "h1"), -1
        )
        self._lead = next(
            (i for i in story_range if i > self._headline and blocks[i].is_sentence), -1
        )
        self._under_labels, section_end = set(), 0
        for heading in (
            b for b in blocks if b.owner.tag in HEADING_TAGS and b.owner.tag != "h1"
        ):
            if heading.owner.first >= section_end and _SECTION_LABEL.fullmatch(
                heading.text
            ):
                self._under_labels.update(
                    section := _get_section_elements(heading.owner)
                )
                section_end = section[-1].last

    def evidence(self, element: Element) -> float:
        """Return the element's net boilerplate score. A score of 1 or more means zero weight."""
        if element.hidden:
            return inf
        if (
            element in self._spine
            or element in self._holds_main
            or element in self._article_heads
        ):
            return 0
        if self._has_furniture_tag(element) or element in self._under_labels:
            return inf
        if self._is_links(element) or self._is_comments(element):
            return inf
        boilerplate_score = element.suspicion + self._wording(element)
        return boilerplate_score and boilerplate_score - self._credit(element)

    def weights_in_article_heads(
        self, weights: dict[Element, float]
    ) -> dict[Element, float]:
        """Return weight overrides that keep only the headings inside article headers."""
        overrides = {}
        for element in self._elements if self._article_heads else ():
            if element in self._article_heads or element.parent in overrides:
                overrides[element] = weights[element] * (element.tag in HEADING_TAGS)
        return overrides

    def _credit(self, element: Element) -> float:
        """Score the signals that a suspected boilerplate element is actually article content."""
        story, tag = self._story, element.tag
        score = self._in_sentences[element] / max(self._chars[element], 1)
        score -= 2 * self._link_lines[element] / max(element.last - element.first, 1)
        if story is None:
            wraps_article = element in self._holds_declared and self._holds_most(
                element
            )
            score += 2 * (wraps_article and not element.declares_article)
        elif not story.first <= element.first < story.last:
            return score + 2 * element.declares_article - 1
        elif element.first <= self._lead < element.last:
            score += 2 * (self._sentences[element] > max(self._sentences[story] / 2, 1))
        if tag in _TABLE_TAGS or tag in HEADING_TAGS:
            score += 2 + ("header" in element.names)
        elif tag in PARAGRAPH_TAGS or tag in GROUP_TAGS or tag == "section":
            score += 1
        return score + 3 * (element.declares_article or self._is_chapter(element))

    def _is_chapter(self, element: Element) -> bool:
        """Return whether the element's id matches its heading, like a table-of-contents anchor."""
        if (
            not (element.anchor and self._headings[element])
            or element in self._holds_control
        ):
            return False
        anchor_and_heading = (element.anchor, self._blocks[element.first].text)
        return (
            len({re.sub("[^a-z]", "", text.lower()) for text in anchor_and_heading})
            == 1
        )

    def _wording(self, element: Element) -> float:
        """Score ad labels and legal notice phrases in a container that differs from its siblings.

        A paragraph counts as a container if it has a button or comes before the headline.
        """
        is_standalone = element.has_control or element.last <= self._headline
        is_container = element.tag in _BOX_TAGS or (
            element.tag == "p" and is_standalone
        )
        if not is_container or element.first == element.last:
            return 0
        first_text = self._blocks[element.first].text
        if _ADVERT_LABEL.fullmatch(first_text):
            score = 3
        elif self._in_notices[element]:
            score = 2 * self._in_notices[element] / self._chars[element]
            score += _is_notice(first_text) + 2 * (element in self._holds_control)
        else:
            return 0
        if (
            self._story is None
            and self._sentences[element] > self._sentences[self._root] / 2
        ):
            return 0
        own_chars = self._prose[element]
        similar_chars = (
            0
            if element.tag == "p"
            else self._prose_of_shape[_element_signature(element)] - own_chars
        )
        return score * (
            1 - similar_chars / max(self._prose[element.parent] - own_chars, 1)
        )

    def _has_furniture_tag(self, element: Element) -> bool:
        """Check for a boilerplate tag, allowing for sites that wrap the whole page in a form."""
        if element.tag == "form" and self._chars[element] == self._chars[self._root]:
            return self._sentences[element] < 2
        return element.tag in BOILERPLATE_TAGS

    def _holds_most(self, element: Element) -> bool:
        return self._prose[element] > self._prose[self._root] / 2

    def _is_links(self, element: Element) -> bool:
        """Return whether the element is a menu or a single-link container, like a teaser or ad."""
        chars = self._chars[element]
        link_chars = self._link_chars[element]
        if self._links[element] == 1:
            return (
                element.tag in _BOX_TAGS
                and link_chars == chars
                and not self._headings[element]
            )
        is_dense = self._links[element] > 1 and link_chars > MENU_LINK_DENSITY * chars
        return is_dense and not (element.children and self._holds_most(element))

    def _find_story(self) -> Element | None:
        """Find the main story: a headline's `article`, or else its nearest ancestor with sentences.

        A site name and tagline, or a teaser, can also look like a story. A candidate inside
        suspected boilerplate must therefore have more sentences than all unflagged elements
        combined, or be an `article` with multiple sentences.
        """
        excluded, flagged, candidates = set(), set(), []
        containers = {self._root: self._root if self._sentences[self._root] else None}
        for element in self._elements:
            excluded_by_tag = (
                element.tag in BOILERPLATE_TAGS - {"form"}
                and element not in self._article_heads
            )
            excluded_by_tag = excluded_by_tag and element not in self._holds_main
            if element.hidden or excluded_by_tag or element.parent in excluded:
                excluded.add(element)
            if (
                element.suspicion
                or element.tag in BOILERPLATE_TAGS
                or element.parent in flagged
            ):
                flagged.add(element)
            containers[element] = outer = containers[element.parent]
            if self._sentences[element] and (
                element.tag == "article" or outer.tag != "article"
            ):
                containers[element] = element
            if element.tag == "h1" and element not in excluded and outer:
                candidates.append(outer)

        unflagged_count = sum(
            b.is_sentence and b.owner not in flagged for b in self._blocks
        )
        valid_candidates = (
            story
            for story in candidates
            if (story.parent if story.tag == "article" else story) not in flagged
            or self._sentences[story]
            > min(unflagged_count, 1 if story.tag == "article" else inf)
        )
        return max(
            valid_candidates,
            key=lambda e: (e is not self._root, e not in flagged, e.tag == "article"),
            default=None,
        )

    def _is_comments(self, element: Element) -> bool:
        """Detect comments: posts with bylines after the story, or an `article` nested inside it."""
        story = self._story
        if story is None or self._headlines[element]:
            return False
        if element.first < story.last:
            return story.tag == element.tag == "article" and element.first > self._lead
        if len(element.children) < 2 or element.declares_article:
            return False
        posts = defaultdict(list)
        for child in element.children:
            if (
                child.tag in _POST_TAGS
                and self._sentences[child]
                and child.last - child.first > 1
            ):
                posts[child.tag].append(child)
        return any(
            self._signed_chars(group) > 0.8 * self._chars[element]
            for group in posts.values()
        )

    def _signed_chars(self, posts: list[Element]) -> int:
        """Count the characters in posts with a byline, or return 0 if fewer than two have one.

        A byline is a post's first or last block that either is not a sentence or starts with the
        same word in every post.
        """
        with_byline = set()
        for indices in (
            [post.first for post in posts],
            [post.last - 1 for post in posts],
        ):
            blocks = [self._blocks[i] for i in indices]
            same_first_word = (
                len({block.text.partition(" ")[0] for block in blocks}) == 1
            )
            for post, block in zip(posts, blocks):
                if (
                    same_first_word or not block.is_sentence
                ) and block.owner.tag not in ("h2", "h3"):
                    with_byline.add(post)
        return (
            sum(self._chars[post] for post in with_byline)
            if len(with_byline) > 1
            else 0
        )


def _is_notice(text: str) -> bool:
    text = text.lower()
    return any(keyword in text for keyword in _NOTICE_KEYWORDS) and bool(
        _NOTICE.search(text)
    )


def _element_signature(element: Element) -> tuple:
    return (
        element.parent,
        element.tag,
        element.names,
        min(element.last - element.first, 2),
    )


def _with_ancestors(element: Element | None) -> list[Element]:
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _get_section_elements(heading: Element) -> list[Element]:
    """Return a heading and its following siblings, up to the next heading of equal or higher rank."""
    wrapper = heading
    while wrapper.parent.parent and (wrapper.parent.first, wrapper.parent.last) == (
        wrapper.first,
        wrapper.last,
    ):
        wrapper = wrapper.parent
    section = [wrapper]
    siblings = wrapper.parent.children
    for i in range(wrapper.place + 1, len(siblings)):
        if siblings[i].tag in HEADING_TAGS and siblings[i].tag <= heading.tag:
            break
        section.append(siblings[i])
    # Related-link lists often appear mid-article, so end the section where the paragraphs resume.
    if len(section) > 2 and section[1].tag in ("ul", "ol") and section[2].tag == "p":
        return section[:2]
    return section
