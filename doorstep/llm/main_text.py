"""Extract the main article from each web page by scoring its element tree.

Paragraphs are scored by length and comma count, with a penalty for boilerplate-like markup, and
their scores propagate to their ancestors. The article is the highest-scoring container after a link
density discount, plus its similar siblings. Pages are independent, so there is no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doorstep.llm.furniture import MIN_CONTENT_WEIGHT, compute_element_weights
from doorstep.llm.page_tree import (
    GROUP_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    PageTree,
    BlockPrefixSums,
)
from doorstep.llm.words import slice_batches

# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SHARE = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from `html` for each input row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are joined in page order with a blank line. Score ties go to the first
    container. Null, empty and boilerplate-only pages produce an empty string. Null ids and URLs
    pass through, and duplicate rows are preserved.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_page_text(html or "") for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    columns = [
        col("page_id").cast("long"),
        *(col(c).cast("string") for c in ("url", "html")),
    ]
    return pages.select(columns).mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def extract_page_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    return "\n\n".join(block.text for block in ScoredPage(PageTree(html)).article())


class ScoredPage:
    """A parsed page with container `scores` accumulated from its paragraphs."""

    def __init__(self, tree: PageTree):
        self.blocks = tree.blocks
        weights = compute_element_weights(tree)
        self.furniture = {
            element
            for element, weight in weights.items()
            if weight < MIN_CONTENT_WEIGHT
        }
        content = [None if b.owner in self.furniture else b for b in tree.blocks]
        self.chars = BlockPrefixSums(len(b.text) if b else 0 for b in content)
        self.link_chars = BlockPrefixSums(b.link_chars if b else 0 for b in content)
        self.headlines = BlockPrefixSums(
            bool(b) and b.owner.tag == "h1" for b in content
        )
        self.sentences = BlockPrefixSums(bool(b) and b.is_sentence for b in content)
        self.scope = self._headlined_article(tree) or tree.elements[0]

        raw_scores = defaultdict(float)
        for block in filter(None, content):
            container = block.owner
            block_score = weights[block.owner] * _score_block(block)
            while container.tag in PARAGRAPH_TAGS:
                container = container.parent
            for share in ANCESTOR_SHARES:
                raw_scores[container] += share * block_score
                if not (container := container.parent):
                    break
        self.scores = {
            element: total * self._bonus(element) * (1 - self._link_density(element))
            for element, total in raw_scores.items()
        }

    def article(self) -> list[TextBlock]:
        first, last = self.scope.first, self.scope.last
        candidates = (e for e in self.scores if first <= e.first and e.last <= last)
        best = max(candidates, key=self.scores.get, default=None)
        if best is None or not self.scores[best]:
            return []
        best = self._whole_article(best)
        parts = [best]
        if not self._is_complete(best):
            parts = [
                e
                for e in best.parent.children
                if e is best or self._belongs_with(e, best)
            ]
        blocks = (
            block for part in parts for block in self.blocks[part.first : part.last]
        )
        return [block for block in blocks if block.owner not in self.furniture]

    def _headlined_article(self, tree: PageTree) -> Element | None:
        """Find an `article` with sentences and all the page's headlines, to limit the search to."""
        headlines = self.headlines[tree.elements[0]]
        articles = (
            e for e in tree.elements if e.tag == "article" and self.sentences[e]
        )
        return next((e for e in articles if 0 < self.headlines[e] == headlines), None)

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(self.chars[element], 1)

    def _bonus(self, element: Element) -> float:
        """Return a score multiplier that boosts article markup and penalizes the root element."""
        if element.parent is None:
            return 0.75
        has_headline = any(child.tag == "h1" for child in element.children)
        return (
            1
            + 2 * (element.tag == "article")
            + element.declares_article
            + 2 * has_headline
        )

    def _is_complete(self, element: Element) -> bool:
        """Return whether the element must contain the entire article.

        A table cell with a headline qualifies because it indicates a table-based page layout.
        """
        is_layout_cell = element.tag == "td" and self.headlines[element] > 0
        return (
            element.parent is None
            or element.tag in ("article", "main")
            or is_layout_cell
        )

    def _whole_article(self, best: Element) -> Element:
        """Expand a section to its `article` or a list to its container, skipping plain wrappers."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        container = ancestor or best
        while not self._is_complete(container):
            is_fragment = container.tag in GROUP_TAGS or container.tag in PARAGRAPH_TAGS
            if not is_fragment and self.chars[container.parent] > self.chars[container]:
                break
            container = container.parent
        self.scores[container] = self.scores[best]
        return container

    def _belongs_with(self, sibling: Element, best: Element) -> bool:
        if self._link_density(sibling) > 0.5:
            return False
        if sibling.tag in PARAGRAPH_TAGS or sibling.tag in GROUP_TAGS:
            return True
        if self.headlines[sibling] and not self.headlines[best]:
            return sibling.first < best.first
        if (sibling.tag, sibling.names) == (best.tag, best.names):
            if best.names or best.tag == "section":
                return True
        precedes_headline = self.headlines[best] and sibling.first < best.first
        min_score = max(3, SIBLING_SHARE * self.scores[best])
        return not precedes_headline and self.scores.get(sibling, 0) >= min_score


def _score_block(block: TextBlock) -> float:
    """Score a block as 1, plus 1 per comma and up to 3 for length.

    Headings and very short blocks score at most 0.5.
    """
    size = len(block.text)
    if size < 25 or block.owner.tag in HEADING_TAGS:
        return min(size, 25) / 50
    return 1 + block.text.count(",") + block.text.count("，") + min(size / 100, 3)
