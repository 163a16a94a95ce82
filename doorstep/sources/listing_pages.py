"""Extract download links from saved pages of the programme's survey listing.

A download link is an element with an `href` that precedes a sibling `span` whose text contains
`Available`. Only the HTML parsing needs Python; the URLs are parsed with Spark expressions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from doorstep.functions.urls import parse_url_fields, percent_decode
from doorstep.sources.file_tree import list_files, read_files
from doorstep.sources.row_tasks import flat_map_rows

MARKER = "Available"

# HTML elements that have neither children nor an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read each file under `root` as one page: `page_path`, `saved_at`, `html`."""
    return read_files(list_files(spark, root), root).select(
        col("file_path").alias("page_path"),
        col("modified_at").alias("saved_at"),
        make_valid_utf8(col("body").cast("string")).alias("html"),
    )


def extract_links(pages_df: DataFrame, marker: str = MARKER) -> DataFrame:
    """Explode each page's `html` into one row per download link, in batch or streaming mode.

    `pos` is the link's zero-based index in reverse document order. `link` stays percent-encoded so
    it can be requested as is; `year`, `country` and `round` are parsed from the decoded URL.
    """
    passthrough_cols = [name for name in pages_df.columns if name != "html"]
    candidates_df = pages_df.filter(col("html").rlike("(?i)<span"))
    links_df = flat_map_rows(
        candidates_df,
        partial(_parse_page_links, marker),
        "pos int, link string",
        passthrough_cols,
    )
    decoded_df = links_df.withColumn("decoded", percent_decode(col("link")))
    return decoded_df.withColumns(parse_url_fields(col("decoded"))).drop("decoded")


def _parse_page_links(marker: str, page: dict) -> Iterator[dict]:
    parser = _LinkFinder(marker)
    parser.feed(page["html"])
    parser.close()
    for pos, (_, link) in enumerate(sorted(parser.found, reverse=True)):
        yield {"pos": pos, "link": link}


@dataclass
class _OpenElement:
    tag: str
    text_from: int
    links_before: int
    child_links: list = field(default_factory=list)


class _LinkFinder(HTMLParser):
    """Collects (source position, href) for the links among each marker's preceding siblings."""

    def __init__(self, marker: str):
        super().__init__()
        self.found = []
        self._marker = marker
        self._text = []
        self._open = [_OpenElement("", 0, 0)]

    def handle_starttag(self, tag, attrs):
        sibling_links = self._open[-1].child_links
        if tag not in _VOID_TAGS:
            self._open.append(_OpenElement(tag, len(self._text), len(sibling_links)))
        hrefs = [value or "" for name, value in attrs if name == "href"]
        if hrefs:
            sibling_links.append((self.getpos(), hrefs[0]))

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in reversed(self._open)):
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data):
        self._text.append(data)

    def parse_marked_section(self, i, report=1):
        # Browsers treat `<![...>` as a comment, whereas the base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element.tag == "span" and self._marker in "".join(
            self._text[element.text_from :]
        ):
            self.found.extend(self._open[-1].child_links[: element.links_before])
        return element.tag
