"""Pure-Python, row-by-row reference implementation of the reconciliation."""

import html
import re
from collections import defaultdict
from functools import cache
from urllib.parse import unquote

from tests.support.builders import read_rows

LISTING_KEY = ("year", "country", "round")
REPORT_COLUMNS = (
    "iso round region country_x year status reports datasets link country_y".split()
)

_TAG_PATTERN = re.compile(r"""<(/?)(\w+)((?:"[^"]*"|'[^']*'|[^>])*)>""")


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def parse_period_years(period):
    """Return the calendar years in a period, or an empty set if the period is invalid."""
    match = re.fullmatch(r"(\d{4})(?:-(\d{4}))?", period or "", re.ASCII)
    return set(range(int(match[1]), int(match[2] or match[1]) + 1)) if match else set()


def survey_id(row):
    parts = [row["iso"], row["round"], row["year"]]
    return None if None in parts else "_".join(parts)


def parse_link_fields(link):
    url = unquote(link or "")
    patterns = {
        "year": r"/(\d+\W*\d+)/",
        "country": r"/([^/]*)/\d",
        "round": r"(?s).*(HELS\d)",
    }
    return {
        name: (m := re.search(p, url)) and m[1] or None for name, p in patterns.items()
    }


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@cache
def standardiser(data_dir):
    """Return a function that maps an origin and raw name to the canonical country name and code."""
    codes = {
        r["country_name_en"]: r["country_id"]
        for r in read_rows(data_dir, "country_codes")
    }
    aliases = group_rows(read_rows(data_dir, "country_aliases"), "origin", "raw_name")

    def standardise(origin, name):
        name = next((alias["canonical"] for alias in aliases[origin, name]), name)
        return name, codes.get(name)

    return standardise


def extract_download_links(page):
    """Return the download links in reverse document order. Assumes properly nested HTML."""
    page = re.sub(r"(?si)<!--.*?-->|<script.*?</script>", "", page)
    elements, open_elements = [], [{"start": None}]
    for tag in _TAG_PATTERN.finditer(page):
        if tag[1]:
            closed = open_elements.pop()
            if closed["tag"] == "span":
                closed["text"] = html.unescape(
                    _TAG_PATTERN.sub("", page[closed["start"] : tag.end()])
                )
            continue
        href = re.search(r"""(?i)\shref=(["'])(.*?)\1""", tag[3])
        parent = open_elements[-1]["start"]
        elements.append(
            {
                "tag": tag[2].lower(),
                "start": tag.start(),
                "parent": parent,
                "href": href,
            }
        )
        if tag[2].lower() not in ("br", "img", "meta", "link"):
            open_elements.append(elements[-1])
    links_with_offsets = [
        (element["start"], html.unescape(element["href"][2]))
        for siblings in group_rows(elements, "parent").values()
        for n, marker in enumerate(siblings)
        if "Available" in marker.get("text", "")
        for element in siblings[:n]
        if element["href"]
    ]
    return [link for _, link in sorted(links_with_offsets, reverse=True)]


@cache
def page_links(data_dir):
    return [
        page | parse_link_fields(link) | {"pos": pos, "link": link}
        for page in read_rows(data_dir, "saved_pages")
        for pos, link in enumerate(extract_download_links(page["html"]))
    ]


def available_surveys(data_dir):
    links = group_rows(page_links(data_dir), *LISTING_KEY)
    for row in read_rows(data_dir, "survey_catalogue"):
        if row["datasets"] == "Available":
            country, iso = standardiser(data_dir)("catalogue", row["country"])
            for link_row in links[row["year"], row["country"], row["round"]] or [
                {"link": None}
            ]:
                yield row | {"country": country, "iso": iso, "link": link_row["link"]}


def get_citations(data_dir):
    """Yield the observations that cite a survey under the default citation rule."""
    for row in read_rows(data_dir, "observations"):
        match = re.match(r"(\w+\s+HELS\s\d+\W*\d+)\W", row["note"] or "")
        if match and match[1].count(" ") >= 2:
            name, _, raw_period, *_ = match[1].split(" ")
            country, iso = standardiser(data_dir)("notes", name)
            year = raw_period if "-20" in raw_period else raw_period.replace("-", "-20")
            yield row | {
                "country": country,
                "iso": iso,
                "written": raw_period,
                "year": year,
            }


@cache
def mismatch_report(data_dir):
    citation_groups = group_rows(get_citations(data_dir), "written", "country").values()
    citations_by_key = group_rows((rows[0] for rows in citation_groups), "iso", "year")
    catalogue_by_key = group_rows(available_surveys(data_dir), "iso", "year")
    report = []
    for iso, year in {*citations_by_key, *catalogue_by_key}:
        for catalogue_row in catalogue_by_key[iso, year] or [{}]:
            for citation in citations_by_key[iso, year] or [{}]:
                names = {
                    "country_x": catalogue_row.get("country"),
                    "country_y": citation.get("country"),
                }
                if None in names.values():
                    report.append(
                        dict.fromkeys(REPORT_COLUMNS)
                        | catalogue_row
                        | names
                        | {"iso": iso, "year": year}
                    )
    return report


def get_uncited_with_cited_periods(data_dir):
    """Yield each national catalogue-only row with its country's citation-only periods."""
    report = mismatch_report(data_dir)
    cited_only = group_rows((row for row in report if row["country_x"] is None), "iso")
    for row in report:
        if row["country_y"] is None and row["iso"] is not None:
            yield row, {citation["year"] for citation in cited_only[row["iso"],]}


def download_manifest(data_dir):
    return [
        row | {"filename": survey_id(row)}
        for row, periods in get_uncited_with_cited_periods(data_dir)
        if not any(
            parse_period_years(row["year"]) & parse_period_years(period)
            for period in periods
        )
    ]


def manifest_links(data_dir):
    """Map each survey ID to its lexicographically smallest link, or None if it has no link."""
    return {
        survey: min(
            (row["link"] for row in rows if row["link"] is not None), default=None
        )
        for (survey,), rows in group_rows(
            download_manifest(data_dir), "filename"
        ).items()
        if survey is not None
    }
