"""Citations of a survey at the start of a free-text note, such as `Tavia HELS 2016-17.`

There are two rules. The standing rule is the one behind the office's existing reports, faults
included. The corrected rule also reads countries of several words, loose spacing, other dashes
and periods that cross a century.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_extract, split

from doorstep.functions.periods import format_period
from doorstep.functions.text import DIGIT, NON_WORD, SPACE, WORD
from doorstep.programme import programme_name


def legacy_citation_pattern() -> str:
    """Return a regex capturing one word, the programme name and a survey period.

    A trailing non-word character is required but not captured.
    """
    return f"^({WORD}+{SPACE}+{programme_name()}{SPACE}{DIGIT}+{NON_WORD}*{DIGIT}+){NON_WORD}"


def parse_legacy_citation(citation: Column) -> dict[str, Column]:
    """Split the group captured by `legacy_citation_pattern` on spaces.

    `country` is the first token and `year` the third. A null `year` means the text is not a
    valid citation.
    """
    tokens = split(citation, " ")
    return {"country": get(tokens, 0), "year": get(tokens, 2)}


def extract_cited_year(note: Column) -> Column:
    """Extract the raw cited period using the legacy rule, or null if there is no citation."""
    return parse_legacy_citation(regexp_extract(note, legacy_citation_pattern(), 1))[
        "year"
    ]


def corrected_citation_pattern() -> str:
    """Return a regex capturing the country name, start year and optional end year."""
    period_pattern = r"(\d{4})(?:[-–/](\d{4}|\d{2}))?(?!\d)"
    return rf"^\s*(\S[^\n]*?)\s+{programme_name()}\s+{period_pattern}"


def parse_corrected_citation(citation: Column) -> dict[str, Column]:
    """Parse `country` and a catalogue-format `year` from a `corrected_citation_pattern` match."""
    country, start, end = (
        regexp_extract(citation, corrected_citation_pattern(), n) for n in (1, 2, 3)
    )
    return {"country": country, "year": format_period(start, end)}
