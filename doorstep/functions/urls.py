"""Parse download URLs of the form `/<round>/<region>/<country>/<period>/Datasets/<name>.zip`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    url_decode,
)

from doorstep.functions.text import DIGIT, NON_WORD, extract_first_group
from doorstep.programme import programme_name


def percent_decode(url: Column) -> Column:
    """Percent-decode as UTF-8, preserving `+` and stray `%`. Invalid bytes become U+FFFD.

    Plain `url_decode` is meant for form data: it turns `+` into a space and fails on a stray `%`.
    """
    escaped = regexp_replace(url, r"%(?!\p{XDigit}{2})", "%25")
    # Java decodes a three-byte encoded surrogate as one U+FFFD; Unicode specifies three.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def parse_url_fields(decoded_url: Column) -> dict[str, Column]:
    """Extract `year`, `country` and `round` from a decoded URL. Missing fields are null.

    The last round in the URL is used, so the file name takes precedence over its folder.
    """
    rounds = regexp_extract_all(decoded_url, lit(programme_name() + DIGIT), 0)
    return {
        "year": extract_first_group(decoded_url, f"/({DIGIT}+{NON_WORD}*{DIGIT}+)/"),
        "country": extract_first_group(decoded_url, f"/([^/]*)/{DIGIT}"),
        "round": try_element_at(rounds, lit(-1)),
    }
