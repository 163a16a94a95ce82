"""String helpers and Unicode-aware regex character classes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
)

DIGIT = r"\p{Nd}"
WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"
SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of the first match, or null if there is no match or it is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def plain_words(text: Column) -> Column:
    """Normalize a label: lower-case it, strip accents and punctuation, and trim whitespace."""
    unaccented = translate(lower(text), _ACCENTED, _UNACCENTED)
    return trim(regexp_replace(unaccented, r"[\s\p{Z}.,;:!?'\"()]+", " "))


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up `value` in a small mapping to literals or columns. Unmapped values become null."""
    case_expr = F
    for key, replacement in mapping.items():
        case_expr = case_expr.when(value == key, replacement)
    return case_expr if mapping else lit(None)
