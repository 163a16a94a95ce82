"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass over each text finds the anchors: at-signs, digits, URL schemes and
keywords that precede an identifier. Small parsers run only at those positions to delimit and
validate a match. Text without anchors costs one automaton step per character, and no shuffle is
needed.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from string import ascii_letters, digits, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.llm.corpus import doc_id, text_or_empty
from doorstep.llm.words import slice_batches

CORE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*CORE_KINDS, "disguised", "address", "login", "telephone", "iban", "account"]

# Keywords that precede an identifier, and schemes of URLs that may contain credentials.
ACCOUNT_KEYWORDS = ["account", "acct", "konto", "compte", "cuenta"]
IDENTITY_KEYWORDS = ["passport", "ssn", "social security"]
TELEPHONE_KEYWORDS = [
    "tel",
    "telephone",
    "phone",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
]
URL_SCHEMES = ["http", "https", "ftp", "ssh", "imap", "smtp"]

_MAILBOX_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+"
)
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w|:\w)")
_LOGIN = re.compile(r"[\w.~%+-]++:[^\s@/]++(?=@)")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_KEYWORD_SEPARATOR = re.compile(
    r"(?i)\b(?:[ .:#=]{0,3}(?:number|no|nr|id|is)\b){0,2}[ .:#=]{1,4}"
)
_ACCOUNT = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9])++\b")
_TELEPHONE = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9])++\b")

# A parser takes the text, the anchor's start and end offsets, and the end of the previous match of
# the same kind. It returns (start, end, is_valid), or None if there is no match.
Match = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], Match | None]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans` of (kind, start, end), in `KINDS` order, for each input row.

    Offsets are in code points, end exclusive. Matches of a kind are leftmost and non-overlapping.
    A match that fails validation is dropped without searching for a shorter one inside it.

    - `email`: an email address; `disguised`: one obfuscated with `[at]`
    - `ip`: four octets of at most 255; `address`: an IPv6 address
    - `card`: 13 to 19 digits that pass the Luhn check; `iban`: an IBAN that passes the mod 97 check
    - `phone`: a plus sign and 9 to 15 digits; `telephone`: 7 to 15 digits after a keyword
    - `login`: the username and password in a URL; `account`: 6 to 20 digits after a keyword

    Null or empty text has no spans. Duplicate rows and null ids each get their own result.
    """
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_anchor_automaton()
        for batch in slice_batches(batches):
            spans = [
                _expand_anchors(text, automaton) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, pa.list_(span_type)),
                }
            )

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(scan_partition, schema)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    rules: list[tuple[str, list[str], Parser]] = [
        ("email", ["@"], partial(_parse_email, _DOMAIN)),
        ("ip", [*digits], partial(_parse_at_anchor, _DOTTED_QUAD, _has_valid_octets)),
        ("card", [*digits], partial(_parse_at_anchor, _CARD, _is_card_number)),
        (
            "phone",
            ["+"],
            partial(_parse_at_anchor, _PHONE, partial(_has_digit_count, 9, 15)),
        ),
        (
            "disguised",
            ["[at]", " [at]", "(at)", " (at)"],
            partial(_parse_email, _OBFUSCATED_DOMAIN),
        ),
        ("address", [":"], _parse_ipv6),
        ("login", [f"{scheme}://" for scheme in URL_SCHEMES], _parse_login),
        (
            "telephone",
            TELEPHONE_KEYWORDS,
            partial(_parse_after_keyword, _TELEPHONE, partial(_has_digit_count, 7, 15)),
        ),
        ("iban", [*digits], _parse_iban),
        (
            "account",
            ACCOUNT_KEYWORDS + IDENTITY_KEYWORDS,
            partial(_parse_after_keyword, _ACCOUNT, partial(_has_digit_count, 6, 20)),
        ),
    ]
    parsers_by_anchor = defaultdict(list)
    for kind, anchors, parser in rules:
        for variant in {
            to_case(a) for a in anchors for to_case in (str.lower, str.upper, str.title)
        }:
            parsers_by_anchor[variant].append((kind, parser))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _expand_anchors(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    spans, match_ends = [], dict.fromkeys(KINDS, 0)
    for last_index, (anchor_length, parsers) in automaton.iter(text):
        offset = last_index + 1 - anchor_length
        for kind, parse in parsers:
            if offset >= match_ends[kind] and (
                match := parse(text, offset, last_index + 1, match_ends[kind])
            ):
                start, match_ends[kind], is_valid = match
                if is_valid:
                    spans.append((kind, start, match_ends[kind]))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _find_run_start(text: str, at: int, allowed_chars, floor: int) -> int:
    while at > floor and text[at - 1] in allowed_chars:
        at -= 1
    return at


def _parse_at_anchor(shape: re.Pattern, check, text: str, at: int, *_) -> Match | None:
    match = shape.match(text, at)
    return match and (*match.span(), check(match[0]))


def _parse_after_keyword(
    shape: re.Pattern, check, text: str, at: int, after: int, _
) -> Match | None:
    separator = (
        None if text[at - 1 : at].isalnum() else _KEYWORD_SEPARATOR.match(text, after)
    )
    return separator and _parse_at_anchor(shape, check, text, separator.end())


def _parse_email(
    domain: re.Pattern, text: str, at: int, after: int, floor: int
) -> Match | None:
    start = _find_run_start(text, at, _MAILBOX_CHARS, floor)
    match = domain.match(text, after) if start < at else None
    return match and (start, match.end(), True)


def _parse_ipv6(text: str, at: int, _, floor: int) -> Match | None:
    return _parse_at_anchor(
        _IPV6, _is_ipv6, text, _find_run_start(text, at, hexdigits, floor)
    )


def _parse_login(text: str, _, after: int, __) -> Match | None:
    return _parse_at_anchor(_LOGIN, bool, text, after)


def _parse_iban(text: str, at: int, _, floor: int) -> Match | None:
    """Parse an IBAN anchored at its first check digit, dropping trailing groups until valid."""
    match = _IBAN.match(text, at - 2) if at - 2 >= floor else None
    candidate = match[0] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return at - 2, at - 2 + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def _has_digit_count(least: int, most: int, written: str) -> bool:
    return least <= sum(map(str.isdigit, written)) <= most


def _has_valid_octets(written: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in written.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(written: str) -> bool:
    values = [int(char) for char in reversed(written) if char.isdigit()]
    luhn_sum = sum(values[::2]) + sum(
        sum(divmod(2 * value, 10)) for value in values[1::2]
    )
    return 13 <= len(values) <= 19 and luhn_sum % 10 == 0


def _is_ipv6(written: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to exclude code like `a::b`."""
    try:
        ipaddress.IPv6Address(written)
    except ValueError:
        return False
    return sum(map(bool, written.split(":"))) >= 3
