"""Tests for PII detection. All addresses and numbers are synthetic or reserved for examples."""

import random
import re

from doorstep.llm import queries
from doorstep.llm.personal_data import CORE_KINDS, find_personal_data
from tests.llm.samples import documents, edge_case_rows, sha256
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, collect_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    weighted = [digit * (1 + n % 2) for n, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 13 <= len(extract_digits(s)) <= 19 and passes_luhn(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}


def reference_spans(text):
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in PII_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_core_kinds_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "a",
        "example.org",
        "1",
        "25",
        "256",
        "007",
    ]
    fragments += [
        "192.0.2.1",
        "4111 1111 1111 1111",
        "+1 555 0100 ",
        "\U0001f4e7",
        "٣",
        "%",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = [*enumerate(texts), *edge_case_rows()]
    pii_df = find_personal_data(documents(spark, rows))
    core_df = pii_df.selectExpr(
        "doc_id", f"filter(spans, s -> s.kind IN {tuple(CORE_KINDS)}) AS spans"
    )
    expected = [(row[0], reference_spans(row[1] or "")) for row in rows]
    assert {span["kind"] for _, spans in expected for span in spans} == set(CORE_KINDS)
    assert_rows_equal(core_df, expected)


def test_additional_kinds_are_validated_and_have_exact_spans(spark):
    cases = {
        "write to ann [at] example [dot] org.": [
            ("disguised", "ann [at] example [dot] org")
        ],
        "host 2001:db8::8a2e:370:7334, at 12:30:45 or std::dec": [
            ("address", "2001:db8::8a2e:370:7334")
        ],
        "see FTP://ann:sesame@host/ and https://host:80/a@b": [("login", "ann:sesame")],
        "Tel.: (555) 010-0199, in the hotel 5550100199": [
            ("telephone", "(555) 010-0199")
        ],
        "pay BE68 5390 0754 7034 ASAP, not BE69 5390 0754 7034": [
            ("iban", "BE68 5390 0754 7034")
        ],
        "Account number: 0012345678; SSN 000-12-3456; account 42": [
            ("account", "0012345678"),
            ("account", "000-12-3456"),
        ],
        "1" * 50_000 + ".1.1.1 " + "a" * 50_000 + "@ " + ":" * 20_000: [],
        "7" * 500_000: [],
    }
    texts = list(cases)
    for row in collect_rows(find_personal_data(documents(spark, enumerate(texts)))):
        text = texts[row["doc_id"]]
        assert [
            (s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]
        ] == cases[text]


def test_empty_table(spark):
    assert_rows_equal(find_personal_data(documents(spark, [])), [])


def test_report_on_the_sample_corpus(spark, corpus_dir):
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        spans = reference_spans(row["text"])
        counts = [sum(span["kind"] == kind for span in spans) for kind in CORE_KINDS]
        serialised_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        expected.append(
            (row["doc_id"], *counts, sha256(serialised_spans), serialised_spans)
        )
    assert_rows_equal(queries.personal_data_spans(spark, corpus_dir), expected)
