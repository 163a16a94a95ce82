"""Tests for secret scanning. All passwords, keys and tokens are synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import fmean, pstdev

from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from doorstep.llm import queries
from doorstep.llm.randomness import (
    COMMON_LETTERS,
    ENCODINGS,
    RARE_LETTERS,
    with_randomness_p_value,
)
from doorstep.llm.secret_scan import find_secrets
from tests.llm.samples import documents, edge_case_rows, generate_text, sha256
from tests.support.builders import read_rows
from tests.support.compare import assert_rows_equal, collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text):
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) > 5
    ]
    rules = [(1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)]
    for order, kind, pattern, min_length in rules:
        matches = (m for m in re.finditer(pattern, text) if len(m[0]) >= min_length)
        spans += [(m.start(), order, kind, m.end()) for m in matches]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


def test_known_patterns_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_Key",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "AKIA",
        "\U0001f511",
    ]
    fragments += ["0123456789ab", "EXAMPLE0", "é", "secret=", "apikey' = '", "toKen="]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += ["AKIA" + "EXAMPLE0" * 2, "AKIA" + "X" * 15]
    texts += ["token=token=abcdef", "token=abcdef " * 5000]
    rows = [*enumerate(texts), *edge_case_rows()]
    pattern_spans = F.filter("spans", lambda span: span.kind != "random").alias("spans")
    secrets_df = find_secrets(documents(spark, rows)).select("doc_id", pattern_spans)
    assert_rows_equal(
        secrets_df, [(row[0], reference_spans(row[1] or "")) for row in rows]
    )


COMMON_ENCODINGS = [
    name for name in ENCODINGS if "letters" not in name and "mixed" not in name
]


def random_tokens(count, encodings=COMMON_ENCODINGS):
    rng = random.Random(2)
    alphabets = ["".join(ENCODINGS[name]) for name in encodings]
    token_specs = (
        (rng.choice(alphabets), rng.choice((24, 32, 40, 64))) for _ in range(count)
    )
    return [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in token_specs
    ]


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    tokens_df = spark.createDataFrame(
        zip(random_tokens(2000, ENCODINGS)), "token string"
    )
    scored_rows = collect_rows(
        with_randomness_p_value(tokens_df, col("token")).dropna()
    )
    assert {row["encoding"] for row in scored_rows} == set(ENCODINGS)
    for alpha, tolerance in ((0.01, 0.015), (0.1, 0.04), (0.5, 0.06)):
        assert (
            abs(
                sum(row["p_value"] < alpha for row in scored_rows) / len(scored_rows)
                - alpha
            )
            < tolerance
        )


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    keys = random_tokens(150)
    structured = [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "internationalisationinitiative2024",
        "AbstractSingletonProxyFactoryBean2",
        "docs/Reference/Settings/Version2/Overview",
        "Release-Notes-2024-01-05-Final",
        "donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433",
    ]
    rows = [
        (n, f"é {token} {generate_text(n, 20)}")
        for n, token in enumerate(keys + structured)
    ]
    detected = {
        row["doc_id"]: (span["start"], span["end"])
        for row in collect_rows(find_secrets(documents(spark, rows)))
        for span in row["spans"]
        if span["kind"] == "random" or row["doc_id"] < len(keys)
    }
    assert len(detected) >= 0.95 * len(keys)
    assert (
        detected.items() <= {n: (2, 2 + len(key)) for n, key in enumerate(keys)}.items()
    )


def test_detects_keys_embedded_in_identifiers_and_paths(spark):
    keys = [key for key in random_tokens(300) if key.isalnum()]
    affixes = [
        ("service-account-access-key-for-the-billing-team-", ""),
        ("https://example.com/services/incoming/messages/", "/send"),
        ("", "_is_the_setting_of_the_staging_environment"),
    ]
    texts, expected = [], set()
    for n, key in enumerate(keys):
        prefix, suffix = affixes[n % len(affixes)]
        texts.append(
            f"{prefix}{key}{suffix} and /docs/AbstractSingletonProxyFactoryBean2/index"
        )
        expected.add((n, len(prefix), len(prefix) + len(key)))
    detected = {
        (row["doc_id"], span["start"], span["end"])
        for row in collect_rows(find_secrets(documents(spark, list(enumerate(texts)))))
        for span in row["spans"]
    }
    assert detected <= expected and len(detected) >= 0.95 * len(keys)


def test_key_with_separators_is_reported_as_one_span(spark):
    keys = [key for key in random_tokens(300) if not key.isalnum() and len(key) == 64]
    results = collect_rows(find_secrets(documents(spark, list(enumerate(keys)))))
    full_matches = [
        row["spans"] == [{"kind": "random", "start": 0, "end": 64}] for row in results
    ]
    assert sum(full_matches) >= 0.9 * len(keys) > 0


LONG_WORDS = """donaudampfschifffahrtsgesellschaft anticonstitutionnellement electroencefalografista
    counterrevolutionaries internationalization Rechtsschutzversicherungsgesellschaften
    uncharacteristically INSTITUTIONALISATION getElementsByClassName NullPointerExceptionHandler
    setDefaultCloseOperation ConcurrentModificationException""".split()


def reference_p_value(token):
    """Return the token's encoding and the combined p-value of the randomness tests.

    Uses the same normal and chi-squared tail approximations as the Spark implementation.
    """

    def normal_tail(z):
        return 1 / (1 + math.exp(min(1.5976 * z + 0.070566 * z**3, 700)))

    def chi_squared_tail(statistic, dof):
        variance = 2 / (9 * dof)
        return normal_tail((math.cbrt(statistic / dof) - 1 + variance) / variance**0.5)

    def uniformity_p_value(get_category):
        expected, observed = Counter(map(get_category, alphabet)), Counter(
            map(get_category, token)
        )
        expected = {
            category: n * count / len(alphabet) for category, count in expected.items()
        }
        return chi_squared_tail(
            sum((observed[k] - e) ** 2 / e for k, e in expected.items()),
            len(expected) - 1,
        )

    def get_char_class(char):
        return next(chars for chars in char_classes if char in chars)

    encoding, char_classes = next(
        e for e in ENCODINGS.items() if set(token) <= set("".join(e[1]))
    )
    alphabet, n = "".join(char_classes), len(token)
    squares, cubes = (
        sum(c**p for c in Counter(map(get_char_class, token)).values()) for p in (2, 3)
    )
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n**2 * (n - 1)
    )
    excess_runs = len(list(groupby(token, get_char_class))) - (n + 1 - squares / n)
    ranks = [alphabet.index(char) - (len(alphabet) - 1) / 2 for char in token]
    correlation = sum(a * b for a, b in pairwise(ranks)) / (
        (len(alphabet) ** 2 - 1) / 12
    )
    token_scores, alphabet_scores = (
        [(char in COMMON_LETTERS) - (char in RARE_LETTERS) for char in chars.lower()]
        for chars in (token, alphabet)
    )
    p_values = [
        uniformity_p_value(str),
        uniformity_p_value(get_char_class),
        normal_tail(
            (fmean(token_scores) - fmean(alphabet_scores))
            / pstdev(alphabet_scores)
            * n**0.5
        ),
        2 * normal_tail(abs(excess_runs) / max(variance, 0.25) ** 0.5),
        2 * normal_tail(abs(correlation) / (n - 1) ** 0.5),
    ]
    return encoding, chi_squared_tail(
        -1.6 * sum(math.log(max(p, 1e-300)) for p in p_values), 8
    )


def test_p_values_and_cutoffs_match_reference(spark):
    tokens = [
        token for token in random_tokens(300, ENCODINGS) if token.isalnum()
    ] + LONG_WORDS
    tokens += [token[:12] + "a" * n + token[12:] for n, token in enumerate(tokens[:30])]
    tokens = [token for token in tokens if not reference_spans(token)]
    scored_df = with_randomness_p_value(
        spark.createDataFrame(zip(tokens), "token string"), col("token")
    )
    assert_rows_equal(
        scored_df, [(token, *reference_p_value(token)) for token in tokens]
    )

    families, expected = defaultdict(list), []
    for n, token in enumerate(tokens):
        encoding, p_value = reference_p_value(token)
        rounded = 10 ** (math.ceil(20 * math.log10(p_value + 1e-20)) / 20)
        families[encoding, math.floor(2 * math.log2(len(token)))].append((rounded, n))
    for family in map(sorted, families.values()):
        ranks = [k for k, (p, _) in enumerate(family, 1) if p <= 0.05 * k / len(family)]
        expected += [(n,) for _, n in family[max(ranks, default=0) :]]
    secrets_df = find_secrets(documents(spark, list(enumerate(tokens)))).filter(
        "size(spans) > 0"
    )
    assert_rows_equal(secrets_df.select("doc_id"), expected)


def test_detects_alphabetic_keys_and_ignores_long_words(spark):
    rng = random.Random(3)
    alphabets = [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 20]
    secrets_df = find_secrets(documents(spark, list(enumerate(keys + LONG_WORDS))))
    flagged = {row["doc_id"] for row in collect_rows(secrets_df) if row["spans"]}
    assert flagged <= set(range(len(keys))) and len(flagged) >= 0.95 * len(keys)


def test_long_tokens_are_not_truncated_and_known_patterns_are_reported_once(spark):
    blob = "".join(random.Random(4).choices("".join(ENCODINGS["base62"]), k=1_000_000))
    texts = [blob, blob[:900_000] + "A" * 100_000, sha256("made up")]
    secrets_df = find_secrets(documents(spark, list(enumerate(texts))))
    spans_df = secrets_df.select("doc_id", inline("spans"))
    assert_rows_equal(spans_df, [(0, "random", 0, len(blob)), (2, "hex", 0, 64)])


def test_empty_table(spark):
    assert_rows_equal(find_secrets(documents(spark, [])), [])


def test_report_on_the_sample_corpus(spark, corpus_dir):
    expected = []
    for row in read_rows(corpus_dir, "documents"):
        spans = reference_spans(row["text"])
        counts = [
            sum(s["kind"] == kind for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialised_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        expected.append((row["doc_id"], *counts, sha256(serialised_spans)))
    assert_rows_equal(queries.secret_spans(spark, corpus_dir).drop("spans"), expected)
