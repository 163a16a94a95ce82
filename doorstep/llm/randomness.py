"""Column expressions that test whether a token looks uniformly random over its alphabet."""

import json
from statistics import fmean, pvariance
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    cbrt,
    coalesce,
    col,
    exp,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

_VOWELS_AND_CONSONANTS = ("aeiou", "bcdfghjklmnpqrstvwxyz")

# Character classes of the encodings used for secret keys, narrowest encoding first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "lower letters": _VOWELS_AND_CONSONANTS,
    "upper letters": tuple(map(str.upper, _VOWELS_AND_CONSONANTS)),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "letters": (ascii_uppercase, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "url base64": (digits, ascii_uppercase, ascii_lowercase, "_-"),
    "mixed base64": (digits, ascii_uppercase, ascii_lowercase, "+/_-"),
}
# The most and least frequent letters in Latin-script words.
COMMON_LETTERS = "acdehilnorstu"
RARE_LETTERS = "jkqvxz"

_FIRST_RANK = ord("0")
_RANKS = "".join(map(chr, range(_FIRST_RANK, 127)))
_MAX_CHAR_CLASSES = max(map(len, ENCODINGS.values()))
_ENCODING_PROFILE_SCHEMA = """struct<alphabet: string, chars: array<string>, classes: array<string>,
    shares: array<double>, mean_use: double, use_variance: double>"""


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding whose alphabet covers `token`, or null if there is none."""
    candidates = [
        when(token.rlike(f"^[{''.join(c)}]++$"), name) for name, c in ENCODINGS.items()
    ]
    return coalesce(*candidates)


def with_randomness_p_value(df: DataFrame, token: Column) -> DataFrame:
    """Add the token's `encoding` and a `p_value` for the hypothesis that it is uniformly random.

    Fisher's method combines five tests: chi-squared on characters and on character classes, bias
    towards common letters, a runs test on classes, and serial correlation. Both columns are null
    if no encoding matches. Tokens of any length are tested in full, in linear time.
    """
    profiles_json = json.dumps(
        {name: _build_encoding_profile(classes) for name, classes in ENCODINGS.items()}
    )
    profiles = from_json(lit(profiles_json), f"map<string, {_ENCODING_PROFILE_SCHEMA}>")
    with_token = df.withColumn("tested", token)
    token, alphabet, length = col("tested"), col("of.alphabet"), octet_length("tested")

    def count_chars(pattern: Column) -> Column:
        return length - octet_length(regexp_replace(token, pattern, ""))

    def add_squared_count(acc: Column, char: Column) -> Column:
        return acc + (length - octet_length(replace(token, char))) ** 2

    n_common, n_rare = (
        count_chars(lit(f"(?i)[{letters}]++"))
        for letters in (COMMON_LETTERS, RARE_LETTERS)
    )
    class_counts = [count_chars(get("of.classes", i)) for i in range(_MAX_CHAR_CLASSES)]
    token_stats = (
        with_token.withColumn("encoding", infer_encoding(token))
        .withColumn("of", profiles[col("encoding")])
        .withColumns(
            {
                "squared_counts": aggregate("of.chars", lit(0.0), add_squared_count),
                "counts": F.slice(array(class_counts), 1, size("of.classes")),
                "surplus_use": n_common - n_rare - length * col("of.mean_use"),
                "runs": regexp_count(token, array_join("of.classes", "|")),
                "products": _sum_neighbour_products(token, alphabet),
            }
        )
    )
    length, alphabet_size = length.cast("double"), F.length(alphabet)
    p_values = [
        _chi_squared_tail(
            col("squared_counts") * alphabet_size / length - length, alphabet_size - 1
        ),
        _uniformity_p_value(
            col("counts"), transform("of.shares", lambda fraction: length * fraction)
        ),
        _normal_tail(col("surplus_use") / sqrt(length * col("of.use_variance"))),
        _runs_test_p_value(col("runs"), col("counts"), length),
        _serial_correlation_p_value(col("products"), alphabet_size, length),
    ]
    p_value = when(isnotnull("encoding"), _fisher_combined_p_value(p_values))
    return token_stats.select(*df.columns, "encoding", p_value.alias("p_value"))


def _build_encoding_profile(classes: tuple[str, ...]) -> dict:
    """Return an encoding's expected statistics. Common letters score 1 and rare letters -1."""
    alphabet = "".join(classes)
    letter_scores = [
        (char in COMMON_LETTERS) - (char in RARE_LETTERS) for char in alphabet.lower()
    ]
    return {
        "alphabet": alphabet,
        "chars": list(alphabet),
        "classes": [f"[{chars}]++" for chars in classes],
        "shares": [len(chars) / len(alphabet) for chars in classes],
        "mean_use": fmean(letter_scores),
        "use_variance": pvariance(letter_scores),
    }


def _sum_neighbour_products(token: Column, alphabet: Column) -> Column:
    """Sum the products of adjacent centred ranks. Long tokens are processed in chunks."""
    ranks = call_function("translate", token, alphabet, lit(_RANKS))

    def sum_chunk(chunk: Column) -> Column:
        return transform(
            array(transform(split(chunk, ""), F.ascii)), sum_centred_products
        )[0]

    def sum_centred_products(values: Column) -> Column:
        centre = _FIRST_RANK + (F.length(alphabet) - 1) / 2
        n_pairs = size(values) - 1
        products = transform(
            F.slice(values, 2, n_pairs), lambda value, i: value * values[i]
        )
        product_sum, total = (
            aggregate(v, lit(0), lambda acc, x: acc + x) for v in (products, values)
        )
        return product_sum - centre * (
            2 * total - values[0] - values[n_pairs] - n_pairs * centre
        )

    overlapping_chunks = regexp_extract_all(ranks, lit("(?=(.{2,4097})).{1,4096}"), 1)
    return _array_sum(transform(overlapping_chunks, sum_chunk))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _uniformity_p_value(observed: Column, expected: Column) -> Column:
    chi_squared = _array_sum(
        zip_with(observed, expected, lambda n, e: (n - e) ** 2 / e)
    )
    return _chi_squared_tail(chi_squared, size(observed) - 1)


def _runs_test_p_value(n_runs: Column, class_counts: Column, length: Column) -> Column:
    """Return the two-sided p-value of the multiclass Wald-Wolfowitz runs test."""
    sum_squares = _array_sum(transform(class_counts, lambda n: n**2))
    sum_cubes = _array_sum(transform(class_counts, lambda n: n**3))
    mean = length + 1 - sum_squares / length
    numerator = (
        sum_squares * (sum_squares + length * (length + 1))
        - 2 * length * sum_cubes
        - length**3
    )
    variance = greatest(numerator / (length**2 * (length - 1)), lit(0.25))
    return 2 * _normal_tail(F.abs(n_runs - mean) / sqrt(variance))


def _serial_correlation_p_value(
    product_sum: Column, alphabet_size: Column, length: Column
) -> Column:
    return 2 * _normal_tail(
        F.abs(product_sum) / ((alphabet_size**2 - 1) / 12 * sqrt(length - 1))
    )


def _fisher_combined_p_value(p_values: list[Column]) -> Column:
    """Apply Fisher's method with Brown's correction: five dependent tests count as four."""
    log_sum = sum(log(greatest(p, lit(1e-300))) for p in p_values)
    n_effective = len(p_values) - 1
    return _chi_squared_tail(
        -2 * log_sum * n_effective / len(p_values), lit(2 * n_effective)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the upper tail with the near-normal Wilson-Hilferty cube root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the upper tail to within 0.0002 with Page's logistic formula.

    Wrapping `z_score` in an array ensures it is evaluated only once.
    """
    return transform(
        array(z_score), lambda z: 1 / (1 + exp(1.5976 * z + 0.070566 * z**3))
    )[0]
