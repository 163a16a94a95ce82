"""Small test corpora and helpers. All text is synthetic."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    """row row_no key key_id key_hash size kept spans score count copies start end piece
    length offset sequence_id bytes point anchor group component_id n_words hex a.b ids part
    row_id measure measure_0 prefix filter tally""".split()
)

_SYLLABLES = (
    "ba con de fi gor han il jo ka lem mo nu or pe qui ras so té un ver".split()
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, num_words):
    """Generate `num_words` synthetic words, split into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    separator = ". "
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if "." in separator else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append(word + separator)
    return "".join(parts).strip()


def replace_words(text, positions, prefix):
    """Replace each word at `positions` with `prefix` followed by its index."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def edge_case_rows():
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (-5, generate_text("repeated", 60), "en", "web")
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\r\n\v\f", "en", None),
        (-4, generate_text("long", 30_000), None, None),
        duplicate_row,
        duplicate_row,
        (-6, generate_text("one", 50), "en", "web"),
        (-6, generate_text("other", 50), "en", "web"),
        (-7, "x" * 70_000, "en", "web"),
        (-8, "\U0001f600 a b c \x00 \x00\x00 \x1f É", "en", "web"),
        (None, generate_text("unnamed", 45), "en", "web"),
        (None, None, None, None),
    ]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source), plus `CLASHING_COLUMNS`."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).fetchall()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
