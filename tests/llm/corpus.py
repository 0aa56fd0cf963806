"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
import string

import duckdb
from pyspark.sql import functions as F

from tests.support import sort_nulls_first, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "key document tie_break content identity row rows block size copies copy draw place node group first digest head "
    "hash start length offset before base partition ids rank score lang_pred sketch target taken form end part"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, alphabet=string.ascii_lowercase):
    """Generate random words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def ascii_lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (None, generate_text(1, 60), "en", "books"),
    (None, generate_text(2, 60), None, None),
    (4, generate_text(1, 60).upper(), "en", "books"),
    (5, generate_text(3, 70), "en", "web"),
    (5, generate_text(3, 70), "en", "web"),
    (5, generate_text(4, 40), "en", "Web"),
    (
        6,
        "Éclair ÉCLAIR\u00a0straße 漢字かな 🙂\x00 e\u0301 <|endoftext|>",
        "fr",
        "éditions",
    ),
    (7, "éclair éclair\u00a0STRAßE 漢字かな 🙂\x00 e\u0301 <|endoftext|>", "fr", ""),
    (-(2**63), "one", "en", "web"),
    (2**63 - 1, "ONE", "en", "web"),
    (8, "12 34 !? --", "en", "numbers"),
    (9, generate_text(5, 60_000), "en", "books"),
    (10, "x" * 20_000, "en", "web"),
    (None, None, None, None),
]


def documents(spark, rows, num_partitions=3):
    """Create a repartitioned documents DataFrame with ``CONFLICTING_COLUMNS`` as extra columns."""
    df = table(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return df.repartition(num_partitions).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def check_and_collect_rows(df):
    """Assert that the extra columns of a documents DataFrame are unchanged and return its sorted rows without them."""
    assert df.columns == ["doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS]
    rows = df.collect()
    assert all(list(row[4:]) == CONFLICTING_COLUMNS for row in rows)
    return sort_nulls_first(row[:4] for row in rows)


def collect_sql_rows(query, data_dir):
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return sort_nulls_first(connection.execute(query).fetchall())
