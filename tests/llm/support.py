"""Helpers for building small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import functions as F

from curbstone.operators.stacking import create_small_table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "n",
    "lot",
    "pass",
    "kept",
    "spans",
    "starts",
    "leaks",
    "stays",
    "_salt",
    "a.b",
    "c d",
)


def random_text(seed, n_words):
    """Generate text from random words to avoid accidental overlap between documents."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def edge_case_rows(long_text_words=30_000):
    """Return rows covering nulls in each column, empty, blank and long texts, a duplicate row and a reused ID."""
    return [
        (900, None, "odd"),
        (901, "", "odd"),
        (902, " \t\n\x0b\x0c\r", None),
        (903, random_text("long", long_text_words), "odd"),
        (904, random_text("twice", 40), None),
        (904, random_text("twice", 40), None),
        (905, random_text("one", 40), "odd"),
        (905, random_text("other", 40), "odd"),
        (None, random_text("nameless", 40), "odd"),
        (None, None, None),
        (-7, "Ünï cöde 😀 İ \x00 <|endoftext|> 漢字 " + random_text("wide", 20), "ödd"),
    ]


def documents(spark, rows, partitions=3):
    return create_small_table(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(df):
    """Assert that the columns from ``with_conflicting_columns`` are unchanged and return row tuples without them."""
    assert tuple(df.columns[-len(CONFLICTING_COLUMNS) :]) == CONFLICTING_COLUMNS
    rows = [tuple(row) for row in df.collect()]
    assert all(row[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS for row in rows)
    return [row[: -len(CONFLICTING_COLUMNS)] for row in rows]


def ascii_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
