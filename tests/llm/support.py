"""Helpers for building small test corpora. All texts are synthetic."""

import random
from itertools import product

import duckdb
from pyspark.sql import functions as F

from tests.support import create_df, collect_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = ["".join(letters) for letters in product("bdfgklmnprst", "aeiou")]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "12 34 -- 56",
    "ÄÖÜ İstanbul ǅ ß no\u00a0break\u2028line \x1c \x00 \x85 end",
    "漢字だけの文章です。" * 30,
    "😀😀 emoji 𝔘𝔫𝔦 " * 20,
    "a" * 30_000,
    "la " * 5_000,
]

# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "key",
        "label",
        "score",
        "size",
        "rank",
        "row",
        "document",
        "stratum",
        "cutoffs",
        "fingerprint",
    ),
    *(
        "kept",
        "n_words",
        "n_lines",
        "copies",
        "copy_no",
        "lines",
        "spans",
        "host",
        "group",
        "_lane",
        "a.b",
    ),
)


def generate_text(n_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def corpus(spark, texts, **columns):
    """Create a documents DataFrame from texts (IDs from 0) or (ID, text) pairs. ``columns`` hold per-row values."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: column_values[i] for name, column_values in columns.items()},
        }
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def table(spark, schema, rows):
    column_names = [field.split()[0] for field in schema.split(",")]
    return create_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    ).coalesce(3)


def add_conflicting_columns(df):
    return df.select(
        "*",
        *[
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ],
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_records(df)}


def run_sql(query, **tables):
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()
