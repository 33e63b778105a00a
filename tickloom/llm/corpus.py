"""Shared helpers for corpus operators. A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import with_join_hint
from tickloom.operators.ordered import first_per_key
from tickloom.session import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8_text() -> Column:
    return text_or_empty().cast("binary").alias("text")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5
    ) / float(2**52)


def group_key(*columns: Column | str) -> Column:
    """Combine ``columns`` into a null-safe string key for grouping and joining."""
    return F.to_json(F.struct(*columns))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the longest text. All rows with a null id are kept.

    Duplicates are detected from the id column alone, and only the duplicate rows are shuffled.
    """
    counts = documents.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = counts.filter(F.col("count") > 1).select("doc_id")
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return documents
    duplicate_ids = with_join_hint(materialize(duplicate_ids), n_duplicate_ids)
    duplicates = _join_on_doc_id(documents, duplicate_ids, "left_semi").select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = first_per_key(
        duplicates, ["doc_id"], [F.length("row.text").desc(), F.to_json("row")]
    )
    return _join_on_doc_id(documents, duplicate_ids, "left_anti").union(
        deduplicated.select("row.*")
    )


def semi_join_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids``, which is read twice. A small ``ids`` avoids shuffling the texts."""
    return _join_on_doc_id(documents, with_join_hint(ids.select("doc_id")), "left_semi")


def anti_join_documents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that :func:`semi_join_documents` excludes, including those with a null id."""
    return _join_on_doc_id(documents, with_join_hint(ids.select("doc_id")), "left_anti")


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    row_count: int,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` on ``doc_id`` and add or replace the columns returned by ``derive_columns``.

    ``derive_columns`` receives the matching row as a struct, or null if there is none. ``row_count`` is the size of
    ``findings`` in equivalent narrow rows, used for the join hint. Other document columns are preserved regardless
    of their names.
    """
    temp_col = "_" * max(map(len, documents.columns)) + "found"
    packed = with_join_hint(findings.select(F.struct("*").alias(temp_col)), row_count)
    joined = documents.join(
        packed, F.col("doc_id") == F.col(temp_col)["doc_id"], "left"
    )
    return joined.withColumns(derive_columns(F.col(temp_col))).drop(temp_col)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0 or 1 ``label`` per ``doc_id``. Nulls and other values are ignored, and conflicts resolve to 1."""
    valid = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    return valid.groupBy("doc_id").agg(F.max("label").alias("label"))


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_condition = F.col("corpus.doc_id") == F.col("listed.doc_id")
    return documents.alias("corpus").join(ids.alias("listed"), join_condition, how)
