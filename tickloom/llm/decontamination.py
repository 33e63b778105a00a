"""Detect exact and edited copies of benchmark items in training documents using n-gram seeding and local alignment.

Documents are joined to items on shared word n-grams, regardless of n-gram frequency. Each item is then scored against
the passage around each seed with Smith-Waterman alignment, which allows word substitutions, insertions and deletions.
Case and punctuation are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import to_list_array, map_blocks
from tickloom.llm.corpus import (
    doc_id,
    deduplicate_by_id,
    utf8_text,
    text_or_empty,
    anti_join_documents,
)
from tickloom.llm.words import Words, mix_hash_bits
from tickloom.operators.joins import (
    can_broadcast,
    lookup_join,
    shuffled,
    with_join_hint,
)
from tickloom.session import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# The n-gram prefilter bitset takes 1 to 32 MB. A saturated bitset only sends more false positives to the join.
_MIN_SIEVE_BITS = 1 << 23
_MAX_SIEVE_BITS = 1 << 28
_SIEVE_BITS_PER_NGRAM = 1 << 10
_NO_NGRAM = 0
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, similarity double, start int, end int"


@dataclass(frozen=True)
class AlignmentSettings:
    """Match thresholds. A copy must score at least as high as an exact match of ``min_similarity`` of the item's words.

    The required word count is raised to ``min_words`` (or the item length, if shorter) and capped at
    ``enough_words``. Every qualifying copy that retains ``seed_words`` consecutive words of its item is found,
    regardless of the rest of the corpus.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def find_benchmark_copies(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: AlignmentSettings = AlignmentSettings(),
) -> DataFrame:
    """Return the best match for each pair of ``doc_id`` and benchmark ``item_id`` that has one.

    ``similarity`` is the alignment score divided by the item's maximum score. ``start`` and ``end`` (exclusive) are
    the code point offsets of the match. Ties favour earlier matches.

    Documents and items whose text is null, empty or shorter than a seed never match. Documents with a null id are
    skipped, and the rest are deduplicated by id, keeping the longest text. Duplicate items count once, and an item
    may have a null id. Other columns are ignored.
    """
    texts = deduplicate_by_id(documents).select(doc_id(), utf8_text()).dropna()
    items = materialize(_tokenize_benchmark_items(benchmark, settings))
    item_ngrams = items.select(
        "item", "needed", F.posexplode("ngrams").alias("offset", "ngram")
    )
    item_ngrams = item_ngrams.filter(F.col("ngram") != _NO_NGRAM)
    hits = materialize(_find_candidate_ngrams(texts, item_ngrams, settings.seed_words))

    seeds = lookup_join(
        hits,
        materialize(_find_matching_seeds(item_ngrams, hits)),
        "ngram",
        row_counts="n_hits",
    )
    pairs = seeds.groupBy("doc_id", "item").agg(
        F.collect_set(F.col("place") - F.col("offset")).alias("origins")
    )
    pairs = materialize(pairs)
    # Item word arrays can be large, so never broadcast them. Spark splits partitions skewed by frequently copied items.
    pairs_with_words = pairs.join(shuffled(items.drop("ngrams")), "item")
    candidate = F.struct("item_id", "words", "needed", "origins")
    candidates = pairs_with_words.groupBy("doc_id").agg(
        F.collect_list(candidate).alias("candidates")
    )

    candidate_ids = pairs.select("doc_id").distinct()
    if can_broadcast(candidate_ids):
        texts = texts.join(F.broadcast(candidate_ids), "doc_id", "left_semi")
    candidate_texts = texts.join(shuffled(candidates), "doc_id")
    return materialize(map_blocks(candidate_texts, _align_block, _MATCH_SCHEMA))


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: AlignmentSettings = AlignmentSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match (nulls if none) for each input row.

    Ties between items are broken by the smallest ``item_id``. See :func:`find_benchmark_copies` for matching rules.
    """
    match_struct = F.struct("item_id", "similarity", "start", "end")
    best_match = F.min_by(
        match_struct, F.struct(-F.col("similarity"), "item_id", "start", "end")
    )
    matches = find_benchmark_copies(documents, benchmark, settings)
    stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    report = (
        documents.select(doc_id())
        .join(with_join_hint(stats, matches.count()), "doc_id", "left")
        .fillna(0, ["n_items"])
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: AlignmentSettings = AlignmentSettings(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns.

    Documents are deduplicated by id first. Rows with a null id are kept.
    """
    documents = deduplicate_by_id(documents)
    return anti_join_documents(
        documents, find_benchmark_copies(documents, benchmark, settings)
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end positions in ``item`` and ``passage``."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    # Subtracting the cumulative gap penalties turns the gap recurrence along a row into a running maximum.
    gap_penalties = GAP * np.arange(len(passage) + 1)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[passage_end := int(row.argmax())] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def longest_common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the LCS length in words. Each DP row is packed into one integer, with a 0 bit where the row increases."""
    word_masks = {}
    for position, word in enumerate(item.tolist()):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for word_mask in filter(None, map(word_masks.get, passage.tolist())):
        matched = row & word_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(item) - row.bit_count()


def _hash_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word, or ``_NO_NGRAM`` if it would overrun the end of its text."""
    hashes = words.hashes()
    ngrams = hashes
    for shift in range(1, ngram_size):
        ngrams = mix_hash_bits(ngrams) + np.roll(hashes, -shift)
    in_bounds = (
        np.arange(len(hashes)) + ngram_size <= words.offsets[1:][words.text_of_word]
    )
    return np.where(in_bounds, ngrams.view(np.int64), _NO_NGRAM)


def _tokenize_benchmark_items(
    benchmark: DataFrame, settings: AlignmentSettings
) -> DataFrame:
    """Return each distinct item's word and n-gram hashes, and ``needed``, its score threshold in matching words."""

    def tokenize(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        return {
            "item": block["item"],
            "item_id": block["item_id"],
            "words": to_list_array(words.offsets, words.hashes().view(np.int64)),
            "ngrams": to_list_array(
                words.offsets, _hash_ngrams(words, settings.seed_words)
            ),
        }

    item_id = F.col("item_id").cast("bigint")
    distinct = benchmark.select(
        F.xxhash64(item_id, text_or_empty()).alias("item"), item_id, utf8_text()
    ).distinct()
    items = map_blocks(
        distinct,
        tokenize,
        "item bigint, item_id bigint, words array<bigint>, ngrams array<bigint>",
    )
    min_matches = F.greatest(
        F.ceil(F.size("words") * settings.min_similarity), F.lit(settings.min_words)
    )
    return items.withColumn(
        "needed", F.least(F.size("words"), min_matches, F.lit(settings.enough_words))
    )


def _find_candidate_ngrams(
    texts: DataFrame, item_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Return each document ``ngram`` that passes the prefilter, with its position. May include false positives."""
    target_bits = 1 << (item_ngrams.count() * _SIEVE_BITS_PER_NGRAM).bit_length()
    n_bits = min(max(target_bits, _MIN_SIEVE_BITS), _MAX_SIEVE_BITS)
    cells = item_ngrams.groupBy(
        F.expr(f"int(shiftright(ngram & {n_bits - 1}, 6))").alias("cell")
    )
    cells = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(ngram & 63)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitset = texts.sparkSession.sparkContext.broadcast(bitset)

    def filter_ngrams(block: pa.RecordBatch) -> dict:
        words = Words(block["text"])
        ngrams = _hash_ngrams(words, ngram_size)
        in_bitset = (
            broadcast_bitset.value[(ngrams & (n_bits - 1)) >> 6] >> (ngrams & 63) & 1
        )
        hits = np.flatnonzero(in_bitset.astype(bool) & (ngrams != _NO_NGRAM))
        rows = words.text_of_word[hits]
        positions = hits - words.offsets[rows]
        return {
            "doc_id": block["doc_id"].take(rows),
            "place": positions,
            "ngram": ngrams[hits],
        }

    return map_blocks(texts, filter_ngrams, "doc_id bigint, place int, ngram bigint")


def _find_matching_seeds(item_ngrams: DataFrame, hits: DataFrame) -> DataFrame:
    """Return item n-grams found in the corpus. Frequent ones are kept, since contamination can make them frequent."""
    hit_counts = hits.groupBy("ngram").agg(F.count("*").alias("n_hits"))
    return item_ngrams.join(shuffled(hit_counts), "ngram").select(
        "ngram", "item", "offset", "n_hits"
    )


def _align_block(block: pa.RecordBatch) -> dict:
    words, matches = Words(block["text"]), []
    hashes = words.hashes().view(np.int64)
    for row, document_id in enumerate(block["doc_id"].to_pylist()):
        doc_offset = words.offsets[row]
        text = hashes[words.offsets[row] : words.offsets[row + 1]]
        for candidate in block["candidates"][row].values:
            item, diagonals = (
                candidate[name].values.to_numpy() for name in ("words", "origins")
            )
            alignments = _find_alignments(
                item, text, np.sort(diagonals), candidate["needed"].as_py()
            )
            if best := max(
                alignments, key=lambda alignment: alignment[0], default=None
            ):
                score, first_word, last_word = best
                span = words.extent(doc_offset + first_word, doc_offset + last_word)
                matches.append(
                    (
                        document_id,
                        candidate["item_id"].as_py(),
                        score / (MATCH * len(item)),
                        *span,
                    )
                )
    columns = ("doc_id", "item_id", "similarity", "start", "end")
    return {name: [match[i] for match in matches] for i, name in enumerate(columns)}


def _find_alignments(
    item: np.ndarray, text: np.ndarray, diagonals: np.ndarray, min_matches: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the score and the first and last word positions of each qualifying alignment near the seed ``diagonals``.

    A diagonal is a seed's position in the text minus its offset in the item, i.e. where an exact copy would start.
    That span is padded by two item lengths on each side, since one match offsets two gaps. Overlapping passages are
    merged. Passages with an LCS shorter than ``min_matches`` cannot reach the score threshold and are skipped.
    """
    padding = len(item) * MATCH // -GAP
    for cluster in np.split(
        diagonals, np.flatnonzero(np.diff(diagonals) > len(item) + 2 * padding) + 1
    ):
        start = max(int(cluster[0]) - padding, 0)
        passage = text[start : cluster[-1] + len(item) + padding]
        if longest_common_subsequence(item, passage) < min_matches:
            continue
        score, item_end, passage_end = smith_waterman(item, passage)
        if score >= MATCH * min_matches:
            _, _, length = smith_waterman(
                item[:item_end][::-1], passage[:passage_end][::-1]
            )
            yield score, start + passage_end - length, start + passage_end - 1
