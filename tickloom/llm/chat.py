"""Format conversations as prefix trees so that shared turns are tokenized and trained on only once.

Conversations with a common prefix of turns form a tree, which is flattened depth first into one sequence. The
accompanying position ids and attention spans let a model process each conversation as an independent sequence.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.blocks import ddl_to_arrow_schema, split_into_blocks
from tickloom.llm.chat_template import ChatTemplate, Vocabulary, parse, unescape
from tickloom.llm.corpus import text_or_empty
from tickloom.operators.joins import lookup_join, shuffled
from tickloom.session import materialize

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    turns array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_turn: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id bigint, formatted string, turns array<struct<role: string, text: string>>, loss_text string, n_tokens bigint
"""

_TOKENS_PER_BATCH = 1 << 18
_TURNS_PER_BLOCK = 1 << 10
# Fixed per-turn overhead added to the text size, so that empty turns cannot grow a group without bound.
_TURN_BYTES = 32


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building prefix trees.

    A tree is split before it would exceed ``max_tokens``, and the next tree repeats the shared prefix it needs.

    Loss is computed on the text of ``trained_roles``. With ``train_end_marker`` it also covers their end marker, which
    teaches the model to stop. Conversations that share a prefix are processed in groups of about ``group_bytes``,
    regardless of how many there are.
    """

    max_tokens: int = 32_768
    trained_roles: tuple[str, ...] = ("assistant",)
    group_bytes: int = 1 << 18
    train_end_marker: bool = False


def format_prefix_trees(
    df: DataFrame, vocabulary: Vocabulary, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Merge rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per tree, in ``TREE_SCHEMA``.

    ``position_ids`` are relative to the start of each conversation. A token attends to its turn's half-open
    ``ancestors`` spans, and causally within its own turn. ``loss_weights`` is 0 for masked tokens and otherwise the
    number of conversations that share the token, so the weighted loss equals that of the unmerged conversations.

    Rows are ordered by ``turn`` (nulls last), then by role and text. Every row is a turn, including duplicates. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. A conversation longer
    than ``max_tokens`` is neither split nor truncated. Other columns are ignored.

    Text is shuffled by conversation. Only conversations that share their first turn are shuffled again, by group.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    content_cols = [
        F.make_valid_utf8(role).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    ]
    # A non-nullable join key adds no null filter, so both branches that read the conversations reuse one shuffle.
    chat_key = F.coalesce(
        F.col("conv_id").cast("bigint").cast("string"), F.lit("")
    ).alias("chat")
    df = df.select(chat_key, F.isnull("turn").alias("unplaced"), "turn", *content_cols)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unplaced", "turn", "role", "text"))
    )
    turns = F.transform(sorted_turns, lambda turn: turn.dropFields("unplaced", "turn"))
    conversations = df.groupBy("chat").agg(
        F.col("chat").try_cast("bigint").alias("conv_id"), turns.alias("turns")
    )
    with_group = conversations.join(
        shuffled(materialize(_assign_prefix_groups(df, settings.group_bytes))),
        "chat",
        "left",
    )
    ungrouped = with_group.filter(F.isnull("group"))
    grouped = with_group.filter(F.isnotnull("group"))
    # Sorting by turns puts conversations in the depth-first order of their tree.
    grouped = grouped.repartition("group").sortWithinPartitions(
        "group", "turns", "conv_id"
    )
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    arrow_schema = ddl_to_arrow_schema(TREE_SCHEMA)

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = (
            chat
            for block in split_into_blocks(batches, "turns", _TURNS_PER_BLOCK)
            for chat in block.to_pylist()
        )
        trees = _build_prefix_trees(
            chats, ChatTemplate(broadcast_vocab.value), settings
        )
        return _to_record_batches(
            ((tree, len(tree["token_ids"])) for tree in trees), arrow_schema
        )

    return grouped.union(ungrouped).drop("chat").mapInArrow(build_trees, TREE_SCHEMA)


def read_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation from the tokens its last turn attends to, in ``CONVERSATION_SCHEMA``.

    ``formatted`` is the decoded template, ``turns`` holds the parsed roles and texts, and ``loss_text`` is the
    unescaped text of all tokens with a nonzero loss weight.
    """
    broadcast_vocab = trees.sparkSession.sparkContext.broadcast(vocabulary)
    arrow_schema = ddl_to_arrow_schema(CONVERSATION_SCHEMA)

    def decode_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = ChatTemplate(broadcast_vocab.value)
        rows = (tree for batch in batches for tree in batch.to_struct_array())
        chats = (
            chat for tree in rows for chat in _decode_conversations(tree, template)
        )
        return _to_record_batches(
            ((chat, chat["n_tokens"]) for chat in chats), arrow_schema
        )

    return trees.select(
        "token_ids", "loss_weights", "turns", "conversations"
    ).mapInArrow(decode_trees, CONVERSATION_SCHEMA)


def _assign_prefix_groups(df: DataFrame, group_bytes: int) -> DataFrame:
    """Assign a ``group`` to each ``chat`` that shares its first turn, comparing turns by hash only.

    A group normally contains all conversations with the same first turn. When a prefix has too much data for one
    group, its conversations are hash-bucketed by their next turn, which keeps smaller subtrees together.
    """
    turn_size = (F.octet_length("text") + _TURN_BYTES).alias("size")
    hashed_turns = df.select(
        "chat", "unplaced", "turn", F.xxhash64("role", "text").alias("said"), turn_size
    )
    chat_window = Window.partitionBy("chat")
    ordered_window = chat_window.orderBy("unplaced", "turn", "said")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = hashed_turns.withColumn(
        "depth", F.row_number().over(ordered_window)
    ).select(
        "chat",
        "depth",
        F.bit_xor(F.xxhash64("depth", "said")).over(cumulative_window).alias("prefix"),
        F.coalesce(F.lead("said").over(ordered_window), F.xxhash64("chat")).alias(
            "branch"
        ),
        F.sum("size").over(chat_window).alias("weight"),
    )
    prefixes = materialize(prefixes)
    n_buckets = F.ceil(F.sum("weight") / group_bytes).alias("lanes")
    prefix_stats = prefixes.groupBy("prefix", "depth").agg(
        n_buckets, F.count("*").alias("n")
    )
    split_points = materialize(
        prefix_stats.filter("n > 1 AND (depth = 1 OR lanes > 1)").drop("depth")
    )
    bucket_id = F.xxhash64("prefix", F.pmod("branch", "lanes"))
    matched_prefixes = lookup_join(prefixes, split_points, "prefix", row_counts="n")
    return matched_prefixes.groupBy("chat").agg(
        F.max_by(bucket_id, "depth").alias("group")
    )


class _PrefixTree:
    """A prefix tree built in depth-first order: each conversation branches off the previous conversation's path."""

    def __init__(self):
        self.tokens = []
        self.positions = []
        self.turns = []
        self.conversations = []
        self._path = []
        self._trained = []
        self._visits = []

    def add(
        self, conv_id: int, encoded_turns: list[tuple[list[int], range]], n_shared: int
    ) -> None:
        del self._path[n_shared:]
        for tokens, loss_span in encoded_turns[n_shared:]:
            start, ancestors = len(self.tokens), (
                _get_attention_spans(self.turns[self._path[-1]]) if self._path else []
            )
            position = sum(span["end"] - span["start"] for span in ancestors)
            self._path.append(len(self.turns))
            self.turns.append(
                {"start": start, "end": start + len(tokens), "ancestors": ancestors}
            )
            self.tokens += tokens
            self.positions.append(
                np.arange(position, position + len(tokens), dtype=np.int32)
            )
            self._trained.append(slice(start + loss_span.start, start + loss_span.stop))
            self._visits.append(0)
        for turn_index in self._path:
            self._visits[turn_index] += 1
        self.conversations.append({"conv_id": conv_id, "last_turn": self._path[-1]})

    def as_row(self) -> dict:
        weights = np.zeros(len(self.tokens), np.int32)
        for loss_span, n_conversations in zip(self._trained, self._visits):
            weights[loss_span] = n_conversations
        return {
            "token_ids": np.array(self.tokens, np.int32),
            "position_ids": np.concatenate(self.positions),
            "loss_weights": weights,
            "turns": self.turns,
            "conversations": self.conversations,
        }


def _build_prefix_trees(
    chats: Iterable[dict], template: ChatTemplate, settings: TreeSettings
) -> Iterator[dict]:
    tree, prev_group, prev_turns, encoded_turns = _PrefixTree(), None, [], []
    for chat in chats:
        turns = chat["turns"]
        mismatch_depths = (
            depth
            for depth, (turn, prev_turn) in enumerate(zip(turns, prev_turns))
            if turn != prev_turn
        )
        n_shared = next(mismatch_depths, min(len(turns), len(prev_turns)))
        del encoded_turns[n_shared:]
        for turn in turns[n_shared:]:
            tokens, text_span = template.encode_turn(turn["role"], turn["text"])
            loss_span = range(
                text_span.start, text_span.stop + settings.train_end_marker
            )
            encoded_turns.append(
                (
                    tokens,
                    loss_span if turn["role"] in settings.trained_roles else range(0),
                )
            )

        n_new_tokens = sum(len(tokens) for tokens, _ in encoded_turns[n_shared:])
        fits = (
            not n_new_tokens or len(tree.tokens) + n_new_tokens <= settings.max_tokens
        )
        if tree.tokens and not (n_shared and fits and chat["group"] == prev_group):
            yield tree.as_row()
            tree, n_shared = _PrefixTree(), 0
        tree.add(chat["conv_id"], encoded_turns, n_shared)
        prev_group, prev_turns = chat["group"], turns
    if tree.tokens:
        yield tree.as_row()


def _get_attention_spans(turn: dict) -> list[dict]:
    """Return the token spans of a turn and its ancestors. A first child adjoins its parent, so their spans merge."""
    ancestors = turn["ancestors"]
    if ancestors and ancestors[-1]["end"] == turn["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": turn["end"]}]
    return [*ancestors, {"start": turn["start"], "end": turn["end"]}]


def _decode_conversations(
    tree: pa.StructScalar, template: ChatTemplate
) -> Iterator[dict]:
    all_tokens, weights = (
        tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
    )
    for conversation in tree["conversations"].as_py():
        spans = _get_attention_spans(tree["turns"][conversation["last_turn"]].as_py())
        indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        tokens = all_tokens[indices].tolist()
        loss_spans = np.flatnonzero(
            np.diff(weights[indices] > 0, prepend=False, append=False)
        ).reshape(-1, 2)
        formatted = template.decode(tokens)
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": formatted,
            "turns": parse(formatted),
            "loss_text": "".join(
                unescape(template.decode(tokens[start:end]))
                for start, end in loss_spans
            ),
            "n_tokens": len(tokens),
        }


def _to_record_batches(
    rows_with_counts: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_tokens = [], 0
    for row, n_tokens in rows_with_counts:
        buffer.append(row)
        n_buffered_tokens += n_tokens
        if n_buffered_tokens >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_buffered_tokens = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
