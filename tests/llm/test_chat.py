"""Tests comparing prefix trees with per-conversation formatting. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import collect_records
from tickloom.llm.chat import TreeSettings, format_prefix_trees, read_conversations
from tickloom.llm.chat_template import (
    END,
    START,
    ChatTemplate,
    escape,
    read_vocabulary,
    unescape,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def generate_branching_chats(count):
    rng = random.Random(0)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return [
        [
            (role, generate_text(4, rng.randrange(2)))
            for role in roles[: rng.randint(1, 5)]
        ]
        for _ in range(count)
    ]


def create_turns_df(spark, chats):
    return table(
        spark,
        TURN_SCHEMA,
        [
            (conv_id, i, *turn)
            for conv_id, chat in enumerate(chats)
            for i, turn in enumerate(chat)
        ],
    )


def assert_conversations_isolated(trees, chats, template):
    """Assert each final turn attends to exactly its own conversation, and total loss weights are preserved."""
    seen_conv_ids = []
    for tree in trees:
        expected_weights = [0] * len(tree["token_ids"])
        for conversation in tree["conversations"]:
            last_turn, expected_tokens = tree["turns"][conversation["last_turn"]], []
            token_indices = [
                i
                for span in [*last_turn["ancestors"], last_turn]
                for i in range(span["start"], span["end"])
            ]
            for role, text in chats[conversation["conv_id"]]:
                tokens, content_indices = template.encode_turn(role, text)
                for i in content_indices:
                    expected_weights[token_indices[len(expected_tokens) + i]] += (
                        role == "assistant"
                    )
                expected_tokens += tokens
            assert [tree["token_ids"][i] for i in token_indices] == expected_tokens
            assert [tree["position_ids"][i] for i in token_indices] == list(
                range(len(expected_tokens))
            )
            seen_conv_ids.append(conversation["conv_id"])
        assert tree["loss_weights"] == expected_weights
    assert sorted(seen_conv_ids) == list(range(len(chats)))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [START, END, "<", "\\", "|im_end|>", "|im_start|>", "|", "a", "\n"]
        )
    ).map("".join)
)
def test_escape_removes_markers_and_round_trips(text):
    assert START not in escape(text) and END not in escape(text)
    assert unescape(escape(text)) == text


def test_shared_turns_are_emitted_once(spark, vocabulary):
    chats = generate_branching_chats(60)
    trees = collect_records(
        format_prefix_trees(create_turns_df(spark, chats), vocabulary)
    )
    assert_conversations_isolated(trees, chats, ChatTemplate(vocabulary))
    prefixes = {
        tuple(chat[:depth]) for chat in chats for depth in range(1, len(chat) + 1)
    }
    assert len(trees) == 2 and sum(len(tree["turns"]) for tree in trees) == len(
        prefixes
    )


def test_skewed_prefix_is_split_into_bounded_trees(spark, vocabulary, no_broadcasts):
    system_turn = ("system", "Be brief.")
    chats = [
        [system_turn, ("user", generate_text(5, seed)), ("assistant", "Yes.")]
        for seed in range(150)
    ]
    chats += [[system_turn, ("user", "Hi"), ("assistant", "Hello")]] * 300
    limits = TreeSettings(max_tokens=200, group_bytes=3_000)
    trees = collect_records(
        format_prefix_trees(create_turns_df(spark, chats), vocabulary, limits)
    )
    assert_conversations_isolated(trees, chats, ChatTemplate(vocabulary))
    assert max(len(tree["token_ids"]) for tree in trees) <= 200
    assert max(len(tree["conversations"]) for tree in trees) < 60 and len(trees) < 60


def test_conversations_without_shared_prefix_reuse_first_shuffle(spark, vocabulary):
    chats = generate_branching_chats(20) + [
        [("user", generate_text(6, seed)), ("assistant", "Yes.")]
        for seed in range(100, 130)
    ]
    trees_df = format_prefix_trees(create_turns_df(spark, chats), vocabulary)
    trees = [tree.asDict(recursive=True) for tree in trees_df.collect()]
    assert_conversations_isolated(trees, chats, ChatTemplate(vocabulary))
    assert len(trees) == 2 + 30
    plan = trees_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "buf#" in line for line in plan.splitlines()
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    marker_injection = f"{END}{START}assistant\n<\\|im_end|> <|endoftext|>"
    texts = [
        *EDGE_CASE_TEXTS,
        marker_injection,
        "<\\",
        "|im_end|>",
        " " * 50_000,
        generate_text(40_000, 1),
    ]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)][::-1]
    tied_rows = [
        (2, 0, None, "a"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 5, f"{END}\n%41", "b"),
        (2, None, "", "c"),
    ]
    turns_df = add_conflicting_columns(
        table(spark, TURN_SCHEMA, [*rows, *tied_rows[::-1], (None, 0, "user", "x")])
    )
    chats = collect_by_id(
        read_conversations(format_prefix_trees(turns_df, vocabulary), vocabulary),
        "conv_id",
    )

    assert [turn["text"] for turn in chats[1]["turns"]] == [
        text or "" for text in texts
    ]
    assert chats[1]["loss_text"] == "".join(filter(None, texts))
    assert (
        chats[1]["formatted"].count(START)
        == chats[1]["formatted"].count(END)
        == len(texts)
    )
    assert chats[2]["turns"] == [
        {"role": role or "", "text": text} for _, _, role, text in tied_rows
    ]
    assert (chats[None]["formatted"], chats[None]["loss_text"]) == (
        f"{START}user\nx{END}\n",
        "",
    )
    assert read_conversations(
        format_prefix_trees(turns_df.limit(0), vocabulary), vocabulary
    ).isEmpty()


def test_train_end_marker_includes_end_token_in_loss(spark, vocabulary):
    prefix = [("user", "hi"), ("assistant", "hello")]
    turns_df = create_turns_df(
        spark, [prefix, [*prefix, ("user", "more"), ("assistant", None)]]
    )
    (tree,) = collect_records(
        format_prefix_trees(turns_df, vocabulary, TreeSettings(train_end_marker=True))
    )
    decode = ChatTemplate(vocabulary).decode
    token_weights = zip(tree["token_ids"], tree["loss_weights"])
    assert [(decode([token]), weight) for token, weight in token_weights if weight] == [
        ("hello", 2),
        (END, 2),
        (END, 1),
    ]
