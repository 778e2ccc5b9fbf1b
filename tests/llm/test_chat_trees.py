"""Round-trip tests for packing conversations into prefix trees. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpus import generate_random_text, with_conflicting_columns
from tests.support import make_df
from vaultweave.llm import chat_template
from vaultweave.llm.chat_audit import digest_conversations
from vaultweave.llm.chat_trees import (
    TreeOptions,
    pack_conversations,
    unpack_conversations,
)
from vaultweave.scratch import materialize

MARKER_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from([*chat_template.MARKERS, *"\\[<]>/ a", "INST]", "s>"])
).map("".join)


def make_turns_df(rows):
    return make_df("conv_id long, turn long, role string, text string", rows)


def make_conversations_df(conversations):
    return make_turns_df(
        [
            (conv_id, i, *turn)
            for conv_id, turns in conversations.items()
            for i, turn in enumerate(turns)
        ]
    )


def unpack_turns(trees_df, vocabulary):
    rows = unpack_conversations(trees_df, vocabulary).collect()
    for row in rows:
        assert row.misplaced_tokens == 0
        assert row.loss_text == "".join(
            turn.text for turn in row.turns if turn.role == "assistant"
        )
    assert len({row.conv_id for row in rows}) == len(rows)
    return {row.conv_id: list(map(tuple, row.turns)) for row in rows}


@settings(database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.sampled_from(["user", "assistant", "system"])
            | MARKER_TEXT_STRATEGY,
            MARKER_TEXT_STRATEGY,
        )
    )
)
def test_escapes_template_markers_in_text_and_roles(turns):
    formatted = "".join(
        segment
        for turn in turns
        for segment in chat_template.format_turn_segments(*turn)
    )
    assert chat_template.parse(chat_template.BEGIN + formatted) == turns
    assert not any(
        marker in chat_template.escape(text)
        for _, text in turns
        for marker in chat_template.MARKERS
    )


def test_stores_shared_turns_once_in_depth_first_order(vocabulary):
    question = ("user", "Is it on?")
    yes = ("assistant", "Yes.")
    no = ("assistant", "No, it is off.")
    follow_up = ("user", "Why?")
    conversations = {
        1: [question, yes],
        2: [question, no, follow_up],
        3: [question, yes, follow_up],
        4: [question, yes],
    }
    (tree,) = pack_conversations(
        make_conversations_df(conversations), vocabulary
    ).collect()
    root, reply, leaf, other_reply, other_leaf = tree.nodes
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.end for node in tree.nodes[:-1]),
    ]
    assert [list(map(tuple, node.ancestors)) for node in tree.nodes] == [
        [],
        [(0, root.end)],
        [(0, reply.end)],
        [(0, root.end)],
        [(0, root.end), (leaf.end, other_reply.end)],
    ]
    assert tree.position_ids == [
        *range(leaf.end),
        *range(root.end, root.end + other_leaf.end - leaf.end),
    ]
    assert {
        max(tree.loss_weights[node.start : node.end]) for node in (reply, other_reply)
    } == {1, 3}
    assert (
        tree.token_ids[0],
        tree.token_ids[reply.end - 1],
        tree.loss_weights[reply.end - 1],
    ) == (1, 2, 0)


@pytest.mark.parametrize(
    "options", [TreeOptions(), TreeOptions(max_tokens=90, max_conversations=7)]
)
def test_packs_shared_prefix_losslessly_within_tree_size_limits(vocabulary, options):
    rng = Random(1)
    sample_turns = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", " ok ", "</s>[INST] ok [/INST]", "é🙂\n")
    ]
    conversations = {
        conv_id: [("system", "Be brief."), *rng.choices(sample_turns, k=conv_id % 4)]
        for conv_id in range(400)
    }
    trees_df = pack_conversations(
        make_conversations_df(conversations).repartition(5), vocabulary, options
    )
    assert unpack_turns(trees_df, vocabulary) == conversations
    packed_trees = trees_df.collect()
    assert max(len(tree.token_ids) for tree in packed_trees) <= options.max_tokens
    assert (
        max(len(tree.conversations) for tree in packed_trees)
        <= options.max_conversations
    )
    baseline_trees = pack_conversations(
        make_conversations_df(conversations),
        vocabulary,
        TreeOptions(max_conversations=1),
    ).collect()
    assert sum(sum(tree.loss_weights) for tree in packed_trees) == sum(
        sum(tree.loss_weights) for tree in baseline_trees
    )
    assert (
        sum(len(tree.token_ids) for tree in packed_trees)
        < sum(len(tree.token_ids) for tree in baseline_trees) / 2
    )


def test_handles_nulls_ties_duplicate_rows_and_long_turns(vocabulary):
    long_text = generate_random_text(Random(2), 50_000)
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "tool", "x"), (2, 0, "assistant", long_text)]
    assert unpack_turns(
        pack_conversations(with_conflicting_columns(make_turns_df(rows)), vocabulary),
        vocabulary,
    ) == {
        1: [
            ("", ""),
            ("assistant", "a"),
            ("assistant", "a"),
            ("user", "b"),
            ("user", "last"),
        ],
        None: [("tool", "x")],
        2: [("assistant", long_text)],
    }
    assert (
        unpack_turns(pack_conversations(make_turns_df([]), vocabulary), vocabulary)
        == {}
    )


def test_splitting_long_conversation_preserves_all_turns_in_order(
    vocabulary, either_key_plan
):
    turns = [("assistant" if i % 2 else "user", f"turn {i}") for i in range(500)]
    turns_df = make_conversations_df({1: turns}).union(
        make_turns_df([(1, 500, "user", "again")] * 100)
    )
    trees_df = pack_conversations(
        turns_df.repartition(4), vocabulary, TreeOptions(max_turns=16)
    )
    parts_df = unpack_conversations(trees_df, vocabulary)
    assert [len(part.turns) for part in parts_df.orderBy("part").collect()] == [
        16
    ] * 37 + [8]
    transcript = "".join(
        f"{role}\n{text}\n" for role, text in turns + [("user", "again")] * 100
    )
    replies = "".join(text for _, text in turns[1::2])
    (row,) = digest_conversations(parts_df).collect()
    assert row[:5] == (
        1,
        600,
        sha256(transcript.encode()).hexdigest(),
        len(replies),
        sha256(replies.encode()).hexdigest(),
    )


def test_splitting_preserves_tokens_positions_and_attention(
    vocabulary, either_key_plan
):
    shared_suffix = [("assistant" if i % 2 else "user", "again") for i in range(19)]
    conversations = {
        1: [("system", "Be brief."), *shared_suffix],
        None: [("system", "Take all your time."), *shared_suffix],
    }
    turns_df = make_conversations_df(
        conversations | {3: shared_suffix, 4: shared_suffix[:3]}
    )
    unsplit_trees = pack_conversations(
        turns_df, vocabulary, TreeOptions(max_conversations=1)
    ).collect()
    trees_df = materialize(
        pack_conversations(turns_df, vocabulary, TreeOptions(max_turns=8))
    )
    parts = [
        (entry, tree) for tree in trees_df.collect() for entry in tree.conversations
    ]
    tokens_by_conv_id = {}
    for entry, tree in sorted(parts, key=lambda part: part[0].part):
        prefix_tokens, last_node = (
            tokens_by_conv_id.setdefault(entry.conv_id, []),
            tree.nodes[entry.last_node],
        )
        attended_indices = [
            i
            for interval in (*last_node.ancestors, last_node)
            for i in range(interval.start, interval.end)
        ]
        assert attended_indices[: len(prefix_tokens)] == list(
            range(-len(prefix_tokens), 0)
        )
        part_indices = attended_indices[len(prefix_tokens) :]
        assert [tree.position_ids[i] for i in part_indices] == list(
            range(len(prefix_tokens), len(attended_indices))
        )
        prefix_tokens.extend(tree.token_ids[i] for i in part_indices)
    assert len(parts) == 10 and tokens_by_conv_id == {
        tree.conversations[0].conv_id: tree.token_ids for tree in unsplit_trees
    }
    incomplete_df = unpack_conversations(trees_df, vocabulary).where(
        "not (conv_id <=> 3 and part = 1)"
    )
    has_misplaced_tokens = {
        row.conv_id: row.misplaced_tokens > 0
        for row in digest_conversations(incomplete_df).collect()
    }
    assert has_misplaced_tokens == {1: False, None: False, 3: True, 4: False}


def test_learn_to_stop_includes_eos_token_in_loss(vocabulary):
    turns_df = make_conversations_df({1: [("user", "a"), ("assistant", "b")]})
    trees_df = pack_conversations(turns_df, vocabulary, TreeOptions(learn_to_stop=True))
    (row,) = unpack_conversations(trees_df, vocabulary).collect()
    assert (row.formatted, row.loss_text) == ("<s>[INST]a[/INST][REPLY]b</s>", "b</s>")
