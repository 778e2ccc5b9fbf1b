"""Pack conversations with a common prefix into prefix trees, so that shared turns are trained on only once.

Each tree is one training sequence whose nodes are turns in depth-first order. Every token keeps its position from
its own conversation and attends only to its own node and that node's ancestors.

Sorting conversations by their turns makes those with a common prefix adjacent and yields depth-first order. The
sort uses range partitioning, so even a prefix shared by a third of all conversations is spread over many tasks, and
no tree exceeds its budget. Conversations with very many turns are split into parts that are packed separately. Each
part after the first gets its own tree, which continues the position ids of the earlier parts and attends to them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultweave.columns import column
from vaultweave.llm import chat_template
from vaultweave.llm.blocks import map_to_rows
from vaultweave.llm.documents import materialize_and_release_shuffles
from vaultweave.llm.pieces import PieceTokenizer
from vaultweave.llm.vocabulary import Vocabulary
from vaultweave.operators.skew import skew_safe_join
from vaultweave.operators.timeline import RunningCount, Timeline

TREES_SCHEMA = (
    "token_ids array<int>, position_ids array<long>, loss_weights array<int>, "
    "nodes array<struct<start int, end int, ancestors array<struct<start long, end long>>>>, "
    "conversations array<struct<conv_id long, part long, last_node int>>"
)
UNPACKED_SCHEMA = (
    "conv_id long, part long, formatted string, turns array<struct<role string, text string>>, loss_text string, "
    "n_tokens long, misplaced_tokens long, earlier_tokens long"
)

# Number of conversations to encode per batch.
_BATCH_SIZE = 256

# A Turn is (role, text); a PartId is (conversation id, part number).
Turn = tuple[str, str]
PartId = tuple[int | None, int]


@dataclass(frozen=True)
class TreeOptions:
    """Size limits and loss masking options for prefix trees.

    A tree holds up to ``max_conversations`` and ``max_tokens``; a longer conversation gets its own tree.
    Conversations are split into parts of ``max_turns`` turns, which does not affect tokens, positions or attention.
    The loss mask covers assistant text and, with ``learn_to_stop``, the assistant's end-of-turn marker.
    """

    max_tokens: int = 8192
    max_conversations: int = 1024
    max_turns: int = 1024
    learn_to_stop: bool = False


def pack_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    options: TreeOptions = TreeOptions(),
    conv_id_col: str = "conv_id",
) -> DataFrame:
    """Build prefix trees from a DataFrame with one row per conversation ``turn``, with its ``role`` and ``text``.

    ``loss_weights`` is the number of conversations sharing a token, or 0 outside the loss mask. Each entry in
    ``nodes`` covers the token range ``[start, end)``, and ``ancestors`` lists the other intervals those tokens
    attend to. Each entry in ``conversations`` records its ``part`` and the node of its last turn.

    For parts after the first, ``ancestors`` starts at a negative offset: ``[-n, 0)`` refers to the ``n`` tokens of
    the conversation's earlier parts, in order. The training code must supply these as context.

    Null roles and texts are treated as empty strings. Every row is a turn, including duplicates. Null turn numbers
    sort last, and ties are broken by role and text. Rows with a null id form one conversation. Text is never
    truncated. Other columns are ignored, and empty input produces no trees.
    """
    parts = _build_parts_with_offsets(turns, conv_id_col, options.max_turns, vocabulary)
    keyed_parts = parts.withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn))
    )
    sort_keys = ("part", "path", "conv_id")
    sorted_parts = (
        keyed_parts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return _build_trees(
            _TurnTokenizer(vocabulary).encode_conversations(
                batches, options.learn_to_stop
            ),
            options,
        )

    return map_to_rows(sorted_parts, pack, TREES_SCHEMA)


def unpack_conversations(trees: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation part from the tokens its last turn attends to, as ``UNPACKED_SCHEMA`` rows.

    ``loss_text`` is the unescaped text covered by the loss mask. ``earlier_tokens`` is the number of attended tokens
    from earlier parts. ``misplaced_tokens`` counts tokens whose position id differs from ``earlier_tokens`` plus
    their index in the part, and is 0 for a valid tree.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = _TurnTokenizer(vocabulary)
        return (
            row
            for batch in batches
            for tree in batch.to_struct_array()
            for row in _unpack_tree(tree, tokenizer)
        )

    return map_to_rows(
        trees.select(*StructType.fromDDL(TREES_SCHEMA).names), unpack, UNPACKED_SCHEMA
    )


def _build_parts_with_offsets(
    turns: DataFrame, conv_id_col: str, max_turns: int, vocabulary: Vocabulary
) -> DataFrame:
    """Split conversations into parts and add ``earlier_tokens``, tokenizing only multi-part conversations."""
    turns_df = turns.select(
        column(conv_id_col).cast("long").alias("conv_id"), "turn", "role", "text"
    )
    parts = _split_conversations(turns_df, max_turns)
    multipart_ids = materialize_and_release_shuffles(
        turns_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > max_turns)
        .drop("count")
    )
    if multipart_ids.isEmpty():
        return parts.withColumn("earlier_tokens", F.lit(0))

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for row, nodes in _TurnTokenizer(vocabulary).encode_conversations(
            batches, learn_to_stop=False
        ):
            yield {
                "conv_id": row["conv_id"],
                "part": row["part"],
                "tokens": sum(len(node.token_ids) for node in nodes),
            }

    multipart_df = _split_conversations(
        skew_safe_join(turns_df, multipart_ids, "conv_id", "inner"), max_turns
    )
    token_counts = map_to_rows(
        multipart_df, count_tokens, "conv_id long, part long, tokens long"
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = materialize_and_release_shuffles(
        token_counts.select(
            "conv_id",
            "part",
            F.sum("tokens").over(preceding_window).alias("earlier_tokens"),
        )
    )
    return skew_safe_join(parts, offsets, ["conv_id", "part"]).fillna(
        {"earlier_tokens": 0}
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``turns`` as an ordered array of (role, text) structs."""
    sort_keys = {
        "unnumbered": F.isnull("turn"),
        "turn": F.col("turn"),
        "said": F.struct(
            *(
                F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                for name in ("role", "text")
            )
        ),
        "copy": F.monotonically_increasing_id(),
    }
    keyed_df = turns.select("conv_id", *sort_keys.values()).toDF("conv_id", *sort_keys)
    numbered_df = (
        Timeline.of(keyed_df, "conv_id", list(sort_keys))
        .with_columns(number=RunningCount(F.lit(True)))
        .rows
    )
    parts = numbered_df.groupBy(
        "conv_id", F.floor((F.col("number") - 1) / max_turns).alias("part")
    )
    return parts.agg(
        F.sort_array(F.collect_list(F.struct("number", "said")))["said"].alias("turns")
    )


@dataclass
class _Node:
    """A tokenized turn. Its position and conversation count (``users``) are set when it is added to a tree."""

    turn: Turn
    token_ids: np.ndarray
    in_loss: np.ndarray
    number: int = 0
    start: int = 0
    ancestors: tuple[tuple[int, int], ...] = ()
    users: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.token_ids)

    def lineage(self) -> tuple[tuple[int, int], ...]:
        """Return the token intervals of this node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return (*self.ancestors[:-1], (self.ancestors[-1][0], self.end))
        return (*self.ancestors, (self.start, self.end))

    def position_ids(self) -> np.ndarray:
        return sum(end - start for start, end in self.ancestors) + np.arange(
            len(self.token_ids), dtype=np.int64
        )


class _Tree:
    """A prefix tree built from sorted conversations, so each can only branch off the previous one's path."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.path: list[_Node] = []
        self.conversations: list[tuple[int | None, int, int]] = []

    def takes(self, turns: list[_Node], options: TreeOptions) -> bool:
        """Return whether ``turns`` shares a prefix with the current path and fits within the size limits.

        Parts after the first never share a tree, because identical turns with different prefixes are distinct nodes.
        """
        if self.nodes[0].ancestors or turns[0].ancestors:
            return False
        prefix_length = self._shared(turns)
        new_tokens = sum(len(node.token_ids) for node in turns[prefix_length:])
        can_merge = prefix_length > 0 and (
            new_tokens == 0 or self.nodes[-1].end + new_tokens <= options.max_tokens
        )
        return can_merge and len(self.conversations) < options.max_conversations

    def add(self, part_id: PartId, turns: list[_Node]) -> None:
        del self.path[self._shared(turns) :]
        for node in turns[len(self.path) :]:
            if self.path:
                node.number, node.start, node.ancestors = (
                    len(self.nodes),
                    self.nodes[-1].end,
                    self.path[-1].lineage(),
                )
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.users += 1
        self.conversations.append((*part_id, self.path[-1].number))

    def row(self) -> dict:
        return {
            "token_ids": np.concatenate([node.token_ids for node in self.nodes]),
            "position_ids": np.concatenate(
                [node.position_ids() for node in self.nodes]
            ),
            "loss_weights": np.concatenate(
                [node.in_loss * np.int32(node.users) for node in self.nodes]
            ),
            "nodes": [(node.start, node.end, node.ancestors) for node in self.nodes],
            "conversations": self.conversations,
        }

    def _shared(self, turns: list[_Node]) -> int:
        pairs = enumerate(zip(self.path, turns, strict=False))
        return next(
            (i for i, (existing, new) in pairs if existing.turn != new.turn),
            min(len(self.path), len(turns)),
        )


class _TurnTokenizer:
    """Tokenizes each segment of a turn separately, so that no token crosses a marker or loss mask boundary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pieces = PieceTokenizer(vocabulary, show_controls=True)
        self._controls = {
            marker: np.array([token_id], np.int32)
            for marker, token_id in vocabulary.control_ids.items()
            if marker in chat_template.MARKERS
        }

    def encode_conversations(
        self, batches: Iterable[pa.RecordBatch], learn_to_stop: bool
    ) -> Iterator[tuple[dict, list[_Node]]]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                rows = batch.slice(start, _BATCH_SIZE).to_pylist()
                turns_by_row = [
                    [(turn["role"], turn["text"]) for turn in row["turns"]]
                    for row in rows
                ]
                segments = {
                    turn: chat_template.format_turn_segments(*turn)
                    for turns in turns_by_row
                    for turn in turns
                }
                ids_by_segment = self._encode(
                    {chat_template.BEGIN}.union(*segments.values())
                )
                for row, turns in zip(rows, turns_by_row, strict=True):
                    encoded_turns = [
                        [ids_by_segment[segment] for segment in segments[turn]]
                        for turn in turns
                    ]
                    if row["part"] == 0:
                        encoded_turns[0].insert(0, ids_by_segment[chat_template.BEGIN])
                    nodes = [
                        _make_node(*turn, learn_to_stop)
                        for turn in zip(turns, encoded_turns, strict=True)
                    ]
                    yield row, nodes

    def decode(self, sequences: list[np.ndarray]) -> list[str]:
        return self._pieces.decode(
            pa.array(sequences, pa.list_(pa.int32())), mark_start=False
        ).to_pylist()

    def _encode(self, segments: Iterable[str]) -> dict[str, np.ndarray]:
        texts = list(segments)
        encoded = self._pieces.encode(pa.array(texts, pa.string()), mark_start=False)
        return (
            dict(zip(texts, encoded.to_numpy(zero_copy_only=False), strict=True))
            | self._controls
        )


def _make_node(turn: Turn, segments: list[np.ndarray], learn_to_stop: bool) -> _Node:
    is_assistant = turn[0] == chat_template.ASSISTANT
    loss_mask = [
        *[False] * (len(segments) - 2),
        is_assistant,
        is_assistant and learn_to_stop,
    ]
    return _Node(
        turn,
        np.concatenate(segments),
        np.repeat(loss_mask, [len(segment) for segment in segments]),
    )


def _build_trees(
    conversations: Iterable[tuple[dict, list[_Node]]], options: TreeOptions
) -> Iterator[dict]:
    tree = _Tree()
    for row, turns in conversations:
        if row["part"] > 0:
            turns[0].ancestors = ((-row["earlier_tokens"], 0),)
        if tree.nodes and not tree.takes(turns, options):
            yield tree.row()
            tree = _Tree()
        tree.add((row["conv_id"], row["part"]), turns)
    if tree.nodes:
        yield tree.row()


def _unpack_tree(tree: pa.StructScalar, tokenizer: _TurnTokenizer) -> Iterator[dict]:
    ids, positions, weights = (
        tree[name].values.to_numpy()
        for name in ("token_ids", "position_ids", "loss_weights")
    )
    nodes = tree["nodes"].as_py()
    for conversation in tree["conversations"].as_py():
        last_node = nodes[conversation["last_node"]]
        intervals = (*last_node["ancestors"], last_node)
        earlier_tokens = -min(intervals[0]["start"], 0)
        indices = np.concatenate(
            [
                np.arange(max(interval["start"], 0), interval["end"])
                for interval in intervals
            ]
        )
        mask_edges = np.flatnonzero(np.diff(weights[indices] > 0, prepend=False))
        formatted, *replies = tokenizer.decode(
            [ids[indices], *np.split(ids[indices], mask_edges)[1::2]]
        )
        yield {
            "conv_id": conversation["conv_id"],
            "part": conversation["part"],
            "formatted": formatted,
            "turns": chat_template.parse(formatted),
            "loss_text": "".join(map(chat_template.unescape, replies)),
            "n_tokens": len(indices),
            "misplaced_tokens": np.count_nonzero(
                positions[indices] != earlier_tokens + np.arange(len(indices))
            ),
            "earlier_tokens": earlier_tokens,
        }
