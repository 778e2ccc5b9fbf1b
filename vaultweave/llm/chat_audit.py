"""Digests for validating conversations stored in prefix trees against their source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.blocks import map_to_rows

DIGESTS_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, misplaced_tokens long"
)
_SUM_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "misplaced_tokens",
)


def digest_conversations(unpacked: DataFrame) -> DataFrame:
    """The rows of ``DIGESTS``, from the parts that :func:`~vaultweave.llm.chat_trees.unpack_conversations` gives.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and ``loss_sha256`` the text under
    the loss mask. A digest cannot be split, so a conversation's parts stream through one task, a batch at a time.
    All tokens of a part are misplaced unless it attends to just as many earlier ones as the parts before it have.
    """
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    size_columns = {
        "n_turns": F.size("turns"),
        "loss_chars": F.length("loss_text"),
        "formatted_chars": F.length("formatted"),
    }
    parts = unpacked.withColumns(
        {**size_columns, "turns": F.array_join(lines, "")}
    ).drop("formatted")
    return map_to_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _compute_digests,
        DIGESTS_SCHEMA,
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        totals = Counter()
        for part in parts:
            if part["earlier_tokens"] != totals["n_tokens"]:
                part["misplaced_tokens"] = part["n_tokens"]
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss_text"].encode())
            totals.update({name: part[name] for name in _SUM_COLUMNS})
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }
