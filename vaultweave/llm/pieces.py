"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

Texts are split into space-prefixed words at boundaries that no piece spans, and each task encodes each distinct word
once. Visiting the words in sorted order is a depth-first traversal of their trie, with the best path to each prefix
kept on a stack. Only the characters after the prefix shared with the previous word need to be processed.

For a unigram model, the best path has the highest total score. A BPE model's scores are merge priorities, so their
sum is meaningless. However, a piece sequence is the BPE encoding of its text if and only if every adjacent pair is
the encoding of its own text (Berglund and van der Merwe, 2023). Restricting the same search to such transitions
therefore yields the BPE ids. Each prefix has exactly one valid transition, so the search stops at the first match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.columns import column
from vaultweave.llm.blocks import (
    make_blockwise_udf,
    lengths_to_offsets,
    make_struct_array,
)
from vaultweave.llm.vocabulary import UNKNOWN_PENALTY, UNKNOWN_TEXT, Vocabulary

# Encoding a block takes over ten times its size in memory.
_BLOCK_BYTES = 2 << 20

# Per-task limits on the caches kept between blocks: word suffixes, piece pairs and bytes of encoded words.
_SUFFIX_CACHE_SIZE = 1 << 17
_PAIR_CACHE_SIZE = 1 << 20
_WORD_CACHE_BYTES = 24 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize ``docs``, adding or replacing the ``token_ids`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode to the original text, which always holds if the vocabulary has byte
    fallback. To guarantee this, the text is not normalised and a literal U+2581 is encoded as bytes rather than
    treated as a space. Empty text yields an empty array and null text yields null. Each row, including duplicates,
    is encoded independently, without truncation or a shuffle. Empty input produces empty output.
    """

    def make_encoder():
        tokenizer = PieceTokenizer(vocabulary)

        def encode_block(texts: pa.Array) -> pa.Array:
            ids = tokenizer.encode(texts)
            return make_struct_array(
                token_ids=ids,
                round_trip=pc.equal(tokenizer.decode(ids), texts).fill_null(True),
            )

        return encode_block

    encoded = make_blockwise_udf(
        make_encoder, "token_ids array<int>, round_trip boolean", _BLOCK_BYTES
    )(column(text).cast("string"))
    return docs.withColumns(
        {"token_ids": encoded["token_ids"], "round_trip": encoded["round_trip"]}
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Decode the ``token_ids`` column of ``df`` into the ``text`` column. A null array decodes to null.

    Control ids produce no text. Null and out-of-vocabulary ids decode to ``UNKNOWN_TEXT``, and invalid UTF-8 to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceTokenizer(vocabulary).decode, batches)

    return df.withColumn(text, F.arrow_udf(decode_batches, "string")(column(token_ids)))


class PieceTokenizer:
    """Encodes and decodes Arrow columns within one task. ``show_controls`` decodes control ids as their names."""

    def __init__(self, vocabulary: Vocabulary, show_controls: bool = False) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = (
            min((score for _, score in vocabulary.pieces.values()), default=0)
            - UNKNOWN_PENALTY
        )
        self._beginnings = {
            piece[:end] for piece in vocabulary.pieces for end in range(len(piece))
        }
        self._is_cut = _build_byte_split_table(vocabulary.pieces)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._steps_to = _MemoCache(self._find_steps)
        self._may_follow = _MemoCache(
            lambda left: _MemoCache(partial(self._merges_keep_apart, left))
        )
        id_to_bytes = {
            token_id: piece.encode()
            for piece, (token_id, _) in vocabulary.pieces.items()
        }
        id_to_bytes.update(
            {
                token_id: bytes([byte])
                for byte, token_id in enumerate(vocabulary.byte_ids)
            }
        )
        for name, token_id in vocabulary.control_ids.items():
            id_to_bytes[token_id] = name.encode() if show_controls else b""
        vocab_size = max([vocabulary.unknown_id, *id_to_bytes]) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, UNKNOWN_TEXT.encode()) for i in range(vocab_size)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array, mark_start: bool = True) -> pa.ListArray:
        """Encode each text as token ids. ``mark_start`` prepends a space so the first word is encoded like the rest."""
        words, word_offsets = _split_words(
            texts, " " if mark_start else "", self._is_cut
        )
        encoded = words.dictionary_encode()
        ids = self._encode_distinct(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets), ids.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray, mark_start: bool = True) -> pa.Array:
        """Decode each list of token ids to text; the inverse of :meth:`encode`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._vocabulary.unknown_id,
        )
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._spellings.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )
        prefix = " " if mark_start else ""
        byte_strings = joined.to_pylist()
        texts = [
            None if text is None else text.decode(errors="replace").removeprefix(prefix)
            for text in byte_strings
        ]
        return pa.array(texts, pa.string())

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, running the search only for those not cached from an earlier block."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(words.take(misses))]
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_ids = self._walk_trie(words.take(misses).to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, self._known_ids.type, size=len(misses))]
        )
        if ids.nbytes + self._known_words.nbytes + words.nbytes <= _WORD_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words.take(misses)]),
                ids,
            )
        if len(self._steps_to) > _SUFFIX_CACHE_SIZE:
            self._steps_to.clear()
        if sum(map(len, self._may_follow.values())) > _PAIR_CACHE_SIZE:
            self._may_follow.clear()
        return ids.take(cache_indices)

    def _walk_trie(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Run the Viterbi search over sorted words and yield the token ids of each.

        ``path[n]`` is the best segmentation of the word's first ``n`` characters: its score, its last piece, that
        piece's ids in reverse, a backpointer, and the longest suffix of those characters that a piece could extend.
        Ties go to the longer last piece.
        """
        transition_cache = self._steps_to
        can_follow = self._may_follow
        is_bpe = self._vocabulary.by_merges
        path = [(0.0, "", (), None, "")]
        prev_word = ""
        for word in words:
            prefix_length = _common_prefix_length(prev_word, word)
            del path[prefix_length + 1 :]
            for char in word[prefix_length:]:
                transitions, suffix = transition_cache[path[-1][4] + char]
                best = (-inf,)
                for piece, ids, score in transitions:
                    prev_entry = path[-len(piece)]
                    if prev_entry[0] + score > best[0] and (
                        not is_bpe or can_follow[prev_entry[1]][piece]
                    ):
                        best = (prev_entry[0] + score, piece, ids, prev_entry, suffix)
                        if is_bpe:
                            break
                path.append(best)
            reversed_ids, entry = [], path[-1]
            while entry:
                reversed_ids += entry[2]
                entry = entry[3]
            prev_word = word
            yield reversed_ids[::-1]

    def _find_steps(
        self, text: str
    ) -> tuple[list[tuple[str, tuple[int, ...], float]], str]:
        """Return the transitions at the end of ``text`` and its longest suffix that a piece could extend.

        Transitions are the pieces that ``text`` ends with, longest first, each with its reversed ids and score.
        """
        pieces = self._vocabulary.pieces
        byte_ids = self._vocabulary.byte_ids
        suffixes = [text[start:] for start in range(len(text))]
        transitions = [
            (suffix, (pieces[suffix][0],), pieces[suffix][1])
            for suffix in suffixes
            if suffix in pieces
        ]
        if (char := text[-1]) not in pieces:
            ids = (
                [byte_ids[byte] for byte in char.encode()]
                if byte_ids
                else [self._vocabulary.unknown_id]
            )
            transitions.append((char, tuple(reversed(ids)), self._unknown_score))
        return transitions, next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )

    def _merges_keep_apart(self, left: str, right: str) -> bool:
        """Check whether BPE merges on ``left + right``, by priority and then leftmost first, yield these two pieces."""
        pieces = self._vocabulary.pieces
        symbols = list(left + right)
        while True:
            candidates = (
                (a + b, index)
                for index, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False))
            )
            merges = [
                (-pieces[piece][1], index)
                for piece, index in candidates
                if piece in pieces
            ]
            if not merges:
                return symbols == ([left, right] if left else [right])
            index = min(merges)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class _MemoCache(dict):
    """Memoizes a function, computing each result on first lookup. Uses far less memory than an LRU cache."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        return self.setdefault(key, self._compute(key))


def _common_prefix_length(left: str, right: str) -> int:
    length = 0
    for left_char, right_char in zip(left, right, strict=False):
        if left_char != right_char:
            break
        length += 1
    return length


def _build_byte_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a table of safe split points: byte pairs in no piece or character, such as a letter and then a space."""
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    )
    split_table = np.ones((256, 256), bool)
    split_table[piece_bytes[:-1], piece_bytes[1:]] = split_table[:, 0x80:0xC0] = False
    return split_table


def _split_words(
    texts: pa.Array, prefix: str, split_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading spaces, and the offsets that delimit each text's words."""
    filled = texts.cast(pa.string()).fill_null("")
    prefixed = pc.if_else(
        pc.equal(filled, ""), "", pc.binary_join_element_wise(prefix, filled, "")
    )
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    data_buffer = prefixed.buffers()[2]
    text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[1:-1] = split_table[text_bytes[:-1], text_bytes[1:]]
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), data_buffer
    )
    return words, np.searchsorted(word_starts, text_offsets)
