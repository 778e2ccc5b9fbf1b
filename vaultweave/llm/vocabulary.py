"""The pieces and scores of a pretrained SentencePiece model."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece conventions: the whitespace marker, the penalty for an unknown character relative to the
# lowest-scoring piece, and the text that an unknown token decodes to.
SPACE_MARK = "\u2581"
UNKNOWN_PENALTY = 10
UNKNOWN_TEXT = " \u2047 "


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary. ``pieces`` maps each piece, with ``SPACE_MARK`` as a space, to its id and score.

    ``by_merges`` is true if the scores are BPE merge priorities rather than unigram log probabilities. ``byte_ids``
    holds the ids of the 256 byte-fallback tokens, or is empty if the model has none.
    """

    pieces: Mapping[str, tuple[int, float]]
    by_merges: bool = False
    unknown_id: int = 0
    byte_ids: tuple[int, ...] = ()
    control_ids: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(re.search("[^ ] ", piece) for piece in self.pieces):
            raise ValueError(
                "the vocabulary has pieces that reach from one word into the next"
            )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors do not need the file."""
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        pieces, byte_ids, control_ids = {}, {}, {}
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                byte_ids[int(piece.strip("<>"), 16)] = token_id
            elif model.is_control(token_id):
                control_ids[piece] = token_id
            elif not model.is_unknown(token_id) and not model.is_unused(token_id):
                pieces[piece.replace(SPACE_MARK, " ")] = (
                    token_id,
                    model.get_score(token_id),
                )
        ordered_byte_ids = tuple(token_id for _, token_id in sorted(byte_ids.items()))
        return cls(
            pieces,
            not _is_unigram(model),
            model.unk_id(),
            ordered_byte_ids,
            control_ids,
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
