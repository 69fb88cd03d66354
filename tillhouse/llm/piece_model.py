"""Load and validate SentencePiece model files."""

from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

WORD_MARK = "▁"


class PieceModel(NamedTuple):
    """A parsed SentencePiece model.

    ``pieces`` maps each normal piece's text, with word boundary markers replaced by spaces, to its id. ``scores`` is
    indexed by id.
    """

    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    unknown_text: str
    is_bpe: bool
    adds_space: bool
    squeezes_spaces: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a unigram or BPE model that has byte fallback and maps no characters, and refuse any other."""
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec

    def get_pieces(piece_type: int) -> dict[str, int]:
        return {
            piece.piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == piece_type
        }

    pieces = {
        text.replace(WORD_MARK, " "): piece_id
        for text, piece_id in get_pieces(piece_types.NORMAL).items()
    }
    requirements = {
        "be unigram or BPE": trainer.model_type
        in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "have byte fallback": trainer.byte_fallback,
        "map no characters": not normalizer.precompiled_charsmap,
        "mark the start of words": normalizer.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "know every character of its pieces": set("".join(pieces)) <= pieces.keys(),
        "have no user-defined or unused pieces": not get_pieces(
            piece_types.USER_DEFINED
        )
        and not get_pieces(piece_types.UNUSED),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must {' and '.join(unmet)}")
    return PieceModel(
        pieces=pieces,
        scores=np.array([piece.score for piece in model.pieces]),
        byte_ids=np.array(
            [piece_id for _, piece_id in sorted(get_pieces(piece_types.BYTE).items())],
            np.int32,
        ),
        unknown_id=min(get_pieces(piece_types.UNKNOWN).values()),
        unknown_text=trainer.unk_surface,
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        adds_space=normalizer.add_dummy_prefix,
        squeezes_spaces=normalizer.remove_extra_whitespaces,
    )
