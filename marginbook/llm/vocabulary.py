"""A SentencePiece model as the arrays that tasks need to match and spell pieces."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The pieces' bytes and log probabilities by id, and a trie of those that can match text.

    Trie node 0 is the root. ``branches[i]`` is ``parent * 256 + byte`` and leads to node ``i + 1``;
    ``piece_at`` gives each node's piece, or -1. ``adjacent[a, b]`` says whether any of those pieces
    has byte ``b`` right after byte ``a``.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_pieces: np.ndarray
    adjacent: np.ndarray
    branches: np.ndarray
    piece_at: np.ndarray


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file, by default ``DEFAULT_MODEL`` in the folder that ``TOKENIZER_DIR`` names.

    Only the application reads the file. The model must be lossless: it has byte fallback, and its
    only normalisation is a space before the text.
    """
    if model_path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"name a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR} to a folder with {DEFAULT_MODEL}"
            )
        model_path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        not all(map(model.is_byte, byte_pieces))
        or model.normalize(" Ａ  ﬁ\n") != "▁▁Ａ▁▁ﬁ\n"
    ):
        raise ValueError(
            f"{model_path} normalises text or lacks byte fallback, so decoding could not restore a text"
        )

    ids = range(model.vocab_size())
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    matchable = {
        piece: model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
        for piece in ids
        if not any(is_kind(piece) for is_kind in special)
    }
    adjacent = np.zeros((256, 256), bool)
    for pair in {
        pair for spelling in matchable.values() for pair in pairwise(spelling)
    }:
        adjacent[pair] = True
    spellings = matchable | {
        piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)
    }
    spellings[model.unk_id()] = model.decode([model.unk_id()]).encode()
    return Vocabulary(
        pa.array([spellings.get(piece, b"") for piece in ids], pa.binary()),
        _log_probabilities(
            np.array([model.get_score(piece) for piece in ids]), list(matchable)
        ),
        np.array(byte_pieces, np.int32),
        adjacent,
        *_build_trie(matchable),
    )


def _log_probabilities(stored: np.ndarray, matchable: list[int]) -> np.ndarray:
    """A unigram model stores log probabilities. A BPE model stores merge ranks, which get Zipf's law."""
    if (stored != np.rint(stored)).any():
        return stored
    ranks = np.full(len(stored), len(matchable) + 1.0)
    ranks[matchable] = 1 + np.argsort(np.argsort(-stored[matchable], kind="stable"))
    return -np.log(ranks * (1 / ranks).sum())


def _build_trie(spellings: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    branches: dict[int, int] = {}
    leaves = []
    for spelling in spellings.values():
        node = 0
        for byte in spelling:
            node = branches.setdefault(node * 256 + byte, len(branches) + 1)
        leaves.append(node)
    piece_at = np.full(len(branches) + 1, -1, np.int32)
    piece_at[leaves] = list(spellings)
    return np.array(list(branches), np.int64), piece_at
