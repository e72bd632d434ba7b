"""Subword vocabularies of existing tokenizers, read on the driver.

The files are small and of fixed size, so their content travels to the
executors with the task; executors need no access to the file itself.
"""

from __future__ import annotations

import os

SPACE_MARK = "▁"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_scores(path: str) -> list[tuple[str, float]]:
    """(piece, score) of every entry of a sentencepiece model, in id order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]


def is_byte(piece: str) -> bool:
    return len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">")


def is_control(piece: str) -> bool:
    return piece in ("<unk>", "<s>", "</s>", "<pad>")
