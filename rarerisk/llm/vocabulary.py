"""A byte-pair vocabulary read from a SentencePiece model, and texts cut into independent units."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import cached_property
from itertools import count

import numpy as np
import sentencepiece

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
MODEL_FILE = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, read where the job starts, so that tasks need no copy of the file."""
    with open(path or model_path(), "rb") as file:
        return file.read()


class PieceVocabulary:
    """Pieces, merge ranks and byte fallback of a byte-pair SentencePiece model.

    Pairs merge in order of rank (the best score first), then from the left. Only models whose
    pieces never hold a space mark after another character are accepted: words are then merged
    independently of each other.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        read = self.processor
        self.size = read.get_piece_size()
        ids = range(self.size)
        self.pieces = [read.id_to_piece(i) for i in ids]
        self.normal = [i for i in ids if not (read.is_control(i) or read.is_unknown(i) or read.is_byte(i))]
        self.byte_ids = np.array([read.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        scores = np.array([read.get_score(i) for i in self.normal])
        _, ranks = np.unique(-scores, return_inverse=True)
        self.ranks = {self.pieces[i]: int(r) for i, r in zip(self.normal, ranks)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ranks) or any(self.byte_ids == read.unk_id()):
            raise ValueError("the model must have byte fallback and no piece that spans words")

    def normalize(self, text: str | None) -> str:
        """``text`` as the model sees it, with spaces marked; null counts as empty."""
        return self.processor.normalize(text) if text else ""

    @cached_property
    def symbols(self) -> np.ndarray:
        """Symbol of each code point: its piece, or ``size`` plus the code point if it has none."""
        table = np.arange(0x110000, dtype=np.int32) + self.size
        for i in self.normal:
            if len(self.pieces[i]) == 1:
                table[ord(self.pieces[i])] = i
        return table


def distinct_units(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct units of normalized ``texts``, each unit's place in that list, and each text's first unit."""
    # A factory that refers back to the dictionary would keep all units in memory until the next garbage collection.
    index: defaultdict[str, int] = defaultdict(count().__next__)
    parts, ends = [], [0]
    for text in texts:
        found = UNIT.findall(text)
        parts.append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
        ends.append(ends[-1] + len(found))
    return list(index), np.concatenate([np.zeros(0, np.int32), *parts]), np.array(ends, np.int64)


def slices(texts: list, most_chars: int = 4_000_000):
    """Consecutive runs of ``texts`` of about ``most_chars`` characters, which bound a task's memory."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= most_chars:
            yield texts[start:i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield texts[start:]
