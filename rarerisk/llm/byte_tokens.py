"""Token ids of a byte-level byte-pair tokenizer, given as a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# How the tokenizer cuts texts before it merges pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder`` (default: the folder that TOKENIZER_DIR names), read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves,
    the others, in order, for the characters from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """The tokenizer's ids by way of merge ranks, which is several times faster than its own library."""

    def __init__(self, description: str):
        self.library = Tokenizer.from_str(description)
        read = json.loads(description)
        split = read["pre_tokenizer"]
        if read["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("the tokenizer must be byte-level, without a normalizer or a space before the text")
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        code = byte_of_character()
        ranks = {bytes(map(code.__getitem__, t)): i for t, i in read["model"]["vocab"].items() if t not in special}
        self.ranked = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (none for null) as unsigned 32-bit numbers; special tokens in it keep their ids."""
        try:
            return self.ranked.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # its pattern cannot pass very long runs of white space
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
