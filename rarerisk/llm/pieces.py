"""SentencePiece encoding and decoding by vectorised rounds of merges over flat symbol arrays."""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.llm.vocabulary import SPACE, PieceVocabulary, distinct_units, slices

# Each byte that is no UTF-8 gives one replacement character.
codecs.register_error("each byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))
NO_RANK = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes many texts at once with one vocabulary."""

    def __init__(self, model: bytes):
        self.vocabulary = vocabulary = PieceVocabulary(model)
        ids = {vocabulary.pieces[i]: i for i in vocabulary.normal}
        pairs = sorted((ids[p[:k]] << 32 | ids[p[k:]], ids[p]) for p in ids for k in range(1, len(p))
                       if p[:k] in ids and p[k:] in ids)
        self.keys, self.merged = np.array(pairs, np.int64).T.copy()
        rank = np.full(vocabulary.size, NO_RANK, np.int32)
        for piece, r in vocabulary.ranks.items():
            rank[ids[piece]] = r
        self.rank = rank[self.merged]
        # A merge may give a pair of the same or a better rank. Such ranks, and ranks that several
        # pieces share, take one merge a round; all others merge everywhere at once.
        parts = np.concatenate([self.keys >> 32, self.keys & 0xFFFFFFFF])
        shared = np.bincount(rank[vocabulary.normal], minlength=len(rank)) > 1
        self.one_by_one = shared
        self.one_by_one[rank[parts][rank[parts] >= np.tile(self.rank, 2)]] = True
        self.raw = [self._bytes(i) for i in range(vocabulary.size)]

    def _bytes(self, i: int) -> bytes:
        """What piece ``i`` decodes to."""
        read = self.vocabulary.processor
        if read.is_control(i):
            return b""
        if read.is_unknown(i):
            return " ⁇ ".encode()
        if read.is_byte(i):
            return bytes([int(self.vocabulary.pieces[i][3:5], 16)])
        return self.vocabulary.pieces[i].replace(SPACE, " ").encode()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.rank[at], NO_RANK), self.merged[at].astype(np.int32)

    def merge_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all ``units`` (not empty) in one array, and where each unit starts in it."""
        symbol = self.vocabulary.symbols[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(units), dtype=np.int32), np.fromiter(map(len, units), np.int64, len(units)))
        rank, merged = self._pairs(symbol[:-1], symbol[1:])
        rank = np.append(np.where(word[:-1] == word[1:], rank, NO_RANK), NO_RANK)
        merged = np.append(merged, 0)
        done_symbols, done_words = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            least = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(least, lengths)
            if (over := lowest == NO_RANK).any():
                done_symbols.append(symbol[over])
                done_words.append(word[over])
                symbol, word, rank, merged, lowest = (x[~over] for x in (symbol, word, rank, merged, lowest))
                if not len(word):
                    break
            at = np.flatnonzero(rank == lowest)
            first = np.diff(word[at], prepend=-1) != 0
            # In a run of overlapping pairs every second one merges, from the left.
            run_start = np.diff(at, prepend=-2) != 1
            place = np.arange(len(at))
            odd = (place - np.maximum.accumulate(np.where(run_start, place, 0))) & 1
            at = at[np.where(self.one_by_one[rank[at]], first, odd == 0)]
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            new = at - np.arange(len(at))
            symbol, word, rank, merged = (x[keep] for x in (symbol, word, rank, merged))
            changed = np.concatenate([new, new[new > 0] - 1])
            changed = changed[changed < len(symbol) - 1]
            value, piece = self._pairs(symbol[changed], symbol[changed + 1])
            rank[changed] = np.where(word[changed] == word[changed + 1], value, NO_RANK)
            merged[changed] = piece
            rank[-1] = NO_RANK
        symbols, words = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        symbols, words = self._fall_back(symbols[order], words[order])
        return symbols, np.searchsorted(words, np.arange(len(units) + 1))

    def _fall_back(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no pieces by the pieces of their UTF-8 bytes."""
        size = self.vocabulary.size
        unknown = np.flatnonzero(symbols >= size)
        if not len(unknown):
            return symbols, words
        chars = symbols[unknown] - size
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        repeats = np.ones(len(symbols), np.int64)
        repeats[unknown] = width
        raw = np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out = np.repeat(symbols, repeats)
        out[np.repeat(symbols >= size, repeats)] = self.vocabulary.byte_ids[raw]
        return out, np.repeat(words, repeats)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and where each text starts in it."""
        all_ids, all_sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in slices(texts):
            units, places, ends = distinct_units([self.vocabulary.normalize(t) for t in part])
            if not units:
                all_sizes.append(np.zeros(len(part), np.int64))
                continue
            ids, starts = self.merge_units(units)
            sizes = np.diff(starts)[places]
            all_ids.append(ids[ranges(starts[places], sizes)])
            totals = np.concatenate([[0], np.cumsum(sizes)])
            all_sizes.append(np.diff(totals[ends]))
        return np.concatenate(all_ids), np.cumsum(np.concatenate(all_sizes))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts of ids laid out as by ``encode``; bytes that are no UTF-8 become U+FFFD."""
        table = np.frombuffer(b"".join(self.raw), np.uint8)
        sizes = np.fromiter(map(len, self.raw), np.int64, len(self.raw))
        offsets = np.cumsum(sizes) - sizes
        out = []
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            part = ids[begin:end]
            text = table[ranges(offsets[part], sizes[part])].tobytes()
            marked = len(part) and self.vocabulary.pieces[part[0]].startswith(SPACE)
            out.append(text[1 if marked else 0:].decode("utf-8", "each byte"))
        return out


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... (``sizes[i]`` of them) for each i, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _lists(ids: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))


def encode_pieces(text: Column, model: bytes) -> Column:
    """Column of piece ids (array of int) of ``text``; an empty array for null or empty text."""
    held: list[PieceCodec] = []

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceCodec(model))
        return _lists(*held[0].encode(batch.to_pylist()))

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Column with the text that piece ``ids`` stand for; null ids give an empty text."""
    held: list[PieceCodec] = []

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceCodec(model))
        lengths = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(held[0].decode(batch.flatten().to_numpy(zero_copy_only=False),
                                       np.concatenate([[0], np.cumsum(lengths)])), pa.string())

    return decode(ids)


def round_trip(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``documents`` with ``pieces`` (the ids of each whole text) and ``decoded`` (the text they give back).

    Each row is encoded on its own: repeated rows and null ids stay as they are, null texts
    count as empty. Columns of these two names are replaced.
    """
    held: list[PieceCodec] = []

    # One function for both steps: as two, Spark would encode every text again to decode it.
    @F.arrow_udf("struct<pieces: array<int>, decoded: string>")
    def encode_and_decode(batch: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceCodec(model))
        ids, starts = held[0].encode(batch.to_pylist())
        return pa.StructArray.from_arrays([_lists(ids, starts), pa.array(held[0].decode(ids, starts), pa.string())],
                                          ["pieces", "decoded"])

    coded = encode_and_decode(text)
    return documents.withColumns({"pieces": coded["pieces"], "decoded": coded["decoded"]})
