"""Packing tokenized documents into sequences, against brute force and the tokenizer's own library."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rarerisk.llm.byte_tokens import ByteTokenizer, read_tokenizer
from rarerisk.llm.packing import BinCompletion, best_fit, least_sequences, pack, pieces_of, token_pieces

DESCRIPTION = read_tokenizer()


def fewest(items: list[int], capacity: int) -> int:
    """Sequences needed, by trying every way to place the items."""
    best = len(items)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= items[i] and rooms[j] not in rooms[:j]:
                place(i + 1, [*rooms[:j], rooms[j] - items[i], *rooms[j + 1:]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_as_few_sequences_as_brute_force_finds():
    rng = random.Random(7)
    better = 0
    for _ in range(600):
        capacity = rng.choice([10, 17, 24, 30])
        least = rng.choice([1, capacity // 5])
        items = sorted((rng.randint(least, capacity // rng.choice([1, 2])) for _ in range(rng.randint(0, 11))), reverse=True)
        counts = np.bincount(items, minlength=capacity + 1).astype(np.int64)
        packing = BinCompletion(counts).solve()
        held = np.zeros(capacity + 1, np.int64)
        for filling, copies in packing:
            assert sum(filling) <= capacity
            np.add.at(held, list(filling), copies)
        size = sum(copies for _, copies in packing)
        assert held.tolist() == counts.tolist()
        assert least_sequences(counts) <= size == fewest(items, capacity)
        better += size < sum(copies for _, copies in best_fit(counts))
    assert better  # best fit alone would not do


def test_ids_are_the_library_ones():
    library, own = Tokenizer.from_str(DESCRIPTION), ByteTokenizer(DESCRIPTION)
    rng = random.Random(1)
    parts = ["a", "the", " and", " ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "​", "!", "<|endoftext|>", "'ll", "1", "é", "中", "😀", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + ["x" * 50_000, " " * 1_000_000, "word " * 9_000]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.encode(None).tolist() == []


@pytest.mark.parametrize("n, sizes", [(1, [1]), (8, [8]), (9, [1, 8]), (24, [8, 8, 8]), (20, [4, 8, 8])])
def test_only_the_first_piece_is_shorter(n, sizes):
    ids = np.arange(n, dtype="<u4")
    pieces = pieces_of(ids, 8)
    assert [p["length"] for p in pieces] == sizes
    assert b"".join(p["ids"] for p in pieces) == ids.tobytes()
    assert [p["start"] for p in pieces] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_every_token_has_one_place(spark):
    rng = random.Random(3)
    texts = [None, "", "same text", "same text", "word " * 500] + [" ".join(rng.choices("ab cd ef".split(), k=rng.randint(1, 40))) for _ in range(200)]
    documents = spark.createDataFrame([(i // 2, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = documents.select("doc_id", "offset", F.inline(token_pieces(F.col("text"), DESCRIPTION, 64, 0)))
    rows = pack(pieces, 64).collect()
    own = ByteTokenizer(DESCRIPTION)
    want = sorted((i // 2, np.append(own.encode(t), 0).astype("<u4").tobytes()) for i, t in enumerate(texts))
    parts = {}
    for r in sorted(rows, key=lambda r: r.start):
        parts[r.doc_id] = parts.get(r.doc_id, b"") + bytes(r.ids)
    assert {i: sorted(ids) for i, ids in parts.items()} == {i: sorted(b"".join(w for j, w in want if j == i)) for i, _ in want}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert pack(pieces.limit(0), 64).count() == 0
