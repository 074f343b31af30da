"""Benchmark items in training texts, also with other numbers, names and units.

Texts become templates, in which typed placeholders stand for numbers, units and names. Capitals
do not always tell names, so a text is read in several ways. Windows of template words are joined
with those of the benchmark by hash; where most of an item is found, its slots must be filled
consistently.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.llm.joins import small_if_counted

WINDOW = 5
LEAST_SHARE = 0.8
NUMERAL = re.compile(r"\d+(?:[.,\u00a0\u202f]\d+)*(?!\w)")
TOKEN = re.compile(NUMERAL.pattern + r"|\w+|[.!?\n]")
UNITS = frozenset(("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters "
                   "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent "
                   "cent cents dollar dollars euro euros degree degrees").split())
NUMBERS = frozenset(("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty sixty seventy "
                     "eighty ninety hundred thousand million billion dozen half").split())
WORD, NUMBER, UNIT, NAME, STOP = range(5)
STEP = np.uint64(0x9E3779B97F4A7C15)


class _Tokens(dict):
    """Hash of each token in lower case, with its kind in the last three bits."""

    def __missing__(self, token: str) -> int:
        lower = token.lower()
        kind = (STOP if token in ".!?\n" else NUMBER if NUMERAL.fullmatch(token) or lower in NUMBERS else UNIT if lower in UNITS
                else NAME if token[0].isupper() else WORD)
        self[token] = code = xxhash.xxh64_intdigest(lower) & ~7 | kind
        return code


def template(text: str | None, tokens: dict[str, int]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Template words of ``text`` in three readings, and the code of each word; sentence marks are left out.

    A capital inside a sentence makes a name if no more words there have one than have none. In the
    first reading such names are also names where they open a sentence, in the second they are not,
    and the third has no names: it is the same for a text in capitals, in title case and in prose.
    """
    found = TOKEN.findall(text or "")
    codes = np.fromiter(map(tokens.__getitem__, found), np.uint64, len(found))
    kinds = codes & np.uint64(7)
    stops = kinds == STOP
    kept = ~stops
    capital = kinds == NAME
    opening = capital & np.concatenate([[True], stops[:-1]])[:len(codes)]
    inside = capital & ~opening
    plain = np.where((kinds == NUMBER) | (kinds == UNIT), kinds, codes & ~np.uint64(7))
    if inside.any():
        sentence = np.cumsum(stops)
        inside &= np.bincount(sentence, (kinds == WORD) * 1.0 - inside)[sentence] >= 0
    if not inside.any():
        return (plain[kept],) * 3, codes[kept]
    names = inside | opening & np.isin(codes, codes[inside])
    return (np.where(names, kinds, plain)[kept], np.where(inside, kinds, plain)[kept], plain[kept]), codes[kept]


def windows(words: np.ndarray) -> np.ndarray:
    """Hash of each run of ``WINDOW`` template words; none for shorter texts."""
    size = max(0, len(words) - WINDOW + 1)
    out = np.zeros(size, np.uint64)
    for k in range(WINDOW if size else 0):
        out = (out ^ words[k:k + size] + np.uint64(k)) * STEP
        out ^= out >> np.uint64(31)
    return out


def window_hashes(text: Column, reading: int | None = None) -> Column:
    """Column with the window hashes of ``text``: those of one reading in their order, or the distinct ones of all."""
    def hashes(value: str | None, tokens: dict[str, int]) -> np.ndarray:
        readings = template(value, tokens)[0]
        if reading is not None:
            return windows(readings[reading])
        return np.unique(np.concatenate([windows(words) for words in {id(r): r for r in readings}.values()]))

    @F.arrow_udf("array<long>")
    def of(batch: pa.Array) -> pa.Array:
        tokens = _Tokens()
        rows = [hashes(t.as_py(), tokens).view(np.int64) for t in batch]
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))

    return of(text)


def slot_agreement(text: str, item: str) -> float:
    """Share of the item's slots that ``text`` fills consistently: each word of the item always by the same word.

    The item is laid along the text where most of its windows fit. 1 if no slot lies there.
    """
    tokens = _Tokens()
    (readings, codes), (item_readings, item_codes) = template(text, tokens), template(item, tokens)
    places = defaultdict(set)
    for words in item_readings:
        for i, window in enumerate(windows(words).tolist()):
            places[window].add(i)
    fits = {(at, i) for words in readings for at, window in enumerate(windows(words).tolist()) for i in places.get(window, ())}
    if not fits:
        return 0.0
    shift = Counter(at - i for at, i in sorted(fits)).most_common(1)[0][0]
    fills: defaultdict[int, Counter] = defaultdict(Counter)
    for i in range(max(0, -shift), min(len(item_codes), len(codes) - shift)):
        word, filled_by = int(item_codes[i]), int(codes[i + shift])
        if item_readings[0][i] == word & 7 == filled_by & 7:
            fills[word][filled_by] += 1
    filled = sum(c.total() for c in fills.values())
    return sum(max(c.values()) for c in fills.values()) / filled if filled else 1.0


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``item_id``, ``share``, ``agreement``) of every benchmark item in a document.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    not read. An item is found if at least ``least_share`` of its distinct windows are in the document,
    with names as slots or as they stand, and as large a share of its slots is filled consistently. Null texts, and items of fewer than five
    words, match nothing. Rows repeated in full are reported once; null ids are reported as null.
    """
    items = benchmark.select("item_id", F.col("text").alias("item")).distinct()
    read = items.select("item_id", "item", window_hashes(F.col("item"), 0).alias("named"), window_hashes(F.col("item"), 2).alias("plain"))
    of = F.struct("item_id", F.xxhash64("item").alias("hash"), F.size(F.array_distinct("named")).alias("size"))
    item_windows = small_if_counted(
        read.select(of.alias("of"), F.explode(F.array_distinct(F.arrays_zip("named", "plain"))).alias("either"))
        .select("of", F.col("either.named").alias("part"), F.explode(F.array_distinct(F.array("either.named", "either.plain"))).alias("window")))
    held = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    likely = (held.select("doc_id", "text_hash", F.explode(window_hashes(F.col("text"))).alias("window")).join(item_windows, "window")
              .groupBy("doc_id", "text_hash", "of").agg(F.count_distinct("part").alias("found"))
              .where(F.col("found") >= least_share * F.col("of.size"))
              .select(F.col("doc_id").alias("likely_id"), F.col("text_hash").alias("likely_hash"), "of.item_id",
                      F.col("of.hash").alias("item_hash"), (F.col("found") / F.col("of.size")).alias("share")))

    @F.arrow_udf("double")
    def agreement(texts: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array([slot_agreement(t.as_py() or "", i.as_py() or "") for t, i in zip(texts, items)], pa.float64())

    same = F.col("text_hash").eqNullSafe(F.col("likely_hash")) & F.col("doc_id").eqNullSafe(F.col("likely_id"))
    texts = (held.join(small_if_counted(likely), same).dropDuplicates(["doc_id", "text_hash", "item_id", "item_hash"])
             .join(items.select(F.xxhash64("item").alias("item_hash"), "item").distinct(), "item_hash"))
    return (texts.select("doc_id", "text_hash", "item_id", "share", agreement("text", "item").alias("agreement"))
            .where(F.col("agreement") >= least_share))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; all other rows and columns stay as they are."""
    leaked = small_if_counted(find_leaks(documents, benchmark).select(
        F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct())
    same = F.xxhash64("row.text").eqNullSafe(F.col("leaked_hash")) & F.col("row.doc_id").eqNullSafe(F.col("leaked_id"))
    return documents.select(F.struct("*").alias("row")).join(leaked, same, "left_anti").select("row.*")
