"""Quality rules on whole texts in built-in expressions: counts, and divergence from each language's profile."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.llm.joins import small_if_counted
from rarerisk.session import checkpoint

BLANKS = " \t\n\x0b\f\r"
# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = ("the", "and", "of", "to", "in", "that", "is", "with", "le", "la", "les", "et", "des", "que", "dans", "pour",
                "der", "die", "und", "das", "von", "mit", "nicht", "zu", "el", "los", "las", "de", "en", "y", "por", "un")
CHARACTER_CLASSES = ("lower", "upper", "digit", "mark", "symbol", "other")
MIN_WORDS = 50
FEW_REPEATS = 16
MAX_REPEATED_PERCENT = 50
# Distance times the root of the number of characters that a text drawn from the very profile hardly exceeds.
CHANCE = 3.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS[1:], text)
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    Most texts repeat no window, which a sort of the windows' hashes tells. A few repeated hashes
    are looked up window by window; with more, windows are sorted together with their places.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def looked_up(hashed: Column, twice: Column) -> Column:
        return F.filter(F.transform(hashed, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull())

    def sorted_with_places(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: (x.h == F.get(p, k + 1).h) | (x.h == F.get(p, k - 1).h)), lambda x: x.i)))

    def covered(places: Column) -> Column:
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                           lambda a, i: F.struct((a.n + F.least(F.lit(3), i - a.last)).alias("n"), i.alias("last")),
                           lambda a: a.n)

    def count(hashed: Column) -> Column:
        twice = let(F.sort_array(hashed), lambda s: F.filter(s, lambda h, k: h == F.get(s, k + 1)))
        return let(twice, lambda t: F.when(F.size(t) == 0, 0)
                   .when(F.size(t) <= FEW_REPEATS, covered(looked_up(hashed, t)))
                   .otherwise(covered(sorted_with_places(hashed))))

    return F.when(F.size(words) > 3, let(hashes, count)).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def common_word_counts(words: Column) -> Column:
    """How often each of ``COMMON_WORDS`` occurs, and how many other words there are."""
    codes = {word: chr(ord("0") + i) for i, word in enumerate(COMMON_WORDS)}
    table = F.create_map(*(F.lit(x) for pair in codes.items() for x in pair))
    hits = F.array_join(F.transform(F.filter(words, lambda w: w.isin(*COMMON_WORDS)), lambda w: table[w]), "")
    return let(hits, lambda h: F.array(*((F.length(h) - F.length(F.replace(h, F.lit(c), F.lit("")))).cast("double")
                                         for c in codes.values()), (F.size(words) - F.length(h)).cast("double")))


def character_counts(word_chars: Column, rest: Column) -> Column:
    """Characters of each class, from the number in words and what is left of them without a-z."""
    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(rest, f"[^{pattern}]+", "")).cast("double")

    known = [word_chars - F.length(rest), left("A-Z"), left("0-9"), left(r".,;:!?'\"()\-"), left("#*$%&|<>")]
    return F.array(*(x.cast("double") for x in known), F.length(F.regexp_replace(rest, r"[\x00-\x7F]+", "")).cast("double"))


def measure(text: Column) -> Column:
    """Struct of the counts and histograms that the rules need, in one pass over ``text``."""
    def of_words(words: Column) -> Column:
        joined = F.array_join(words, "")
        return let(F.struct(F.length(joined).cast("long").alias("chars"), F.regexp_replace(joined, "[a-z]+", "").alias("rest")),
                   lambda j: F.struct(
                       F.size(words).cast("long").alias("n_words"), j.chars.alias("word_chars"),
                       F.length(F.regexp_replace(j.rest, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                       repeated_lines(text).alias("n_dup_lines"), repeated_words(words).alias("n_repeat_words"),
                       character_counts(j.chars, j.rest).alias("characters"), common_word_counts(words).alias("commons")))

    return let(words_of(text), of_words)


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution; 0 for an empty histogram."""
    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    parts = F.zip_with(counts, reference, lambda c, q: let(c / total, lambda p: half(p, q) + half(q, p)))
    summed = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2
    return F.when(total > 0, F.sqrt(F.greatest(summed, F.lit(0.0)))).otherwise(0.0)


def judge_texts(documents: DataFrame, text: str = "text", lang: str = "lang", character_spreads: float = 6.0,
                max_word_distance: float = 0.45, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without their text, with the counts of ``measure``, ``base_failed``, two distances and ``kept``.

    A text fails the base rules if it has under ``min_words`` words or more than half of them lie
    in repeated three-word windows. Of the others, the histogram of character classes is held against
    the median distribution of the language's texts that pass the base rules, and that of common words
    against their mean one; a text is kept if neither distance is above its limit. The limit for
    characters lies ``character_spreads`` times the distance between the quartiles above the upper
    quartile of the language's texts. As the distance of short texts varies more, by the root of their
    length, the same limit is also taken of the distance times that root, and the wider one holds.
    Rows without a language form a group of their own. Null texts count as empty. Repeated rows are kept; columns that
    have one of the new names are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "commons")
    taken = {*names[:5], "base_failed", "character_distance", "word_distance", "kept", text}
    # One struct, so that no column of the table can clash with those made here.
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in taken))
    measured = documents.select(row.alias("row"), F.coalesce(F.col(lang), F.lit("")).alias("profile_of"),
                                measure(F.coalesce(F.col(text), F.lit(""))).alias("measured"))
    failed = (F.col("measured.n_words") < min_words) | (
        100 * F.col("measured.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("measured.n_words"))
    measured = checkpoint(measured.withColumn("base_failed", failed))

    def usual_share(name: str, size: int, usual: Callable[[Column], Column]) -> Column:
        column = F.col(f"measured.{name}")
        total = F.aggregate(column, F.lit(0.0), lambda a, x: a + x)
        shares = F.array(*(usual(column[i] / F.when(total > 0, total)) for i in range(size)))
        summed = F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
        return F.transform(shares, lambda x: x / F.when(summed > 0, summed).otherwise(1.0)).alias(f"{name}_profile")

    def upper_limit(value: Column) -> Column:
        return let(F.percentile_approx(value, [0.25, 0.75]), lambda q: q[1] + character_spreads * (q[1] - q[0]))

    profiles = (measured.where(~F.col("base_failed")).groupBy("profile_of")
                .agg(usual_share("characters", len(CHARACTER_CLASSES), lambda x: F.percentile_approx(x, 0.5)),
                     usual_share("commons", len(COMMON_WORDS) + 1, F.avg)))
    compared = (measured.join(small_if_counted(profiles), "profile_of", "left")
                .withColumn("character_distance", divergence(F.col("measured.characters"), F.col("characters_profile")))
                .withColumn("word_distance", divergence(F.col("measured.commons"), F.col("commons_profile"))))
    root = F.sqrt(F.greatest(F.col("measured.word_chars"), F.lit(1)))
    limits = (compared.where(~F.col("base_failed")).groupBy("profile_of")
              .agg(upper_limit(F.col("character_distance")).alias("limit"),
                   F.greatest(upper_limit(F.col("character_distance") * root), F.lit(CHANCE)).alias("root_limit")))
    compared = compared.join(small_if_counted(limits), "profile_of", "left")
    kept = (~F.col("base_failed") & (F.col("character_distance") <= F.greatest("limit", F.col("root_limit") / root))
            & (F.col("word_distance") <= max_word_distance))
    return compared.select("row.*", *(F.col(f"measured.{n}").alias(n) for n in names[:5]), "base_failed",
                           "character_distance", "word_distance", F.coalesce(kept, F.lit(False)).alias("kept"))
