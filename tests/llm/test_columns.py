"""Extra columns, whatever their names, come through the corpus operators unchanged."""

from rarerisk.llm.leaks import without_leaks
from rarerisk.llm.simhash import without_near_duplicates
from rarerisk.llm.text_rules import judge_texts

NAMES = ["limit", "measured", "profile_of", "row", "spans", "leaked_hash", "leaked_id", "other_hash", "other_id", "stays", "text_hash", "a.b"]


def test_clashing_names(spark):
    words = " ".join(f"word{i}" for i in range(80))
    rows = [(i, t, "en", *NAMES) for i, t in enumerate([words, words, None, "", "other words entirely " * 30])]
    df = spark.createDataFrame(rows, ["doc_id", "text", "lang", *NAMES])
    benchmark = spark.createDataFrame([(1, "a question with more than five words in it")], "item_id long, text string")
    for out, count in ((judge_texts(df), 5), (without_leaks(df, benchmark), 5), (without_near_duplicates(df), 3)):
        kept = out.select(*(f"`{n}`" for n in NAMES)).collect()
        assert [list(r) for r in kept] == [NAMES] * count
