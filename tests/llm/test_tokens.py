"""Token counts and piece ids against the tokenizer library."""

import gc

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rarerisk.llm.pieces import PieceCodec, round_trip
from rarerisk.llm.token_counts import count_texts, count_tokens
from rarerisk.llm.vocabulary import distinct_units, read_model

MODEL = read_model()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
CODEC = PieceCodec(MODEL)
TEXTS = ["", " ", "  a  b ", "▁a", "<s> <0x41>", "a" * 3000, " " * 300, "é́ 😀\x00ｆ\n\n", "naïve co-operation, 1234567 times"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=("Cs",)) | st.sampled_from("ab the▁ \n.,")), max_size=6))
def test_any_text_gives_the_library_ids(texts):
    texts = texts + TEXTS
    ids, starts = CODEC.encode(texts)
    want = [LIBRARY.encode(t) for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want
    assert count_texts(texts, CODEC.vocabulary).tolist() == list(map(len, want))
    assert CODEC.decode(ids, starts) == [LIBRARY.decode(i) for i in want]


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "a b", 7), (1, "a b", 7), (None, None, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    counted = count_tokens(df, MODEL, 1).orderBy("n_bytes").collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in counted] == [(0, 0, False), (3, 2, True), (3, 2, True)]
    assert sorted(r.decoded for r in round_trip(df, MODEL).collect()) == ["", "a b", "a b"]
    assert round_trip(df.limit(0), MODEL).count() == 0


def test_units_are_freed_without_a_garbage_collection():
    gc.collect()
    gc.disable()
    try:
        units, places, ends = distinct_units(["▁a▁b", "▁b"])
        assert gc.collect() == 0
    finally:
        gc.enable()
    assert (units, places.tolist(), ends.tolist()) == (["▁a", "▁b"], [0, 1, 1], [0, 2, 3])


def test_round_trip_encodes_each_text_once(spark):
    coded = round_trip(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), MODEL)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan
