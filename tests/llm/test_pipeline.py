"""The corpus pipeline on the smallest table, and its masking of secrets. The credentials are made up for the test."""

import corpus_pipeline
from rarerisk.session import read_table


def test_masking_keeps_all_other_columns(spark):
    rows = [(i, f"line {i} password = abcdefgh12345{i} end", 0, "kept") for i in range(40)] + [(40, None, 0, "kept"), (41, "plain", 0, "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    out = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert len(out) == 42 and {r.spans for r in out.values()} == {"kept"}
    assert not any(r.text and "abcdefgh12345" in r.text for r in out.values())
    assert out[41].text == "plain" and out[41].n_chars == 5 and out[40].text is None


def test_whole_run(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    coded = corpus_pipeline.run(spark, base)
    ids = [r.doc_id for r in coded.select("doc_id").collect()]
    assert 0 < len(ids) < read_table(spark, base, "documents").count() and len(set(ids)) == len(ids)
    assert coded.where("NOT exact").count() < len(ids)
