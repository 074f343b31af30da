"""JSON record files: documents over several lines, and text that is no number."""

import json

from rarerisk.sources.record_files import read_json_records


def test_documents_over_several_lines(spark, scratch):
    # Made-up records.
    with open(f"{scratch}/a.json", "w") as out:
        json.dump([{"id": 1, "age": 40.5, "bmi": " n/a "}, {"id": 2, "gender": "Male", "other": [1]}], out, indent=2)
    with open(f"{scratch}/b.json", "w") as out:
        json.dump({"id": 3, "bmi": None}, out, indent=2)
    records, quarantine = read_json_records(spark, scratch, multi_line=True)
    assert sorted((r.id, r.age, r.bmi, r.gender) for r in records.collect()) == [
        (1, 40.5, None, None), (2, None, None, "Male"), (3, None, None, None)]
    assert quarantine.count() == 0


def test_bad_numbers_go_to_the_quarantine(spark, scratch):
    lines = ['{"id": 1, "age": "abc"}', '{"id": 2, "age": "41"}', '{"id": ', ""]  # made-up and partly broken
    with open(f"{scratch}/a.json", "w") as out:
        out.write("\n".join(lines))
    records, quarantine = read_json_records(spark, scratch)
    assert [(r.id, r.age) for r in records.collect()] == [(2, 41.0)]
    assert {r.line for r in quarantine.collect()} == {lines[0], lines[2]}


def test_each_line_is_parsed_once(spark, scratch):
    with open(f"{scratch}/a.json", "w") as out:
        out.write('{"id": 1, "age": "1.5 "}\n[{"id": 2.0}, {"id": 3}]\n[{"id": 4}, {"id": 5.5}]\n[]\n')  # made-up records
    for part, rows in zip(read_json_records(spark, scratch), (3, 1)):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
        assert part.count() == rows
