"""Repeats, near duplicates, leaks, secrets, quality and text rules against plain Python on small made-up texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rarerisk.llm import leaks, quality, repeats, secrets, simhash, text_rules

SCHEMA = "doc_id long, text string, lang string"


def made_up(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubcdfg") for _ in range(pick.randrange(2, 8))) for _ in range(words))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("block_bytes", [repeats.BLOCK_BYTES, 0])
def test_cut_repeats_matches_brute_force(spark, block_bytes):
    base = [made_up(120, i) for i in range(6)]
    quoted = [made_up(9, 50 + i % 7) + base[5][:330] + made_up(30, 60 + i % 5) for i in range(20)]
    texts = [*base, *quoted, base[0], base[1][50:400] + "x" + base[2][:300], "ha " * 200, "q" * 199, "q" * 200, "", None]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    want = []
    for t in raw:
        covered = {k for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for k in range(i, i + 200)}
        want.append((len(covered), sum(k - 1 not in covered for k in covered)))
    got = repeats.cut_repeats(frame(spark, texts), 200, block_bytes).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans) for r in got] == want


def test_keep_first_leaves_the_first_copy():
    text = made_up(60, 1).encode()
    first, second = repeats.repeated_starts([text, text], 50, keep_first=True)
    assert not first.any() and second.all()


@pytest.mark.parametrize("group_rows", [20_000, 4])
def test_near_links_match_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    pick = random.Random(3)
    values = {pick.getrandbits(63) for _ in range(40)}
    values |= {v ^ 1 << pick.randrange(63) ^ 1 << pick.randrange(63) for v in list(values) for _ in range(4)} | {0}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {v: new if r == old else r for v, r in root.items()}
    got = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == root


def test_near_links_with_more_blocks_than_a_trie_counts():
    near = sorted(0b1011 << 40 ^ 1 << k for k in range(12))
    blocks = [*range(70_000), *[70_000] * len(near)]
    rest = [pow(3, i, 1 << 48) for i in range(70_000)] + near
    rows = pa.RecordBatch.from_pydict({"block": blocks, "rest": rest, "fingerprint": list(range(len(rest)))})
    links = [pair for part in simhash._link_groups(iter([rows]), 3, 16) for pair in zip(*part.to_pydict().values())]
    assert sorted(links) == [(70_000 + i, 70_000) for i in range(1, len(near))]


def test_one_of_each_group_stays(spark):
    a, b = made_up(300, 1), made_up(300, 2)
    df = frame(spark, [a, b, a, None, "", b]).union(frame(spark, [a]))
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(df).collect()) == [0, 1, 3]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_leaks_with_other_values_are_found(spark):
    item = "Yesterday Tom bought 5 apples and then Tom gave Ann 3 apples before both walked home along the river."
    other = item.replace("Tom", "Bob").replace("5", "8").replace("Ann", "Eve")
    mixed = item.replace("Tom", "Bob", 1).replace("then Tom", "then 7")
    texts = [made_up(80, 4), f"Intro.\n{item} End.", f"Intro.\n{other} End.", None, mixed[:40]]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "Too short.")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(frame(spark, texts), benchmark).collect()) == [(1, 1), (2, 1)]
    assert leaks.slot_agreement(item.replace("Tom", "Bob", 1), item) < 1
    assert leaks.without_leaks(frame(spark, texts), benchmark).count() == 3


def test_leaks_in_capitals_are_found(spark):
    item = "The river rose by 5 feet while Tom and Ann slept in a small house near the old mill. Nobody woke."
    heading = "Water Levels And Other News From The River "
    texts = [item.upper(), item.title(), f"{heading}\n{item.upper()} {made_up(40, 1).upper()}", made_up(60, 2).upper(), made_up(60, 3).title()]
    benchmark = spark.createDataFrame([(1, item), (2, item.upper()), (3, made_up(20, 4).title())], "item_id long, text string")
    found = leaks.find_leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, i) for d in range(3) for i in (1, 2)]


def test_leaks_with_names_that_open_sentences_are_found(spark):
    item = "Tom has 5 apples. Tom gives 3 to Ann. How many apples does Tom have?"
    price = "A farm sells 950 eggs at 3 dollars each. What does the farm earn in a year?"
    texts = [item.replace("Tom", "Bob"), f"{made_up(30, 1)}. So How And Why?\n{item.replace('Tom', 'Eve').replace('5', '1,250.5')}",
             price.replace("950", "1,200").replace("3", "3.5"), "Rain has many names. Snow gives none to Ann. How many drops does it have?"]
    benchmark = spark.createDataFrame([(1, item), (2, price)], "item_id long, text string")
    found = leaks.find_leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 2)]


def test_secrets_are_tagged_and_masked(spark):
    # Made-up credentials.
    made = ["".join(random.Random(i).choices("0123456789abcdef", k=32)) for i in range(200)]
    texts = [f'{made_up(30, i)} token = "{m}" {made_up(30, -i)}' for i, m in enumerate(made)]
    tagger = secrets.fit(texts[:150])
    found = tagger.spans(texts[150:])
    assert np.mean([any(m in t[a:b] for a, b in s) for t, m, s in zip(texts[150:], made[150:], found)]) > 0.9
    rows = frame(spark, [texts[0], None, ""]).select(secrets.secret_spans("text", tagger).alias("s"), "text")
    masked = [r[0] for r in rows.select(secrets.masked(rows.text, rows.s)).collect()]
    assert made[0] not in masked[0] and "[secret]" in masked[0] and masked[1:] == [None, ""]


def test_secrets_in_forms_that_no_pattern_knows():
    # Made-up credentials; none of these forms is among those that training invents.
    pick = random.Random(9)
    forms = ["passphrase: {}", "Authorization: Bearer {}", "ghp_{}", 'access-key "{}"', "private_key={}"]
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    tagger = secrets.fit([made_up(60, i).capitalize() + f". See a.{i}@mail.example or page {i * 7919}." for i in range(400)])
    values = ["".join(pick.choices(signs, k=30)) for _ in range(100)]
    texts = [f"{made_up(20, 900 + i)} {forms[i % 5].format(v)} {made_up(20, 800 + i)}" for i, v in enumerate(values)]
    found = tagger.spans(texts)
    assert not any(secrets.fixed_spans(t) for t in texts)
    assert np.mean([any(v in t[a:b] for a, b in s) for t, v, s in zip(texts, values, found)]) > 0.9
    assert all(b - a <= 34 for s in found for a, b in s)
    plain = [made_up(300, 2000 + i) + f" The token economy grew; a password must be long. b{i}@mail.example 10.0.0.{i}" for i in range(100)]
    assert sum(map(bool, tagger.spans(plain))) <= 2


def test_fixed_patterns_match_brute_force():
    # Made-up text that is dense in near misses.
    pick = random.Random(4)
    parts = ["password", "ToKeN", "api_key", "apikey", "AKIA", "AKIAAKIA", "=", ":", " ", " ", '"', "'", "\t", "\n", "ab12", "Z9-_", "0123456789abcdef", "é", "/+="]
    value, hexes = set("/+_.=-").union(map(chr, range(48, 58)), map(chr, range(65, 91)), map(chr, range(97, 123))), set("0123456789abcdef")

    def run(text, at, allowed):
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(text, at):
        for key in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(key)].lower() == key:
                now = at + len(key)
                now += text[now:now + 1] in ('"', "'") and now < len(text)
                now = run(text, now, " ")
                if text[now:now + 1] not in (":", "="):
                    return None
                # The value may itself begin with signs, so one sign, spaces and one quote are skipped at most.
                now = run(text, now + 1, " ")
                now += text[now:now + 1] in ('"', "'") and now < len(text)
                end = run(text, now, value)
                return (end, end - now) if end > now else None
        return None

    for _ in range(3000):
        text = "".join(pick.choices(parts, k=14))
        want, at = [], 0
        while at < len(text):
            hit = assigned(text, at)
            want += [("assign", at, hit[0])] if hit and hit[1] >= 12 else []
            at = hit[0] if hit else at + 1
        for kind, start, allowed, least in (("access", "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 18), ("hex", "", hexes, 16)):
            at = 0
            while at < len(text):
                end = run(text, at + len(start), allowed) if text.startswith(start, at) else at
                want += [(kind, at, end)] if end - at >= least else []
                at = end if end > at + len(start) else at + 1
        assert secrets.fixed_spans(text) == want


def test_classifier_tells_repetition_from_prose():
    good = [made_up(60, i) for i in range(150)]
    bad = [" ".join(w for w in made_up(12, 1000 + i).split() for _ in range(5)) for i in range(150)]
    shapes = quality._Shapes()
    slots = [quality.indicators(t, shapes) for t in good + bad]
    labels = np.repeat([1, 0], 150)
    order = np.random.default_rng(0).permutation(300)
    model = quality.fit([slots[i] for i in order[:200]], labels[order[:200]])
    right = [(model.score(slots[i]) >= 0.5) == labels[i] for i in order[200:]]
    assert np.mean(right) > 0.95
    assert 0 <= model.score(quality.indicators(None, shapes)) <= 1


def test_text_rules_on_odd_texts(spark):
    texts = ["", None, "a b c a b c", "x\nx\n \n y#|\n", "d e f " * 40, made_up(80, 5)]
    got = {r.doc_id: r for r in text_rules.judge_texts(frame(spark, texts)).collect()}
    counts = [(r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for _, r in sorted(got.items())]
    assert counts == [(0, 0, 0, 0, True), (0, 0, 0, 0, True), (6, 0, 0, 6, True), (3, 2, 1, 0, True),
                      (120, 0, 0, 120, True), (80, 0, 0, 0, False)]
    assert got[5].kept


def test_words_between_bars_are_not_kept(spark):
    good = [made_up(55 + 20 * i, i).capitalize() + "." for i in range(30)]
    tables = [" | ".join(" ".join(made_up(90 + 30 * i, 100 + i).split()[k:k + 3]) for k in range(0, 90 + 30 * i, 3)) for i in range(4)]
    got = text_rules.judge_texts(frame(spark, good + tables)).collect()
    assert sorted(r.doc_id for r in got if r.kept) == list(range(30))
