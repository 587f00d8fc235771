"""Vector search, source mix, surrogates, tool calls and the pipeline on made-up rows."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.llm.mixing import mix_documents, plan_mix
from feedmart.llm.surrogates import canonical, replace_entities, second_tries, surrogate
from feedmart.llm.tool_calls import faults, link_tool_calls
from feedmart.llm.vector_search import search


def test_search_equals_brute_force(texts):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 12)).round(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(base)] + [(300 + i, base[7].tolist()) for i in range(20)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0, 2.0]), (None, [1.0] * 12)]
    table = texts(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in search(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    for q in range(0, 320, 50):
        assert got.pop(q) == sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5]
    assert not got


def test_mix_meets_its_targets(texts):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), rng.choice(["b", "a", "a", "a", None, "tiny" if i % 40 == 0 else "c"])) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "empty")]
    plan = plan_mix(texts(rows, "doc_id long, text string, source string")).select("document.*", "mix.*").collect()
    sources = {r.source: r for r in plan}
    weights = dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), [5, 2, 1] * 2))
    total, size = sum(r.size for r in plan), {s: r.source_size for s, r in sources.items()}
    want, left, open_ = dict.fromkeys(size, 0.0), float(total), set(size)
    while left > 1e-6 and open_:  # share out, cap, share the rest again
        share = left / sum(weights[s] for s in open_)
        for s in list(open_):
            give = min(share * weights[s], 3 * size[s] - want[s])
            want[s], left = want[s] + give, left - give
            if want[s] >= 3 * size[s] - 1e-9:
                open_.discard(s)
    for s, r in sources.items():
        assert r.target == pytest.approx(want[s])
        assert abs(sum(x.taken for x in plan if x.source == s) - want[s]) <= 1
    assert all(0 <= r.taken <= 3 * r.size for r in plan)
    assert plan_mix(texts([], "doc_id long, text string, source string")).count() == 0


def test_mix_moves_from_heavy_to_light_sources(texts):
    docs = texts([(i, "a b c", "xyz"[i % 3], i) for i in range(300)], "doc_id long, text string, source string, size int")
    mixed = [r.source for r in mix_documents(docs).collect()]
    assert mix_documents(docs).columns == docs.columns
    middle = len(mixed) // 2
    assert mixed[:middle].count("x") > mixed[middle:].count("x") and mixed[:middle].count("z") < mixed[middle:].count("z")


# Personal data below is made up for the test.
TEXT = "Mr. Jon Doe (jon.doe@mail1.example.com, +1 (136) 555-7479) paid with 9807915762804490 from 83.229.25.121."


def test_surrogates_keep_format_and_coreference(texts):
    rows = [(1, TEXT), (2, "Again: JON.DOE@mail1.example.com and 9807-9157-6280-4490"), (3, None), (4, "Nothing in 12 words."), (1, TEXT)]
    first, again, none, plain, repeated = [r.text for r in replace_entities(texts(rows), "key").coalesce(1).orderBy("doc_id").collect()][0:1] + \
        [r.text for r in replace_entities(texts(rows), "key").where("doc_id > 1").orderBy("doc_id").collect()] + [None]
    for private in ("Doe", "jon.doe", "555-7479", "9807915762804490", "83.229.25.121"):
        assert private not in first
    mail = first.split("(")[1].split(",")[0]
    assert mail.upper().split("@")[0] in again and none is None and plain == "Nothing in 12 words."
    card = first.split("paid with ")[1][:16]
    assert "-".join(card[i:i + 4] for i in range(0, 16, 4)) in again
    assert replace_entities(texts(rows[:1]), "other key").first().text != first


def test_very_long_entities(texts):
    # Made-up addresses and keys, far longer than real ones.
    rows = [(1, "Mail me@" + "a." * 20000 + "com now."), (2, "Key " + "0a1B" * 10000 + " ends."), (3, "me@x.example.com. Then"), (4, "")]
    new = {r.doc_id: r.text for r in replace_entities(texts(rows), "key").collect()}
    assert "a.a." not in new[1] and new[1].endswith(" now.") and len(new[2]) == len(rows[1][1]) and "0a1B0a1B" not in new[2]
    assert new[3].endswith(".example.net. Then") and new[4] == ""
    assert replace_entities(texts([]), "key").count() == 0


def test_colliding_surrogates_try_again(texts):
    # Few names of two letters are possible, so many collide at first.
    names = texts([(f"{a}{b}@x.example.com",) for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijkl"], "entity string")
    tries = second_tries(names, "key")
    assert tries.count() > 0
    named = (names.withColumn("canon", canonical(F.col("entity"))).join(tries, "canon", "left")
             .select("canon", canonical(surrogate(F.col("entity"), F.coalesce("tries", F.lit(0)), "key")).alias("new")))
    assert named.select("new").distinct().count() == named.count()


def test_names_keep_their_words_apart_and_together(texts):
    # Made-up names; so many surnames that some of them collide at first.
    surnames = [f"{a}{b}{c}" for a in "BCDFGHKLMNPRST" for b in "aeiou" for c in ("ll", "ck", "sh", "tt", "mp", "rd", "xt", "zz", "ft", "lk", "nk", "pp", "ss", "th", "wk")]
    rows = [(i, f"Mr {name} met Mr Tom {name}") for i, name in enumerate(surnames)]
    rows += [(5000, "Dr Anna Schmidt"), (5001, "Frau Anna Schmidt"), (5002, "Dr. Schmidt")]
    new = {r.doc_id: r.text.split() for r in replace_entities(texts(rows), "key").collect()}
    made = [new[i] for i in range(len(surnames))]
    assert all(words[1] == words[5] for words in made) and len({words[4] for words in made}) == 1
    assert len({words[1] for words in made}) == len(surnames)
    assert new[5000][1:] == new[5001][1:] and new[5002][1] == new[5000][2] and new[5000][1].endswith("na")


def test_formats_of_personal_data(texts):
    # Numbers and keys are made up for the test.
    private = ["06 12 34 56 78", "+49 30 1234567", "0171 2345678", "030/1234567", "612 345 678", "2125550147", "+33 6 12 34 56 78", "3782 822463 10005",
               "378282246310005", "2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "AKIA" + "Q7ZX" * 4, "ghp_" + "a1B2c3" * 6, "password: hunter2hunter2"]
    clean = ["1700000000", "12:30:45", "2024-05-17", "3.1415926535", "1 234 567", "800 000 000", "std::add", "version 10.2.1", "the token is new", "sk-learn", "978-3-16-148410-0"]
    rows = {r.doc_id: r.text for r in replace_entities(texts(list(enumerate(f"See {x} now." for x in private + clean))), "key").collect()}
    kept = [x for i, x in enumerate(private + clean) if rows[i] == f"See {x} now."]
    assert kept == clean
    assert rows[11].startswith("See AKIA") and rows[12].startswith("See ghp_") and rows[13].startswith("See password: ")


def test_tool_calls_are_linked_in_order(texts):
    calls = texts([(1, "c", "add", '{"b":2, "a":1}', ["b"]), (1, "b", "add", '{"a":"x"}', ["a"]), (1, "a", "add", "{", []), (1, "a", "add", "{", []),
                   (2, "p", "no", "{}", ["q"]), (2, "q", "add", None, ["p"]), (1, None, "add", "{}", [])],
                  "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = texts([(1, "a", "é"), (1, "a", "z"), (1, "lost", "x"), (1, "c", None)], "conv_id long, call_id string, content string")
    schema = {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}
    rows = link_tool_calls(calls, results, {"add": schema}).collect()
    assert [(r.call_id, r.step, r.part, r.answered) for r in rows] == [
        ("a", 0, 0, True), ("a", 0, 1, True), ("a", 0, 1, True), ("b", 1, 0, False), ("c", 2, 0, True), ("c", 2, 1, True),
        (None, None, 0, False), ("lost", None, 1, False), ("p", None, 0, False), ("q", None, 0, False)]
    assert [r.faults for r in rows if r.part == 0] == [["not JSON"], ["$.a: not of type integer"], [], ["$.a: missing"], ["unknown tool"], ["not JSON"]]
    assert [r.faults for r in rows if r.part == 1] == [["repeated id"], ["repeated id"], [], ["no call"]]
    assert rows[4].message == '{"role":"assistant","tool_call":{"arguments":{"a":1,"b":2},"id":"c","name":"add"}}'
    assert json.loads(rows[1].message) == {"role": "tool", "tool_call_id": "a", "content": "z"}
    twice = texts([(1, "a", "add", '{"a":1}', []), (1, "a", "add", '{"a":2}', [])], calls.schema)
    assert [r.faults for r in link_tool_calls(twice, results.limit(0), {"add": schema}).collect()] == [["repeated id"]] * 2
    assert faults([1, True], {"items": {"type": "integer"}}) == ["$[1]: not of type integer"]


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_pipeline_runs_over_a_folder(spark, table, request):
    folder = request.getfixturevalue(table)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
