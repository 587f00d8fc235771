"""Filter audit, near vectors and phrases on small made-up rows, against plain versions."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from feedmart.llm.filter_audit import audit_masks, count_masks
from feedmart.llm.near_vectors import group_near_vectors
from feedmart.llm.phrases import mine_phrases

DOCUMENTS = "doc_id long, text string, source string, n int"


def failed(rows, doc):
    text, words = doc[1] or "", (doc[1] or "").encode().split()
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((r[1] or "") == text and r[0] < doc[0] for r in rows)}


def plain_audit(rows, labels):
    found = {}
    fails = {r[0]: failed(rows, r) for r in rows}
    for part in {r[2] or "" for r in rows}:
        own, total = [r[0] for r in rows if (r[2] or "") == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, x in enumerate(order, 1):
                gone = {d for d in left if fails[d][x]}
                redundant = sum(fails[d][x] for d in own) - len(gone)
                left -= gone
                total[x] += len(gone)
                found[part, order, step] = [len(left), len(gone), redundant, sum(fails[d][x] and sum(fails[d].values()) == 1 for d in own),
                                            sum(labels.get(d, (0, 0))[0] for d in gone), sum(labels.get(d, (0, 0))[1] for d in gone)]
        for order, step in [(o, s) for p, o, s in found if p == part]:
            found[part, order, step].append(total[order[step - 1]])
    return found


def test_filter_audit_equals_every_order_applied_in_turn(texts):
    rng = np.random.default_rng(4)
    kinds = [None, "", "one $ two", "Some Text HERE", " ".join(f"w{i}" for i in range(250)), "a b " * 120, "x\x1fy\x0bz é"]
    rows = [(i, kinds[rng.integers(len(kinds))], [None, "", "s", "t"][rng.integers(4)], 0) for i in rng.permutation(60).tolist()]
    labels = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 70, 3)}
    marked = texts([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in audit_masks(count_masks(texts(rows, DOCUMENTS), marked), "ABCDE").collect()}
    assert got == plain_audit(rows, labels)
    assert audit_masks(count_masks(texts([], DOCUMENTS), marked), "ABCDE").count() == 0


def plain_groups(rows, least=0.95):
    usable = {i: np.array(v, float) / max(map(abs, v)) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least
    links = {i: {j for j in usable if j != i and cosine(usable[i], usable[j])} if i in usable else set() for i, _ in rows}
    name = {i: i for i in links}
    for _ in links:
        for i, near in links.items():
            name[i] = min([name[i], *(name[j] for j in near)])
    return {i: (len(links[i]), name[i], name[i] == i) for i in links}


def test_near_vectors_equal_all_pairs(texts):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=64)
        for _ in range(rng.integers(1, 30)):
            rows.append((centre + rng.normal(size=64) * rng.choice([0.05, 0.15, 0.2])).tolist())
    rows += [rows[3]] * 5 + [[2 * x for x in rows[4]], None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63]
    rows += [[1.0, 0.0], [1.0, 0.01], [1e-200, 0.0], [1e200, 0.0]]
    rows = list(zip(rng.permutation(10 * len(rows))[:len(rows)].tolist(), rows))
    frame = texts(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(1)).withColumn("node", F.lit("x"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_near_vectors(frame).collect()}
    want = plain_groups(rows)
    assert set(got) == set(want)
    pairs = sum(n for n, _, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.998 * pairs > 2000
    assert sum(got[i] != want[i] for i in want) <= 0.02 * len(want)


def test_near_vectors_in_blocks_and_odd_rows(texts, monkeypatch):
    monkeypatch.setattr("feedmart.llm.near_vectors.BLOCK", 16)
    rng = np.random.default_rng(6)
    rows = [(i, (np.ones(32) + rng.normal(size=32) * 0.05).tolist()) for i in range(100)]
    frame = texts(rows + rows[:9] + [(None, [1.0] * 32)], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in group_near_vectors(frame).collect()} == {(i, 99, 0, i == 0) for i in range(100)}
    assert group_near_vectors(frame.limit(0)).count() == 0


def plain_phrases(rows, least, top):
    found = []
    for lang in {r[1] or "und" for r in rows}:
        counts, n = Counter(), 0
        for text, other in rows:
            if (other or "und") == lang:
                folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
                    words = re.findall("[^\x20\x09]+", piece)
                    n += len(words)
                    counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        scored, known = [], {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in known.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in known.items()):
                continue
            s, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-s, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_phrases_equal_plain_counts(texts):
    rng = np.random.default_rng(7)
    words = ["the", "The", "old", "red", "house", "Été", "x\x1fy", "#"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    make = lambda n: "".join(w + g for w, g in zip(rng.choice(words, n, p=[.3, .1, .2, .1, .1, .1, .05, .05]), rng.choice(gaps, n)))
    rows = [(make(rng.integers(1, 60)), [None, "en", "fr", "und"][rng.integers(4)]) for _ in range(150)]
    rows += [("new york city hall", "en")] * 12 + [("old new york", "en")] * 2 + [(None, "en"), ("", "de"), (" . ", "it")]
    got = sorted(tuple(r) for r in mine_phrases(texts(rows, "text string, lang string"), least=8, top=40).collect())
    assert got == plain_phrases(rows, 8, 40) and len(got) > 60
    assert mine_phrases(texts([], "text string, lang string")).count() == 0
