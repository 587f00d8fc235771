"""Language, quality rules, near copies and passages on small made-up texts, against
plain versions of the same work."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from feedmart.llm.language import fit_dictionaries, predict_language
from feedmart.llm.near_copies import covering_masks, fingerprint_text, group_near_copies, link_fingerprints
from feedmart.llm.quality_rules import learn_rules, matches, text_counts, verdict

WORDS = {"en": "the of and river house with under morning light when they walked home".split(),
         "de": "der und die nicht Haus Morgen unter Licht wenn gehen zwischen Fluss".split()}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_language_on_held_out_texts(texts):
    rng = random.Random(3)
    taught = texts([(prose(rng, k, 60), k) for k in WORDS for _ in range(30)] + [(None, "en"), ("x", None)], "text string, lang string")
    fitted = fit_dictionaries(taught)
    assert set(fitted) == set(WORDS)
    asked = [(i, prose(rng, k, 40), k) for i, k in enumerate(["en", "de"] * 20)] + [(98, None, "und"), (99, "12 !?", "und"), (97, "", "und"), (96, "½ 12", "und")]
    rows = texts(asked, "doc_id long, text string, want string").select("want", predict_language("text", fitted).alias("p")).collect()
    assert all(r.p.lang_pred == r.want and 0 <= r.p.score <= 1 and r.p.rejected == (r.want == "und") for r in rows)
    assert fit_dictionaries(taught.limit(0)) == {}


def plain_counts(text):
    text = text or ""
    words = [w for w in text.encode().split()]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_text_counts_equal_plain_ones():
    rng = random.Random(5)
    samples = [None, "", "a", "é ß x |<>|", "l\nl\n \n \nl", "a b c d e f g h " * 2, "a " * 9]
    samples += [" ".join(rng.choice("abc") for _ in range(rng.randrange(80))) for _ in range(60)]
    for text in samples:
        assert text_counts(text) == plain_counts(text), text


def test_rules_find_the_planted_condition(spark):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame({"n_words": rng.integers(20, 900, 3000).astype(float), "word_length": rng.normal(5, 1, 3000),
                         "symbols_per_word": rng.random(3000), "dup_lines": 0.0, "repeat_share": rng.random(3000)})
    poor = ((rows.symbols_per_word > 0.7) & (rows.n_words < 400)).to_numpy()
    rules = learn_rules(rows, poor)
    found = np.any([matches(r, rows) for r in rules], axis=0)
    assert (found == poor).mean() > 0.97 and "CASE WHEN" in str(verdict(rules))
    assert learn_rules(rows, np.zeros(3000, bool)) == []


def test_fingerprint_equals_plain_vote():
    for text in ("one", "One TWO three four five", "a b a b a b a b", "É é x"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint_text(text) % (1 << 64) == want
    assert fingerprint_text(None) == fingerprint_text(" ") == 0


def test_every_pair_within_two_bits_meets_in_a_table():
    masks = covering_masks()
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(64))


def test_links_connect_what_all_pairs_connect(spark, texts):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0}
    for _ in range(200):  # chains of near fingerprints
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = {p: p - (1 << 64) * (p >> 63) for p in prints}

    def groups(links):
        name = {p: p for p in signed.values()}
        for _ in name:
            for a, b in links:
                name[a] = name[b] = min(name[a], name[b])
        return name
    close = [(signed[a], signed[b]) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    found = [(r.a, r.b) for r in link_fingerprints(texts([(p,) for p in signed.values()], "fp long")).collect()]
    assert set(map(frozenset, found)) <= set(map(frozenset, close)) and groups(found) == groups(close)


def test_near_copies_with_nulls_and_repeats(texts):
    rows = [(5, "same text here again"), (3, "Same TEXT here again"), (7, None), (6, " "), (9, "quite another one"), (9, "quite another one")]
    got = sorted((r.doc_id, r.component_id) for r in group_near_copies(texts(rows)).collect())
    assert got == [(3, 3), (5, 3), (6, 6), (7, 6), (9, 9), (9, 9)]
    assert group_near_copies(texts([])).count() == 0
