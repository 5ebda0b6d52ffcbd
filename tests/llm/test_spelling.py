"""Spelling variants against brute force. All texts are made up for the tests."""
import random

import pytest

from ledgerline.llm import spelling
from ledgerline.llm.spelling import neighbourhoods, reduced_keys, spelling_variants

DOCS = "doc_id long, text string, word string, n long, key string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def plain(counts):
    out = {}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v.encode()), default=None)
        out[w] = best if best and counts[best] >= 2 * n else None
    roots = {}
    for w in counts:
        last = w
        while out[last]:
            last = out[last]
        roots[w] = last
    return {w: (out[w], roots[w], counts[w], len(near[w]), counts.get(out[w])) for w in counts}


@pytest.mark.parametrize("block", [spelling.BLOCK, 64])
def test_neighbourhoods_are_full_and_without_repeats(monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    letters = [chr(96 + i) for i in range(1, spelling.SYMBOLS + 1)]  # one letter per symbol: reduced words are the words
    words = ["aaab", "hgfed", "a" * 30, "b", "abcabcah"]
    found = {i: [] for i in range(len(words))}
    for places, keys in neighbourhoods(words):
        for i, key in zip(places, keys):
            found[int(i)].append(int(key))
    for i, w in enumerate(words):
        edits = {w} | {w[:j] + w[j + 1:] for j in range(len(w))} | {w[:j] + c + w[j + 1:] for j in range(len(w)) for c in letters} | {w[:j] + c + w[j:] for j in range(len(w) + 1) for c in letters}
        assert sorted(found[i]) == sorted(int(k) for k in reduced_keys(sorted(edits)))
        assert len(set(found[i])) == len(found[i])


def test_variants_match_all_pairs(spark):
    draw = random.Random(12)
    words = {"".join(draw.choice("abné") for _ in range(draw.choice([5, 5, 6, 7]))) for _ in range(500)}
    words |= {"x" * 3000, "x" * 3001, "straße", "strasse", "colour", "color"}
    counts = {w: draw.choice([3, 3, 4, 6, 7, 13, 30, 200]) for w in sorted(words)}
    counts["colour"], counts["color"] = 3, 6
    rare, short = {"colours": 2}, {"aba": 50}
    said = [w.upper() if w.isascii() and draw.random() < 0.2 else w for w, n in (counts | rare | short).items() for _ in range(n)]
    draw.shuffle(said)
    texts = [" ".join(said[i::40]) for i in range(40)] + [None, "", "1 2 3 漢字", "\n"]
    docs = spark.createDataFrame([(i % 30, t, "clash", 1, "clash") for i, t in enumerate(texts)], DOCS)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == plain(counts)
    assert got["colour"][:2] == ("color", "color")
    assert len({root for _, root, *_ in got.values()}) > 5
    assert max(n_near for *_, n_near, _ in got.values()) >= 5


def test_tables_without_words_give_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "", 0, ""), (2, "one two", "", 0, "")], DOCS)
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
