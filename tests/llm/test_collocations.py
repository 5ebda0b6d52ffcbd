"""Collocations against brute force. All texts are made up for the tests."""
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import collocations as module
from ledgerline.llm.collocations import collocations

DOCS = "doc_id long, text string, lang string, n long, first string"


def plain(docs, min_count, top, covered):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = {}
    for (lang, *phrase), a in counts.items():
        if len(phrase) < 2 or a < min_count:
            continue
        if len(phrase) == 2 and any(len(o) == 3 and lo == lang and n >= min_count and phrase in (o[:2], o[1:]) and 100 * n >= covered * a for (lo, *o), n in counts.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
            for lang, rows in out.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("budget, at_once, top", [(1_000_000, 200_000, 2000), (50, 7, 12)])
def test_collocations_match_plain_counting(spark, monkeypatch, budget, at_once, top):
    monkeypatch.setattr(module, "BUDGET", budget)
    monkeypatch.setattr(module, "COUNTED_AT_ONCE", at_once)
    draw = random.Random(13)
    words = ["The", "the", "new", "york", "city", "é", "漢", "a b", "\x01", "don't", "x"]
    docs = [(draw.choice(["", "\t "]).join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", ", ", "\n", "\x0b", ". "]) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, "a b"]))
            for _ in range(300)]
    docs += [("new york city " * 3000, "en"), (None, "en"), ("", "fr"), ("..;;", "fr"), ("one", "it"), ("tie b " * 10 + ". tie a " * 10, "la")] + [("same text again", "nl")] * 12
    table = spark.createDataFrame([(1, text, lang, 5, "clash") for text, lang in docs], DOCS)
    got = [tuple(r) for r in collocations(table, top=top).collect()]
    want = plain(docs, 10, top, 50)
    assert len(got) == len(want) and set(got) == want
    assert any(len(r[2].split(" ")) == 3 for r in got) and any(len(r[2].split(" ")) == 2 for r in got)


def test_products_past_64_bits_stay_exact(spark):
    big = 3 * 10**12 + 7
    row = spark.createDataFrame([(big, big + 5, big + 9)], "a long, l long, r long").select(module._score("a", "l", "r").alias("s")).first()
    assert row.s == 10**6 * big * big // ((big + 5) * (big + 9))


def test_tables_without_phrases_give_no_rows(spark):
    table = spark.createDataFrame([(1, None, "en", 0, ""), (2, "a", None, 0, "")], DOCS)
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0
