"""Operators that compare documents, vectors or files, against brute force. All texts are made up for the tests."""
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import licenses, line_runs, mixing, repeated_units, simhash, vector_join
from ledgerline.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, name string"


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, None, source, 0, "x") for i, t in enumerate(texts)], DOCS)


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_random_links(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)]
    want = components({n for pair in links for n in pair}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "p long, q long"), "p", "q").collect()}
    assert got == {n: c for n, c in want.items() if n != c}


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(6)
    base = " ".join(f"w{draw.randrange(900)}" for _ in range(400))
    texts = [None, "", "one two", "One\tTWO"] + [" ".join(f"w{draw.randrange(900)}" for _ in range(50)) for _ in range(40)]
    for _ in range(60):
        words = base.split()
        words[draw.randrange(400)] = "changed"
        texts.append(" ".join(words))
    prints = {i: simhash.fingerprint(t or "") % 2**64 for i, t in enumerate(texts)}
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = simhash.simhash_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(texts) - 20


@pytest.mark.parametrize("max_bits", [0, 1, 2, 4])
def test_anchors_lose_no_similar_fingerprint(spark, max_bits):
    draw = random.Random(max_bits)
    words = {0, 2**64 - 1}
    for _ in range(40):
        word = draw.getrandbits(64)
        words.add(word)
        for _ in range(5):
            other = word
            for bit in draw.sample(range(64), draw.randrange(1, 6)):
                other ^= 1 << bit
            words.add(other)
    signed = {w - 2**64 if w >= 2**63 else w for w in words}
    got = {frozenset((r.a, r.b)) for r in simhash.similar_fingerprints(spark.createDataFrame([(w,) for w in signed], "fingerprint long"), max_bits).collect()}
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 64)
    draw = np.random.default_rng(8)
    x = draw.normal(size=(700, 8))
    x[300:500] = x[:200] + draw.normal(size=(200, 8)) * 0.15
    x[500:560] = x[5] + draw.normal(size=(60, 8)) * 0.1
    x[560:600] = x[7]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(700, None, 1), (701, [0.0] * 8, 1), (702, [float("nan")] * 8, 1), (703, rows[1][1], None), (704, [None] + [1.0] * 7, 0), (705, [], 0), (706, [1.0, 2.0], 0)]
    unit = np.array([r[1] for r in rows[:700]], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(700)[:, None] % 2 == np.arange(700)[None] % 2) & ~np.eye(700, dtype=bool)
    want = components(range(707), list(zip(*(a.tolist() for a in np.nonzero(near)))))
    got = vector_join.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(got) == 707
    for r in got:
        assert r.n_links == (near[r.vec_id].sum() if r.vec_id < 700 else 0)
        assert r.component_id == want[r.vec_id] and r.kept == (r.vec_id == r.component_id)


def plain_line_dedup(texts, min_words):
    """Delete every stretch of lines of enough words that occurs at an earlier place."""
    lines = [t.split("\n") if t is not None else [] for t in texts]
    seen, gone = {}, set()
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[i:j]) >= min_words and seen.setdefault(tuple(own[i:j]), (d, i)) != (d, i):
                    gone |= {(d, k) for k in range(i, j)}
    return [None if t is None else "\n".join(x for i, x in enumerate(own) if (d, i) not in gone) for d, (t, own) in enumerate(zip(texts, lines))]


def test_line_runs_match_plain_dedup(spark):
    draw = random.Random(9)
    for words in (1, 5, 12):
        texts = ["\n".join(draw.choice(["", "a", "b c", "d e f", "g h i j", f"u{draw.random()}"]) for _ in range(draw.randrange(12))) for _ in range(40)] + [None, ""]
        got = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(docs_of(spark, texts), words).collect()}
        assert got == dict(enumerate(plain_line_dedup(texts, words)))


def test_line_runs_count_characters_of_text_without_spaces(spark):
    shared = "今天天气很好我们去公园散步然后回家吃饭\nวันนี้อากาศดีเราไปเดินเล่นที่สวนสาธารณะ"
    texts = [f"a\n{shared}\nb", f"c\n{shared}\nd", f"e\n{shared[:19]}\nf"]
    got = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(docs_of(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "c\nd", 2: texts[2]}


def test_line_runs_of_empty_and_repeated_rows(spark):
    assert line_runs.remove_repeated_runs(docs_of(spark, ["x"]).where("false")).count() == 0
    docs = docs_of(spark, ["only line here " * 30, "other"])
    assert {r.text for r in line_runs.remove_repeated_runs(docs.union(docs)).collect()} == {"only line here " * 30, "other"}


def test_repeated_units_are_cut_with_their_offsets(spark):
    shared = "This sentence of eight words is shared here."
    texts = [f"Start. {shared} End of it.", f"Other.\n{shared.upper()}\nRest stays.", None, "", f"{shared} {shared}"]
    got = {r.doc_id: r for r in repeated_units.remove_repeated_units(docs_of(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].removed == []
    assert got[1].text == "Other.\n\nRest stays." and [tuple(s) for s in got[1].removed] == [(7, 7 + len(shared), 0)]
    assert (got[2].text, got[3].text, got[4].text) == (None, "", " ")
    assert repeated_units.remove_repeated_units(docs_of(spark, ["x"]).where("false")).count() == 0


def test_repeated_lines_and_paragraphs_of_short_sentences_are_cut(spark):
    line = "Who is there? It is me. Come in. Sit down now."
    verse = "the moon is up\nthe lake is still\n  no wind at all"
    chinese = "今天天气很好我们去公园。"
    texts = [f"{line}\nfirst\n\n{verse}\n\n{chinese}", f"second\n{line}\n\n{verse}\n\nend {chinese}", "Who is there? It is me.\nthe moon is up"]
    got = {r.doc_id: r for r in repeated_units.remove_repeated_units(docs_of(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[2].text == texts[2]
    assert got[1].text == f"second\n\n\n\n\nend {chinese}"
    again = {r.doc_id: r.text for r in repeated_units.remove_repeated_units(docs_of(spark, [chinese, f"前。{chinese}"])).collect()}
    assert again == {0: chinese, 1: "前。"}


def test_mixture_meets_repeat_limit_and_keeps_all(spark):
    big, small = docs_of(spark, ["w " * 10] * 900, "big"), docs_of(spark, ["w " * 10] * 100, None).withColumn("doc_id", F.col("doc_id") + 5000)
    plan = mixing.mixture_plan(big.union(small), max_repeats=2.0).collect()
    copies = {s: [r for r in plan if r.source == s] for s in ("big", None)}
    assert len(copies["big"]) == len({r.doc_id for r in copies["big"]}) == 900
    assert len({r.doc_id for r in copies[None]}) == 100 and abs(len(copies[None]) - 200) <= 2
    first_half = [r for r in plan if r.position < 0.5]
    assert 0.4 < len(first_half) / len(plan) < 0.6


def test_mixture_meets_entropy_budget_and_odd_rows(spark):
    sources = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    exponent = mixing.find_exponent(sources, entropy=0.9)
    p = np.array([0.9, 0.1]) ** exponent
    p /= p.sum()
    assert abs(-(p * np.log2(p)).sum() - 0.9) < 1e-3
    docs = docs_of(spark, ["w " * 10] * 200 + [None, ""])
    assert abs(mixing.mixture_plan(docs, budget=500).count() - 51) <= 1
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mixture_plan(docs.where("false")).count() == 0


def test_licenses_own_inherited_and_none(spark):
    rows = [(1, "p/LICENSE", "Some words.\nReleased under the MIT License."), (2, "p/a/b/x.txt", "plain text of no license"), (3, "p/a/LICENSE.txt", "licensed under the apache license version 2 0"),
            (4, "q/y.txt", "A line\n# Licensed under CC BY-NC 4.0.\nmore"), (5, "q/z.txt", None), (6, None, ""), (7, "p/z.txt", "text")] + [(100 + i, f"r/{i}", "filler of other words") for i in range(50)]
    got = {r.doc_id: (r.license, r.found) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert {i: got[i] for i in range(1, 8)} == {1: ("MIT", "own"), 2: ("Apache-2.0", "inherited"), 3: ("Apache-2.0", "own"), 4: ("CC-BY-NC-4.0", "own"), 5: (None, None), 6: (None, None), 7: ("MIT", "inherited")}
    assert len(got) == 57
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_licenses_of_full_texts_headers_and_tags(spark):
    # Copyright holders are made up for the test.
    comment = lambda text: "".join(f"# {line}\n" for line in text.splitlines()) + "import os\n" + "value = os.name\n" * 50
    holder = "Copyright (c) 2020, Jo Sample. All rights reserved.\n\n"
    rows, want = [], {}

    def add(path, text, license):
        rows.append((len(rows), path, text))
        want[len(rows) - 1] = license

    for path in sorted(licenses.FULL_TEXTS.glob("*.txt")):
        add(f"{path.stem}/LICENSE", holder + path.read_text(), path.stem)
        add(f"{path.stem}/a/b.py", "x = 1", path.stem)
        add(f"heads/{path.stem}.py", comment(holder + path.read_text()), path.stem)
    gnu = """This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation, either version {} of the License, or\n(at your option) any later version."""
    add("h/a.py", comment("Copyright 2020 Jo Sample\n\n" + gnu.format("General Public License", 3)), "GPL-3.0")
    add("h/b.py", comment(gnu.format("Lesser General Public License", "2.1")), "LGPL-2.1")
    add("h/c.c", "/* SPDX-License-Identifier: MIT */\nint x;", "MIT")
    add("h/d.c", "// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\nint x;", "GPL-2.0 WITH Classpath-exception-2.0")
    add("h/e.txt", "Copyright (c) 2020 X. All rights reserved.", "Proprietary")
    add("i/COPYING", "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n" + (licenses.FULL_TEXTS / "GPL-3.0.txt").read_text().split("\n", 3)[3], "AGPL-3.0")
    add("j/COPYING", "GNU GENERAL PUBLIC LICENSE", "GPL")
    add("k/LICENSE", "You may read the guide to this house and the list of all rooms in it.\n" * 30, None)
    rows += [(1000 + i, f"r/{i}", "filler of other words") for i in range(50)]
    got = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert {i: got[i] for i in want} == want
