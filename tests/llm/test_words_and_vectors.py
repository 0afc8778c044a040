"""Spelling variants, collocations and near-duplicate vectors against plain-Python versions, on made-up rows."""

import collections
import random
import re

import numpy as np
import pytest

from matcat.llm import collocations, embedding_graph, spelling


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few letters, so that many words are one letter apart, with odd rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcàÿ") for _ in range(rng.randint(4, 7))) for _ in range(400)]
    common = vocabulary[:30]
    out = [" ".join(rng.choice(vocabulary if rng.random() < 0.5 else common) + rng.choice(["", "", ",", "\n", "\t ", " ."]) for _ in range(200)) for _ in range(40)]
    return [*out, out[0], out[0], None, "", " .,\n ", "Àbcde " * 4, "ABCDE abcde-Abcde", "x" * 5000, "a b. c d " * 12]


def table(spark, texts):
    rows = [(i, t, [None, "xx", "yy"][i % 3], "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, word string").repartition(3)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("branch_words", [20_000, 40])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, texts, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table(spark, texts)).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert any(root(w) != form[w] for w in n if form[w])


def test_collocations_equal_counts_of_every_phrase(spark, texts):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for i, text in enumerate(texts):
        lang = ["und", "xx", "yy"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    want = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= 2}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in phrases.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:25])]
    got = [tuple(r) for r in collocations.collocations(table(spark, texts), min_count=2, top=25).collect()]
    assert sorted(got) == sorted(want) and len(want) > 30


def test_scores_of_large_counts_are_exact(spark):
    big = 3_000_000_000_000
    rows = [("a\tb\txx", "", big), ("a\tc\txx", "", 1), ("b\t\txx", "", 2)]
    counted = collocations.phrase_counts(spark.createDataFrame(rows, "head string, last string, n long"), 1)
    assert {tuple(r["words"]): r["n"] for r in counted.collect()} == {(): big + 3, ("a",): big + 1, ("b",): 2, ("a", "b"): big, ("a", "c"): 1}


def test_near_vectors_equal_a_comparison_of_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_graph, "SHARD", 80)
    rng = np.random.default_rng(1)
    rows = []
    for group, size in enumerate([120, 40, 5, 2, *[1] * 40]):
        base = rng.normal(size=16)
        rows += [(base + rng.normal(size=16) * 0.12, group % 2) for _ in range(size)]
    rows += [(rows[0][0], 0)] * 70 + [(rows[0][0] * 3, 0), (rows[0][0], 1), (rows[0][0] * 1e200, 0)]
    rows = [([float(x) for x in v], label) for v, label in rows]
    odd = [(None, 0), ([], 0), ([0.0] * 16, 0), ([float("nan")] * 16, 0), ([None] * 16, 0), ([float("inf")] * 16, 0), (rows[0][0], None), (rows[0][0][:3], 0)]
    table = [(i, v, label, 7) for i, (v, label) in enumerate(rows + odd)]
    unit = np.array([v for v, _ in rows]) / np.abs([v for v, _ in rows]).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for _, label in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    least = np.arange(len(rows))
    while (new := np.minimum(least, np.where(linked, least, len(rows)).min(1))).tolist() != least.tolist():
        least = new
    links, part = [*linked.sum(1), *[0] * len(odd)], [*least, *range(len(rows), len(table))]

    got = {r["vec_id"]: r for r in embedding_graph.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, node int")).collect()}
    assert len(got) == len(table)
    found = sum(r["n_links"] for r in got.values())
    assert 0.99 * sum(links) <= found <= sum(links) and all(got[i]["n_links"] <= links[i] for i in got)
    assert [got[i]["component_id"] for i in range(len(table))] == part
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).where("false")
    assert spelling.spelling_variants(docs).count() == 0 and collocations.collocations(docs).count() == 0
    assert embedding_graph.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
