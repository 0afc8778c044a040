"""Corpus operators against plain-Python versions, on small made-up texts with odd rows."""

import base64
import collections
import functools
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from matcat.llm import bpe, components, context_tree, decontamination, language_id, line_dedup, multiset_hash, neighbours, simhash, substring_dedup, warc
from matcat.llm.repeats import document_key

SCHEMA = "doc_id long, text string, doc string, score string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared passages, copies, near copies, nulls, blanks, periodic and non-ASCII text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, line = text(40), text(12)
    out = [text(rng.randint(1, 150)) for _ in range(60)]
    for i in range(0, 60, 4):
        out[i] = f"{out[i]}\n{passage}\n{line} {rng.choice(vocabulary)}\n{out[i + 1]}"
    out += [out[0], out[0].replace("a", "b", 1), None, "", " \n\t ", "x " * 300, "y" * 900, passage, "Ünï 🎈 it's 12", line]
    return [(i * 3, t, "kept", "also kept") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_lose_all_but_the_first(docs, rows):
    seen, got = set(), {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            if (key := tuple(w[i : i + 20])) in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(key)
        kept = " ".join(a for a, g in zip(w, gone) if not g).encode()
        assert (got[doc_id]["n_symbols"], got[doc_id]["n_removed"], bytes(got[doc_id]["kept"])) == (len(w), sum(gone), kept)


def test_repeated_strings_go_everywhere(docs, rows):
    count = collections.Counter(t[i : i + 200] for r in rows for t in [(r[1] or "").encode()] for i in range(len(t) - 199))
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_strings(docs).collect()}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if count[data[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        r = got[doc_id]
        assert bytes(r["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
        assert (r["n_removed"], r["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_equal_rows_are_one_document(spark, rows):
    twice = spark.createDataFrame([(None, rows[1][1] * 9), (7, rows[2][1] * 3), (7, rows[2][1] * 3)], "doc_id long, text string")
    assert twice.select(document_key("doc_id", "text")).distinct().count() == 2
    assert len(substring_dedup.remove_repeated_passages(twice).collect()) == 3


def test_texts_without_ids_and_repeated_rows_are_cut_apart(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(str(rng.randrange(10**12)) for _ in range(n))
    passage = text(30)
    missing = [(None, f"{text(rng.randint(1, 60))} {passage} {text(5)}") for _ in range(1500)]
    again = [(7, f"{text(9)} {(shared := text(30))} {text(9)}")] * 3 + [(8, f"{text(9)} {shared} {text(9)}"), (9, "a short row")] + [(9, "a short row")]
    table = spark.createDataFrame(missing + again, "doc_id long, text string").repartition(5)
    got = collections.Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in substring_dedup.remove_repeated_passages(table).collect())
    whole = [t for _, t in missing if got[None, t]]
    assert len(whole) == 1
    want = collections.Counter((None, t if t == whole[0] else t.replace(f"{passage} ", "")) for _, t in missing)
    want += collections.Counter([again[0], (7, ""), (7, ""), (8, again[3][1].replace(f"{shared} ", "")), again[4], again[4]])
    assert got == want
    got = collections.Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in substring_dedup.remove_repeated_strings(table).collect())
    assert got[7, ""] == 3 and got[9, "a short row"] == 2


def test_lines_similar_to_an_earlier_one_go(docs, rows):
    got = {r["doc_id"]: r for r in line_dedup.deduplicate_lines(docs).collect()}
    seen = []
    for doc_id, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            own = set(words(line))
            if not any(own and 5 * len(own & s) >= 4 * len(own | s) for s in seen):
                kept.append(line)
            seen.append(own)
        assert got[doc_id]["text"] == (None if text is None else "\n".join(kept))
        assert got[doc_id]["doc"] == "kept"


def test_near_copies_of_one_line_do_not_all_pair_up(spark, monkeypatch):
    rng = random.Random(3)
    line = [f"w{k}" for k in range(40)]
    texts = []  # made up for the test: one line, each time with another word replaced by a new one
    for i in range(300):
        at = rng.randrange(40)
        texts.append(" ".join([*line[:at], f"new{i}", *line[at + 1 :]]))
    pairs, similar_sets = [], line_dedup.similar_sets
    monkeypatch.setattr(line_dedup, "similar_sets", lambda sets: pairs.append(similar_sets(sets)) or pairs[0])
    got = line_dedup.deduplicate_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {i: "" if i else t for i, t in enumerate(texts)}
    assert pairs[0].count() < 10 * len(texts)


def test_long_lines_that_share_a_rare_word_do_not_pair_up(spark, monkeypatch):
    rng = random.Random(5)
    # Made up for the test: long lines from one vocabulary, each tenth one with a near copy.
    lines = [[f"rare{i % 4}", *(f"w{k}" for k in rng.sample(range(3000), 160))] for i in range(400)]
    lines += [[*line[:-10], *(f"new{i}x{k}" for k in range(10))] for i, line in enumerate(lines[::10])]
    pairs, similar_sets = [], line_dedup.similar_sets
    monkeypatch.setattr(line_dedup, "similar_sets", lambda sets: pairs.append(similar_sets(sets)) or pairs[0])
    got = line_dedup.deduplicate_lines(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)], "doc_id long, text string"))
    assert {r["doc_id"] for r in got.where("n_removed_lines = 1").collect()} == set(range(400, 440))
    assert pairs[0].count() < 2 * 40


def test_leaks_equal_all_windows(spark, docs, rows):
    own = rows[67][1].split()
    items = [(1, " ".join(own[5:35])), (2, " ".join(own[:15] + ["zz"] + own[15:])), (3, "too short"), (4, None), (5, "never seen in any of the documents at all")]
    split = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    shingles = lambda w: collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    want = set()
    for item_id, item in items:
        n, b = len(split(item)), shingles(split(item))
        for doc_id, text, *_ in rows:
            w = split(text)
            for i in range(len(w) - n + 1 if n >= 5 else 0):
                a = shingles(w[i : i + n])
                both = sum((a & b).values())
                if both >= 0.8 * (sum(a.values()) + sum(b.values()) - both):
                    want.add((doc_id, item_id))
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert want and {(r["doc_id"], r["item_id"]) for r in found} == want


def test_simhash_groups(docs, rows):
    def fingerprint(text):
        import xxhash
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        s = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(x, 42) for x in s]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.smallest_reachable(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    made_up = {"aa": "taka", "bb": "lumo"}  # languages invented for the test
    text = lambda l: " ".join("".join(rng.choice(made_up[l]) for _ in range(4)) for _ in range(30))
    known = spark.createDataFrame([(text(l), l) for l in made_up for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    profiles = language_id.LanguageProfiles.fit(known)
    asked = [(text("aa"), "aa"), (text("bb"), "bb"), (None, "und"), ("12 !", "und"), ("", "und")]
    got = profiles.predict(spark.createDataFrame(asked, "text string, score string")).collect()
    assert [r["lang_pred"] for r in got] == [l for _, l in asked] and all(0 <= r["score"] <= 1 for r in got)
    none = language_id.LanguageProfiles.fit(known.where("false")).predict(known)
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_scores_equal_context_tree_weighting_in_plain_python(spark, docs, rows):
    depth, counts = context_tree.DEPTH, collections.Counter()
    lower = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]

    def bits(text):
        """(bits of the byte so far, bytes before it from the newest) and the next bit, for each bit of a text."""
        data = b"\xff" * depth + " ".join(lower(text)).encode() + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                yield (1 << k | data[i] >> 8 - k, data[i - depth : i][::-1]), data[i] >> 7 - k & 1

    training = [text for doc_id, text, *_ in rows if doc_id % 3]
    below = collections.defaultdict(set)
    for text in training:
        for (prefix, context), bit in bits(text):
            for d in range(depth + 1):
                counts[prefix, context[:d], bit] += 1
                below[prefix, context[:d]].add(context[: d + 1])

    @functools.cache
    def mixed(prefix, context):
        zeros, ones = counts[prefix, context, 0], counts[prefix, context, 1]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, 1
        deeper = sum(mixed(prefix, c)[0] for c in below[prefix, context])
        both = max(own, deeper) + math.log1p(math.exp(-abs(own - deeper))) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    @functools.cache
    def chance(prefix, context):
        out, seen, left = 0.5, 0, 1
        for d in range(depth + 1):
            zeros, ones = counts[prefix, context[:d], 0], counts[prefix, context[:d], 1]
            if not zeros + ones:
                break
            one, weight = (ones + 0.5) / (zeros + ones + 1), mixed(prefix, context[:d])[1]
            out, seen, left = seen + left * one, seen + left * weight * one, left * (1 - weight)
        return out

    known = collections.Counter(w for text in training for w in [*lower(text), None])
    total, distinct = sum(known.values()), len(known)
    got = {r["doc_id"]: r for r in context_tree.score_texts(docs, docs.where("doc_id % 3 > 0").select("text")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r, tokens = got[doc_id], [*lower(text), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in known for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((known[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens))
        assert r["score"] == pytest.approx(sum(math.log10(p if bit else 1 - p) for node, bit in bits(text) for p in [chance(*node)]), rel=1e-5)


def test_without_training_texts_each_bit_costs_one(docs):
    got = context_tree.score_texts(docs, docs.where("false").select("text")).collect()
    assert got and all(r["bits_per_byte"] == pytest.approx(8) for r in got)


def test_tokens_equal_the_public_library_and_decode_back(spark, docs, rows):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(bpe.read_ranks(path))}, special_tokens={})
    tokenizer = bpe.Tokenizer(spark, path)
    got = tokenizer.encode(docs).withColumn("back", tokenizer.decode("token_ids")).collect()
    for r in got:
        assert r["token_ids"] == public.encode_ordinary(r["text"] or "") and bytes(r["back"]).decode() == (r["text"] or "")


def test_multiset_hash_adds_up_in_any_order(spark):
    df = spark.createDataFrame([("a b\nc d\ne", "e\na b\nc d", "a b", "c d\ne", None)], "x string, y string, p string, q string, n string")
    v = {c: multiset_hash.vector(c) for c in "xypqn"}
    same, total, rest, empty, apart = df.select(
        v["x"] == v["y"], multiset_hash.added(v["p"], v["q"]) == v["x"], multiset_hash.removed(v["x"], v["p"]) == v["q"],
        multiset_hash.likeness(v["n"], v["n"]), multiset_hash.likeness(v["n"], v["x"]),
    ).first()
    assert same and total and rest and empty == 1 and apart == 0


def test_versions_are_compared(spark):
    """A brute-force count of lanes, on made-up texts; halves of one paragraph that change places are another text."""
    import numpy as np
    import xxhash
    half, rest = "a" * 64, "b" * 64
    texts = [(1, half + rest, rest + half, 2), (2, f"one\ntwo {half}{rest}", None, 1), (3, None, "", 9), (None, "x", "x", None), (4, "one\n\ntwo", "two\none", 2)]

    def lanes(text):
        pieces = [p for line in (text or "").split("\n") for p in (line[i : i + 64] for i in range(0, len(line), 64))]
        # The hash of a column list is each value's hash seeded with the hash so far; an int counts as four bytes.
        hashes = [[xxhash.xxh64_intdigest(s.to_bytes(4, "little"), xxhash.xxh64_intdigest(p, 42)) for p in pieces] for s in range(2)]
        return np.array([sum(h >> b & 1 for h in hs) - len(pieces) / 2 for hs in hashes for b in range(64)])

    def cosine(a, b):
        x, y = lanes(a), lanes(b)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return 1.0 if (x == y).all() else max(0.0, x @ y / size) if size else 0.0

    by_id = {i: t for i, t, *_ in texts if i}
    got = {r["doc_id"]: r for r in multiset_hash.compare_versions(spark.createDataFrame(texts, "doc_id long, text string, edited string, following long")).collect()}
    assert len(got) == len(texts)
    for i, text, edited, other in texts:
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text or ""), hashlib.sha256((edited or "").encode()).hexdigest())
        same = sorted(filter(None, (text or "").split("\n"))) == sorted(filter(None, (edited or "").split("\n")))
        assert (r["fingerprint"] == r["edited_fingerprint"]) == same
        assert abs(r["near_edited"] - cosine(text, edited)) < 1e-9
        assert r["near_next"] is None if other not in by_id else abs(r["near_next"] - cosine(text, by_id[other])) < 1e-9


def test_next_keys_go_round(docs, rows):
    ids = sorted((r[0] for r in rows), reverse=True)
    assert {r["doc_id"]: r["following"] for r in neighbours.next_keys(docs, "doc_id").collect()} == dict(zip(ids, ids[1:] + ids[:1]))


def test_archives_round_trip(spark, tmp_path, rows):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", None, "", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "z" * 100_000]
    pages = [(i, f"http://{'ab'[i % 2]}.example/{i % 2}" if i < 4 else None, h) for i, h in enumerate(html)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    warc.write_archives(table, f"{tmp_path}/w")
    got = warc.capture_history(warc.read_archives(spark, f"{tmp_path}/w")).collect()
    assert [r["page_id"] for r in got] == [4, 0, 2, 1, 3]
    last = {h or "": i for i, h in enumerate(html)}
    for r in got:
        data = (html[r["page_id"]] or "").encode()
        top = last[html[r["page_id"]] or ""]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if top == r["page_id"] else ("revisit", top))


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(warc.merge(runs, lambda x: x)) == sorted(x for r in runs for x in r)


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.remove_repeated_passages(nothing), line_dedup.deduplicate_lines(nothing), simhash.near_duplicates(nothing),
        decontamination.leaks(nothing, items), context_tree.score_texts(nothing, nothing.select("text")),
    ):
        assert result.collect() == []


def test_near_copies_are_found_without_a_broadcast(spark, capsys):
    simhash.linked_fingerprints(spark.range(100).select(F.xxhash64("id").alias("f"))).explain()
    simhash.near_duplicates(spark.range(100).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
