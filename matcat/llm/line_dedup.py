"""Removes lines that repeat or nearly repeat an earlier line, by an exact similarity join.

Lines are compared as sets of white-space separated words.  A line goes if a
line before it (smaller document id, then smaller line number) has a Jaccard
similarity of ``THRESHOLD`` or more; this is judged on the input, not on what
is left.  Lines with equal word sets are one row of the join.

Near copies of one line would all pair up with each other, so crowds of them
are settled first: sets that share two neighbours among their four smallest or
four largest word hashes with many others are compared with the earliest of these alone.  A set
found similar to it goes, and no longer looks for a partner, but stays one for
all sets that still do.

For these, words are ordered from rare to frequent, and two sets that similar
share a word among the first few (prefix filter), early enough (positional
filter) and have similar sizes (length filter).  Each set also has 64 parity
bits, every word turning one over: as many bits as differ, so many words at
least are in only one of two sets, which rules out most chance matches inside
the join.  Long lines differ in more words than 64 bits can tell from chance, so
their sets have 64 more.  The pairs left are held against 256 such bits, and what passes is
verified on the words: first each set with the earlier one whose parity is
closest, then those still undecided with all their earlier ones.

Defined results: null texts stay null; a line without words never goes; rows
without an id come first; repeated rows count as one document, so they don't
remove each other's lines.  Other columns are kept whatever their names, but
n_lines and n_removed_lines are replaced.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.session import delete_folder, stored, work_path

THRESHOLD = 0.8
SPACE = r"[\x20\x09-\x0D]+"
#: Words are ranked by how frequent their hash bucket is.
BUCKETS = 1 << 16
#: Sets of more words than this have their parity in two halves.
HALVED = 80
#: So many sets that share two of their outermost word hashes are compared with the earliest of them first.
CROWD = 8


def _words(text: Column) -> Column:
    """The words of ``text``, and empty ones where blanks meet."""
    # Blanks alone need no pattern to split at.
    return F.when(text.rlike(r"[\x09-\x0D]"), F.split(text, SPACE)).otherwise(F.split(text, " "))


def _word_hashes(line: Column) -> Column:
    return F.array_remove(F.array_distinct(F.transform(_words(line), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _once(value: Column) -> Column:
    """``value`` as a column that later steps read instead of working it out each time."""
    return F.explode(F.array(value))


def _lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(id, doc, no, line) of every line; ``doc`` tells rows apart by id and text."""
    own = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("doc"), F.col(text).alias("t"))
    return own.select("id", "doc", F.posexplode(F.split("t", "\n")).alias("no", "line"))


def _may_be_similar(x: str, y: str) -> Column:
    """False if the sizes and parity bits of two sets (columns n, parity and half of ``x`` and ``y``) rule it out."""
    na, nb = F.col(f"{x}.n"), F.col(f"{y}.n")
    either, half = (F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}")) for c in ("parity", "half"))
    most = na + nb - _overlap(na + nb) * 2
    halves = (F.least(na, nb) <= HALVED) | (F.bit_count(half) + F.bit_count(half.bitwiseXOR(either)) <= most)
    return (F.least(na, nb) >= F.greatest(na, nb) * THRESHOLD - 1e-9) & (F.bit_count(either) <= most) & halves


def _overlap(sizes: Column) -> Column:
    """How many words two similar sets share at least, by the sum of their sizes."""
    return F.ceil(sizes * (THRESHOLD / (1 + THRESHOLD)) - 1e-9)


def similar_sets(lines: DataFrame) -> DataFrame:
    """Word sets of ``lines`` (columns set, n, parity, half, prefix, settled) that differ but may be similar: (a, b).

    Pairs of two settled sets are left out.
    """
    entries = lines.where("n > 3").select("set", "n", "parity", "half", "settled", F.posexplode("prefix").alias("at", "word"))
    # The smaller set of a pair needs a shorter prefix: it has to share more of its words.
    shorter = F.col("at") <= F.col("n") - F.ceil(F.col("n") * (2 * THRESHOLD / (1 + THRESHOLD)) - 1e-9)
    # A settled set is on one side only, whether it is the smaller one or not.
    x, y = entries.where("not settled").alias("x"), entries.where(F.col("settled") | shorter).alias("y")
    na, nb = F.col("x.n"), F.col("y.n")
    return x.join(y, F.col("x.word") == F.col("y.word")).where(
        (F.col("y.settled") | (na > nb) | ((na == nb) & (F.col("x.set") < F.col("y.set")))) & _may_be_similar("x", "y")
        & (F.least(na - F.col("x.at"), nb - F.col("y.at")) >= _overlap(na + nb))
    ).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def crowded_sets(sets: DataFrame) -> DataFrame:
    """(later, earlier): sets (columns set, n, parity, half, first, ends) in a crowd that may be similar to its earliest set."""
    filed = sets.where("n > 3").select("set", "n", "parity", "half", "first", F.explode(F.array_distinct("ends")).alias("end"))
    crowds = filed.groupBy("end").agg(F.count("*").alias("size")).where(F.col("size") >= CROWD).select("end")
    members = filed.join(crowds, "end")
    leaders = members.groupBy("end").agg(F.min(F.struct("first", "set", "n", "parity", "half")).alias("leader"))
    led = members.alias("x").join(leaders, "end").where((F.col("x.set") != F.col("leader.set")) & _may_be_similar("x", "leader"))
    return led.select(F.col("x.set").alias("later"), F.col("leader.set").alias("earlier")).distinct()


def _wide_parity(words: Column) -> Column:
    """256 parity bits of a set, as four longs: too many for two words to share one often."""
    return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.aggregate(
        F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(3) == i), F.lit(0).cast("long"),
        lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))),
    ))


def _hashes_of(sets: DataFrame, docs: DataFrame, text: str, key: str) -> DataFrame:
    """(set, hashes): the word hashes of ``sets`` (columns set, doc, no), from the documents that hold them."""
    asked = sets.groupBy("doc").agg(F.collect_list(F.struct("set", "no")).alias("asked"))
    held = docs.select(F.xxhash64(key, text).alias("doc"), F.col(text).alias("text")).join(asked, "doc").dropDuplicates(["doc"])
    lines = held.select("asked", _once(F.split("text", "\n")).alias("lines"))
    found = lines.select(F.explode(F.transform("asked", lambda s: F.struct(s["set"].alias("set"), F.get("lines", s["no"]).alias("line")))).alias("s"))
    return found.select("s.set", _once(_word_hashes(F.col("s.line"))).alias("hashes"))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(later): the sets of ``pairs`` (later, earlier) that are similar to their partner."""
    both = pairs.join(texts.select(F.col("set").alias("later"), F.col("hashes").alias("x")), "later").join(
        texts.select(F.col("set").alias("earlier"), F.col("hashes").alias("y")), "earlier"
    )
    sized = both.select("later", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
    return sized.where(F.col("shared") >= (F.col("sizes") - F.col("shared")) * THRESHOLD - 1e-9).select("later").distinct()


def deduplicate_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the later of similar lines removed from ``text``, and n_lines and n_removed_lines (long)."""
    spark = docs.sparkSession
    folder = work_path(spark, "lines")

    def saved(df: DataFrame, name: str) -> DataFrame:
        return stored(df, f"{folder}/{name}")

    every = docs.select(F.explode(_words(F.col(text))).alias("word"))
    counted = every.groupBy(F.xxhash64("word").bitwiseAND(BUCKETS - 1).alias("bucket")).agg(F.count("*").alias("n"))
    held = {r["bucket"]: r["n"] for r in counted.collect()}  # one row per bucket
    rank = [0] * BUCKETS
    for place, bucket in enumerate(sorted(range(BUCKETS), key=lambda b: (held.get(b, 0), b))):
        rank[bucket] = place << 47
    ranks = F.from_json(F.lit(json.dumps(rank)), "array<long>")

    lines = _lines(docs, text, key).select("id", "doc", "no", _once(F.sort_array(_word_hashes(F.col("line")))).alias("words"))
    # The rank of a word's bucket, then the rest of its hash: ascending order is rare first.
    ordered = F.sort_array(F.transform("words", lambda h: F.get(ranks, h.bitwiseAND(BUCKETS - 1).cast("int")).bitwiseOR(F.shiftrightunsigned(h, 17))))
    n = F.size("words")
    sets = saved(lines.where(n > 0).select(
        "id", "doc", "no", F.xxhash64("words").alias("set"), n.alias("n"),
        F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, int(w & 63)))").alias("parity"),
        # The parity of about half of the words; that of the others is what it takes to ``parity``.
        F.when(n > HALVED, F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft((w >> 6) & 1L, int(w & 63)))")).otherwise(0).alias("half"),
        # 31 bits tell words apart well enough to find pairs, and take half the space.
        F.transform(F.slice(ordered, F.lit(1), (n - F.ceil(n * THRESHOLD) + 1).cast("int")), lambda w: w.bitwiseAND((1 << 31) - 1).cast("int")).alias("prefix"),
        F.array(*[F.xxhash64(F.get("words", at), F.get("words", at + 1)) for at in (F.lit(0), F.lit(2), n - 4, n - 2)]).alias("ends"),
    ), "sets")
    place = F.struct("id", "doc", "no")
    different = saved(sets.groupBy("set").agg(F.min(place).alias("first"), *[F.first(c).alias(c) for c in ("n", "parity", "half", "prefix", "ends")]), "different")
    places = saved(sets.select("id", "doc", "no", "set"), "places")
    delete_folder(spark, f"{folder}/sets")
    firsts = different.select("set", "first")

    def hashes_of(pairs: DataFrame, name: str) -> DataFrame:
        """The hashes of all sets in ``pairs``, with their first place."""
        wanted = pairs.select(F.col(pairs.columns[0]).alias("set")).union(pairs.select(pairs.columns[1])).distinct()
        # Written tables have a known size, so Spark moves the texts only where these are large too.
        known = saved(wanted.join(firsts, "set").select("set", "first", "first.doc", "first.no"), f"{name}_places")
        return saved(_hashes_of(known, docs, text, key).join(known.select("set", "first"), "set"), f"{name}_hashes")

    crowded = saved(crowded_sets(different), "crowded")
    settled = saved(_verified(crowded, hashes_of(crowded, "crowded")), "settled")
    state = different.join(settled.select(F.col("later").alias("set"), F.lit(True).alias("gone")), "set", "left")
    pairs = saved(similar_sets(state.withColumn("settled", F.col("gone").isNotNull())), "pairs")

    texts = hashes_of(pairs, "paired")
    marks = saved(texts.select("set", "first", F.size("hashes").alias("n"), _wide_parity(F.col("hashes")).alias("bits")), "marks")
    a, b = marks.alias("x"), marks.alias("y")
    near = pairs.join(a, F.col("a") == F.col("x.set")).join(b, F.col("b") == F.col("y.set"))
    apart = sum(F.bit_count(F.get("x.bits", i).bitwiseXOR(F.get("y.bits", i))) for i in range(4))
    sizes = F.col("x.n") + F.col("y.n")
    b_later = F.col("x.first") < F.col("y.first")
    asked = near.where(apart <= sizes - _overlap(sizes) * 2).select(
        F.when(b_later, F.col("b")).otherwise(F.col("a")).alias("later"), F.when(b_later, F.col("a")).otherwise(F.col("b")).alias("earlier"), apart.alias("apart"),
    )
    asked = saved(asked.join(settled, "later", "left_anti"), "asked")
    closest = saved(_verified(asked.groupBy("later").agg(F.min_by("earlier", "apart").alias("earlier")), texts), "closest")
    others = saved(_verified(asked.join(closest, "later", "left_anti"), texts), "others")
    later = settled.union(closest).union(others).select(F.col("later").alias("set"), F.lit(True).alias("later"))

    fate = firsts.join(later, "set", "left")
    gone = saved(places.join(fate, "set").where(F.col("later") | (place != F.col("first"))).select("doc", "no").groupBy("doc").agg(F.array_sort(F.collect_set("no")).alias("gone")), "gone")
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(key, text).alias("doc")).join(gone, "doc", "left")
    return _without(whole, docs.columns, text)


def _without(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The ``columns`` of ``row``, with the lines numbered in ``gone`` (ascending) cut out of ``text``."""
    docs = docs.select("row", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"), _once(F.split(F.col("row").getField(text), "\n")).alias("lines"))
    old, lines, gone = F.col("row").getField(text), F.col("lines"), F.col("gone")
    # The stretches between removed lines, so that the work is one pass however many go.
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    stretches = F.transform(F.sequence(F.lit(1), F.size(gone) + 1), lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1))
    new = F.when(F.size(gone) == 0, old).otherwise(F.array_join(F.flatten(stretches), "\n"))
    counts = {"n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"), "n_removed_lines": F.size(gone).cast("long")}
    kept = [(new if c == text else F.col("row").getField(c)).alias(c) for c in columns if c not in counts]
    return docs.select(*kept, *[c.alias(name) for name, c in counts.items()])
