"""Homomorphic fingerprints: a text is the sum of its paragraphs' vectors.

A text's fingerprint is the sum of its paragraphs' vectors, so the order of
paragraphs does not matter, and inserting or deleting a paragraph adds or
subtracts its vector.  A paragraph's vector has two parts.  ``WIDE_LANES``
hashes of the whole paragraph, summed modulo 2**32, tell different multisets
of paragraphs apart.  128 narrow lanes, summed modulo 2**16, come from its
pieces of ``PIECE_CHARS`` characters: since every lane gains 1 with even odds,
lanes minus half the number of pieces behave like random projections, and
their cosine estimates how alike two texts are.

A vector is an array of longs: the narrow lanes, two in each, the wide lanes,
then the number of pieces.
Defined results: a null or empty text is the zero vector, as is one of line
breaks only; two zero vectors are alike (1), a zero and another one are not (0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.session import stored, work_path

PIECE_CHARS = 64
#: Lanes lie 32 bits apart, so sums never carry from one into the next.
LANES = 0x0000000100000001
SEEDS = 2
WIDE_LANES = 8
LOW_32 = 0xFFFFFFFF


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def vector(text: Column | str) -> Column:
    """The summed vector of a text column."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^\\n]{{1,{PIECE_CHARS}}}"), F.lit(0))

    def lane_sums(pieces: Column, seed: int) -> Column:
        return _with(
            F.transform(pieces, lambda p: F.xxhash64(p, F.lit(seed))),
            lambda hashes: F.transform(
                F.sequence(F.lit(0), F.lit(31)),
                lambda i: F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a + F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(LANES))),
            ),
        )

    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")

    def wide_sum(i: int) -> Column:
        return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda a, p: (a + F.xxhash64(p, F.lit(SEEDS + i)).bitwiseAND(LOW_32)).bitwiseAND(LOW_32))

    wide = F.array(*[wide_sum(i) for i in range(WIDE_LANES)])
    return _with(pieces, lambda p: F.concat(*[lane_sums(p, s) for s in range(SEEDS)], wide, F.array(F.size(p).cast("long"))))


def _lanewise(a: Column | str, b: Column | str, sign: int) -> Column:
    """``a`` plus or minus ``b``, the wide lanes modulo 2**32."""
    narrow = 32 * SEEDS
    total = F.zip_with(a, b, lambda x, y: x + y * sign)
    return F.transform(total, lambda x, i: F.when((i >= narrow) & (i < narrow + WIDE_LANES), x.bitwiseAND(LOW_32)).otherwise(x))


def added(a: Column | str, b: Column | str) -> Column:
    """The vector of both texts' paragraphs together."""
    return _lanewise(a, b, 1)


def removed(a: Column | str, b: Column | str) -> Column:
    """The vector of what is left of ``a`` once the paragraphs of ``b``, all of them in ``a``, are deleted."""
    return _lanewise(a, b, -1)


def digest(v: Column | str) -> Column:
    """A vector as text: four hex digits per narrow lane, eight per wide one."""
    lanes = F.transform(F.slice(v, 1, 32 * SEEDS), lambda x: F.lpad(F.hex(F.shiftright(x, 16).bitwiseAND(0xFFFF0000) + x.bitwiseAND(0xFFFF)), 8, "0"))
    wide = F.transform(F.slice(v, 32 * SEEDS + 1, WIDE_LANES), lambda x: F.lpad(F.hex(x), 8, "0"))
    return F.lower(F.array_join(F.concat(lanes, wide), ""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated cosine of two texts' paragraph counts, from 0 to 1."""

    def centred(v: Column | str) -> Column:
        n = F.element_at(v, -1)
        low = F.transform(F.slice(v, 1, 32 * SEEDS), lambda x: (x.bitwiseAND(0xFFFFFFFF) * 2 - n).cast("double"))
        high = F.transform(F.slice(v, 1, 32 * SEEDS), lambda x: (F.shiftright(x, 32) * 2 - n).cast("double"))
        return F.concat(low, high)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    def cosine(x: Column, y: Column) -> Column:
        size = F.sqrt(dot(x, x)) * F.sqrt(dot(y, y))
        return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / size))).otherwise(0.0)

    a, b = (F.col(v) if isinstance(v, str) else v for v in (a, b))
    return F.when(a == b, 1.0).otherwise(_with(centred(a), lambda x: _with(centred(b), lambda y: cosine(x, y))))


def compare_versions(docs: DataFrame, key: str = "doc_id", text: str = "text", edited: str = "edited", other: str = "following") -> DataFrame:
    """Fingerprints of two versions of each text, and how alike it is to the second version and to another row's text.

    ``other`` names the other row by its key; where it is null or unknown,
    near_next is null.  Of rows with that key, the smallest vector counts.
    """
    vectors = stored(docs.select(
        key, F.col(other).alias("_other"), F.length(F.coalesce(text, F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce(edited, F.lit("")), 256).alias("edited_sha256"), vector(F.col(text)).alias("own"), vector(F.col(edited)).alias("new"),
    ), work_path(docs.sparkSession, "fingerprints"))
    after = vectors.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_other")).agg(F.min("own").alias("after"))
    return vectors.join(after, "_other", "left").select(
        key, "n_chars", "edited_sha256", digest("own").alias("fingerprint"), digest("new").alias("edited_fingerprint"),
        likeness("own", "new").alias("near_edited"), F.when(F.col("after").isNotNull(), likeness("own", "after")).alias("near_next"),
    )
