"""Detail pages -> typed statistics per matrix; page cache read and merge; enrichment.

The HTML step (``sources.html_pages``) only yields label/value text per
page.  Typing, choosing the latest useful fetch per matrix, cache handling
and the join onto the catalog are native Spark: the per-matrix choice is a
``max(struct(...))`` aggregate, which combines map-side, so a hot group or
a matrix fetched thousands of times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matcat.functions.pynum import py_float, py_int
from matcat.functions.text import py_repr_double
from matcat.functions.times import age_micros
from matcat.sources.html_pages import PAIRS_COLUMNS, pairs_batches

# label -> (column, type); types: int (commas dropped), float, percent, bool, str
PAGE_FIELDS = {
    "Structural Rank": ("structural_rank", "int"),
    "Structural Rank Full": ("structural_rank_full", "bool"),
    "Num Dmperm Blocks": ("num_dmperm_blocks", "int"),
    "Strongly Connect Components": ("num_strong_components", "int"),
    "Num Explicit Zeros": ("num_explicit_zeros", "int"),
    "Pattern Symmetry": ("page_pattern_symmetry", "percent"),
    "Numeric Symmetry": ("page_numeric_symmetry", "percent"),
    "Cholesky Candidate": ("cholesky_candidate", "bool"),
    "Positive Definite": ("page_positive_definite", "bool"),
    "Type": ("rb_type", "str"),
    "Matrix Norm": ("matrix_norm", "float"),
    "Minimum Singular Value": ("min_singular_value", "float"),
    "Condition Number": ("condition_number", "float"),
    "Rank": ("numerical_rank", "int"),
    "sprank(A)-rank(A)": ("rank_deficiency", "int"),
    "Null Space Dimension": ("null_space_dim", "int"),
    "Full Numerical Rank?": ("full_numerical_rank", "bool"),
    "Date": ("date", "str"),
    "Author": ("author", "str"),
    "Editor": ("editor", "str"),
}
FIELD_TYPES = {col: kind for col, kind in PAGE_FIELDS.values()}
STAT_COLUMNS = [col for col, _ in PAGE_FIELDS.values()]
# Column order of the statistics table.
STATS_COLUMNS = ["group", "name", "page_id", "fetched_at", "page_status", *STAT_COLUMNS]

# Fields kept in the page cache and their types there.
CACHE_FIELDS = {
    "structural_rank": "int",
    "num_dmperm_blocks": "int",
    "page_pattern_symmetry": "float",
    "cholesky_candidate": "bool",
    "rb_type": "str",
    "date": "str",
    "condition_number": "float",
    "numerical_rank": "int",
}


def _typed(value: Column, kind: str) -> Column:
    if kind == "int":
        return py_int(F.regexp_replace(value, ",", ""))
    if kind == "float":
        return py_float(value)
    if kind == "percent":
        return py_float(F.regexp_replace(value, "%", "")) / F.lit(100.0)
    if kind == "bool":
        return F.lower(value).isin("yes", "true", "1")
    return value


def page_pair_maps(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """(kept columns, pairs map<label, value>) for every page, via the HTML step.

    Kept columns ride through the Python step, so no join back is needed
    (which also lets the step run inside a streaming query).
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema.fields)
    raw = pages.select(*keep, "html").mapInArrow(pairs_batches, f"{fields}, {PAIRS_COLUMNS}")
    return raw.select(*keep, F.map_from_arrays("labels", "values").alias("pairs"))


def page_pairs(pages: DataFrame) -> DataFrame:
    """One row per page and known label that has a value."""
    return page_pair_maps(pages).select("page_id", F.explode("pairs").alias("label", "value"))


def typed_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with its typed statistics and whether any field is set."""
    maps = page_pair_maps(pages, keep=("page_id", "group", "name", "fetched_at"))
    typed = maps.select(
        "page_id", "group", "name", "fetched_at",
        *[_typed(F.element_at("pairs", F.lit(label)), kind).alias(col) for label, (col, kind) in PAGE_FIELDS.items()],
    )
    has_field = F.lit(False)
    for col in STAT_COLUMNS:
        has_field = has_field | F.col(col).isNotNull()
    return typed.withColumn("has_field", has_field)


def page_ingest(pages: DataFrame) -> DataFrame:
    """One statistics row per exact (group, name): the latest useful fetch.

    Useful fetches (at least one field) win over useless ones; among them
    the greatest fetched_at, then page_id.  A matrix with no useful fetch
    gets page_status no_data and null fields (page_id of its latest fetch).
    """
    fetches = typed_fetches(pages)
    best = F.max(F.struct("has_field", "fetched_at", "page_id", *STAT_COLUMNS)).alias("b")
    chosen = fetches.groupBy("group", "name").agg(best)
    ok = F.col("b.has_field")
    return chosen.select(
        "group",
        "name",
        F.col("b.page_id").alias("page_id"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.when(ok, "ok").otherwise("no_data").alias("page_status"),
        *[F.when(ok, F.col(f"b.{c}")).alias(c) for c in STAT_COLUMNS],
    )


def _json_field(v: Column, key: str, kind: str) -> Column:
    item = F.try_variant_get(v, f"$.{key}", "variant")
    t = F.schema_of_variant(item)
    if kind == "int":
        ok = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
        # A variant holds 5.0 as a whole number; the text tells it from 5.
        whole = F.get_json_object("fields", f"$.{key}").rlike(r"^-?[0-9]+$")
        return F.when(ok & whole, F.try_variant_get(v, f"$.{key}", "bigint"))
    if kind == "float":
        ok = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(ok, F.try_variant_get(v, f"$.{key}", "double"))
    if kind == "bool":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, f"$.{key}", "boolean"))
    return F.when(t == "STRING", F.try_variant_get(v, f"$.{key}", "string"))


def usable_cache(cache: DataFrame) -> DataFrame:
    """Cache rows whose fields are a JSON object and whose key holds a slash."""
    v = F.try_parse_json("fields")
    parsed = cache.select("cache_key", "cached_at", "fields", v.alias("v")).where(
        F.schema_of_variant("v").startswith("OBJECT") & (F.instr("cache_key", "/") > 0)
    )
    return parsed.select(
        "cache_key",
        F.substring_index("cache_key", "/", 1).alias("group"),
        F.col("cache_key").substr(F.instr("cache_key", "/") + 1, F.length("cache_key")).alias("name"),
        "cached_at",
        *[_json_field(F.col("v"), k, kind).alias(k) for k, kind in CACHE_FIELDS.items()],
    )


def page_cache_read(cache: DataFrame, as_of: Column, ttl_days: int = 365) -> DataFrame:
    """Fresh usable cache entries, newest per key, fields typed."""
    fresh = usable_cache(cache).where(
        age_micros("cached_at", as_of) < F.lit(ttl_days * 86_400 * 1_000_000)
    )
    cols = ["group", "name", "cached_at", *CACHE_FIELDS]
    newest = fresh.groupBy("cache_key").agg(F.max(F.struct("cached_at", *[c for c in cols if c != "cached_at"])).alias("b"))
    return newest.select("cache_key", *[F.col(f"b.{c}").alias(c) for c in cols])


def _field_text(c: str, kind: str) -> Column:
    if kind in ("int",):
        return F.col(c).cast("string")
    if kind in ("float", "percent"):
        return py_repr_double(F.col(c))
    if kind == "bool":
        return F.when(F.col(c), "true").when(~F.col(c), "false")
    return F.col(c)


def _fields_map(kinds: dict[str, str]) -> Column:
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in kinds]), F.array(*[_field_text(k, t) for k, t in kinds.items()]))
    return F.map_filter(m, lambda k, v: v.isNotNull())


def page_cache_merge(cache: DataFrame, stats: DataFrame) -> DataFrame:
    """Old usable cache rows (any age) plus new ok pages; newest per key wins.

    A new page wins a tie.  Values are typed first and written back as
    text, so corrupt old rows are dropped and every kept value is clean.
    """
    old = usable_cache(cache).select(
        "cache_key", F.col("cached_at").alias("t"), F.lit(0).alias("prio"), F.lit("cache").alias("source"),
        _fields_map(CACHE_FIELDS).alias("fields"),
    )
    new = stats.where(F.col("page_status") == "ok").select(
        F.concat_ws("/", "group", "name").alias("cache_key"), F.col("fetched_at").alias("t"),
        F.lit(1).alias("prio"), F.lit("page").alias("source"),
        _fields_map(FIELD_TYPES).alias("fields"),
    )
    both = old.unionByName(new)
    best = both.groupBy("cache_key").agg(F.max_by(F.struct("t", "source", "fields"), F.struct("t", "prio")).alias("b"))
    return best.select("cache_key", F.col("b.t").alias("cached_at"), "b.source", "b.fields")


ENRICH_COLUMNS = [
    "structural_rank", "num_strong_components", "num_dmperm_blocks", "cholesky_candidate",
    "condition_number", "matrix_norm", "numerical_rank", "null_space_dim",
]


def enrich(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Catalog LEFT JOIN ok page statistics on exact (group, name).

    ``stats`` has one row per key, so every catalog row appears once.
    """
    ok = stats.where(F.col("page_status") == "ok").drop("page_status", "page_id", "fetched_at")
    ok = ok.withColumn("has_page", F.lit(True))
    out = catalog.join(ok, ["group", "name"], "left")
    return out.withColumn("has_page", F.coalesce("has_page", F.lit(False)))


def pages_to_fetch(current: DataFrame, stats: DataFrame, fresh_cache: DataFrame) -> DataFrame:
    """Current (group, name) with no ok page and no fresh usable cache entry."""
    wanted = current.select("group", "name").distinct()
    have_page = stats.where(F.col("page_status") == "ok").select("group", "name")
    have_cache = fresh_cache.select("group", "name")
    return wanted.join(have_page, ["group", "name"], "left_anti").join(have_cache, ["group", "name"], "left_anti")


def page_catalog_mismatch(enriched: DataFrame) -> DataFrame:
    """Rows whose page pattern symmetry or positive-definite flag disagrees."""
    with_page = enriched.where("has_page")
    diff = F.abs(F.col("page_pattern_symmetry") - F.col("pattern_symmetry"))
    clash = F.col("page_positive_definite").isNotNull() & (
        F.col("page_positive_definite") != F.coalesce(F.col("posdef_raw") == 1, F.lit(False))
    )
    out = with_page.select("snapshot_id", "matrix_id", diff.alias("symmetry_diff"), clash.alias("posdef_clash"))
    # NaN compares as the largest double in Spark; Python's NaN > 0.01 is false.
    far = ~F.isnan("symmetry_diff") & (F.col("symmetry_diff") > 0.01)
    return out.where(F.coalesce(far, F.lit(False)) | F.col("posdef_clash"))
