"""Search, filter and list jobs.

The registered forms use fixed example option sets; the library functions
take any ``FilterSpec`` and limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.operators import report
from matcat.operators import searches as srch
from matcat.operators.filters import FilterSpec
from matcat.operators.pages import enrich
from matcat.plans.catalog import current_catalog
from matcat.plans.pages import enriched_catalog, page_stats
from matcat.session import stored, work_path
from matcat.sources.tables import SEARCH_REQUESTS, read_table

# Example option sets of the registered list and filter jobs.
LIST_SPEC = FilterSpec(spd=True, rows=(100, 10_000))
PAGE_LIST_SPEC = FilterSpec(square=True, cond=(None, 1e5))
SHAPE_SPEC = FilterSpec(square=True, rows=(100, 5_000), nnz=(500, None))
TEXT_SPEC = FilterSpec(group="Ka", structure="symmetric")
PAGE_RANGE_SPEC = FilterSpec(cond=(None, 1e6), structural_rank=(100, None))


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEARCH_REQUESTS)


def compiled_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.compile_searches(search_requests(spark, tables_dir))


def range_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.range_rows(search_requests(spark, tables_dir), srch.INT_RANGE_OPTIONS, integer=True)


def float_range_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.range_rows(search_requests(spark, tables_dir), srch.FLOAT_RANGE_OPTIONS, integer=False)


def search_compile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compiled_searches(spark, tables_dir)


def search_needs_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.needs_pages(compiled_searches(spark, tables_dir))


def search_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.search_record(compiled_searches(spark, tables_dir))


def matched_pairs(compiled: DataFrame, rows: DataFrame) -> DataFrame:
    """Every match of every valid search, before limits; the number of searches decides how many passes it takes."""
    n = compiled.where(F.col("error").isNull()).count()
    matched = srch.match_searches(compiled, rows, max(1, -(-n // srch.MAX_SEARCHES_PER_PASS)))
    return matched.select("search_id", "snapshot_id", "matrix_id", "group", "name")


def match_all_searches(compiled: DataFrame, rows: DataFrame) -> DataFrame:
    """First matches and total of every valid search, in size-checked passes.

    The search count and the largest limit are one small aggregate read on
    the driver; they decide how many broadcast passes the match needs and
    the group limit applied before the per-search shuffle.

    Searches together match far more rows than they return.  So the first
    pass only counts matches, by blocks of catalog ids, and the second one
    matches each search again in the few blocks that hold its first rows.
    Searches and rows are written once for both.
    """
    spark = rows.sparkSession
    compiled = stored(compiled.where(F.col("error").isNull()), work_path(spark, "searches"))
    rows = stored(rows.select(*srch.ROW_COLUMNS), work_path(spark, "search_rows"))
    n, max_limit = compiled.agg(F.count("*"), F.max("limit")).first()
    tasks = 1 + n * rows.count() // srch.PAIRS_PER_TASK
    spread = rows.repartition(tasks, "snapshot_id", srch.block())
    matched = srch.match_searches(compiled, spread, max(1, -(-n // srch.MAX_SEARCHES_PER_PASS)))
    blocks = srch.first_blocks(srch.block_counts(matched))
    return srch.first_per_search(srch.match_in_blocks(compiled, blocks, rows), max_limit or 0)


def search_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = enriched_catalog(spark, tables_dir)
    out = match_all_searches(compiled_searches(spark, tables_dir), rows)
    return out.select("search_id", "snapshot_id", "matrix_id", "group", "name", "total")


def matching(spark: SparkSession, tables_dir: str, spec: FilterSpec) -> DataFrame:
    """Current-catalog rows that pass ``spec``: catalog options prune first, then pages join the survivors."""
    rows = current_catalog(spark, tables_dir).where(spec.catalog_part().to_column())
    if spec.needs_pages():
        rows = enrich(rows, page_stats(spark, tables_dir, rows)).where(spec.to_column())
    return rows


def list_matrices(spark: SparkSession, tables_dir: str, spec: FilterSpec = LIST_SPEC, limit: int = 20) -> DataFrame:
    return report.list_rows(report.first_with_total(matching(spark, tables_dir, spec), limit))


def list_verbose(spark: SparkSession, tables_dir: str, spec: FilterSpec = LIST_SPEC, limit: int = 20) -> DataFrame:
    return report.list_verbose_rows(report.first_with_total(matching(spark, tables_dir, spec), limit))


def list_with_page_filter(
    spark: SparkSession, tables_dir: str, spec: FilterSpec = PAGE_LIST_SPEC, limit: int = 20
) -> DataFrame:
    return report.list_page_rows(report.first_with_total(matching(spark, tables_dir, spec), limit))


def filter_spd(spark: SparkSession, tables_dir: str, want: bool = True) -> DataFrame:
    rows = current_catalog(spark, tables_dir).where(FilterSpec(spd=want).to_column())
    return rows.select("snapshot_id", "matrix_id", "group", "name", "spd")


def filter_shape(spark: SparkSession, tables_dir: str, spec: FilterSpec = SHAPE_SPEC) -> DataFrame:
    rows = current_catalog(spark, tables_dir).where(spec.to_column())
    return rows.select("snapshot_id", "matrix_id", "rows", "cols", "nnz")


def filter_text(spark: SparkSession, tables_dir: str, spec: FilterSpec = TEXT_SPEC) -> DataFrame:
    rows = current_catalog(spark, tables_dir).where(spec.to_column())
    return rows.select("snapshot_id", "matrix_id", "group", "name", "field", "kind", "structure")


def filter_posdef(spark: SparkSession, tables_dir: str, want: bool = True) -> DataFrame:
    rows = current_catalog(spark, tables_dir).where(FilterSpec(posdef=want).to_column())
    return rows.select("snapshot_id", "matrix_id", "posdef", "posdef_raw")


def filter_page_ranges(spark: SparkSession, tables_dir: str, spec: FilterSpec = PAGE_RANGE_SPEC) -> DataFrame:
    rows = enriched_catalog(spark, tables_dir).where(spec.to_column())
    return rows.select("snapshot_id", "matrix_id", "condition_number", "matrix_norm", "numerical_rank", "structural_rank")


def filter_cholesky(spark: SparkSession, tables_dir: str, want: bool = True) -> DataFrame:
    rows = enriched_catalog(spark, tables_dir).where(FilterSpec(cholesky=want).to_column())
    return rows.select("snapshot_id", "matrix_id", "cholesky_candidate")
