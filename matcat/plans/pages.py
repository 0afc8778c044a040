"""Detail-page jobs: pairs, typed statistics, page cache and enrichment."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matcat.functions.times import as_of_literal, with_instants

from matcat.operators import pages as pg
from matcat.plans.catalog import current_catalog
from matcat.session import work_path
from matcat.sources.tables import DETAIL_PAGES, PAGE_CACHE, read_table


def detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DETAIL_PAGES, "page_id", "group", "name", "html", "fetched_at")


def page_cache_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_CACHE, "cache_key", "fields", "cached_at")


def page_stats(spark: SparkSession, tables_dir: str, matrices: DataFrame | None = None) -> DataFrame:
    """Typed statistics per (group, name), computed from the raw pages.

    With ``matrices`` only their pages are parsed.
    """
    pages = detail_pages(spark, tables_dir)
    if matrices is not None:
        pages = pages.join(matrices.select("group", "name").distinct(), ["group", "name"], "left_semi")
    return pg.page_ingest(pages)


def cache_as_of(spark: SparkSession, tables_dir: str) -> _dt.datetime:
    """A data-derived 'now' for cache freshness: the newest page fetch."""
    return detail_pages(spark, tables_dir).agg(F.max("fetched_at")).first()[0]


def page_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.page_pairs(detail_pages(spark, tables_dir))


def write_page_stats(stats: DataFrame, cache: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the statistics table and the merged page cache under ``out_dir``."""
    paths = {"stats": os.path.join(out_dir, "page_stats"), "cache": os.path.join(out_dir, "page_cache")}
    stats.write.mode("overwrite").parquet(paths["stats"])
    spark = stats.sparkSession
    saved = spark.read.parquet(paths["stats"])
    pg.page_cache_merge(cache, saved).write.mode("overwrite").parquet(paths["cache"])
    return paths


def page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all pages, write statistics and upsert the page cache."""
    paths = write_page_stats(
        page_stats(spark, tables_dir), page_cache_table(spark, tables_dir), work_path(spark, "page_ingest")
    )
    return with_instants(spark.read.parquet(paths["stats"]).select(*pg.STATS_COLUMNS), "fetched_at")


def page_cache_read(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None, ttl_days: int = 365
) -> DataFrame:
    as_of = as_of or cache_as_of(spark, tables_dir)
    return pg.page_cache_read(page_cache_table(spark, tables_dir), as_of_literal(as_of), ttl_days)


def page_cache_entries(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None, ttl_days: int = 365
) -> DataFrame:
    """The fresh page cache entries, cache times as instants."""
    return with_instants(page_cache_read(spark, tables_dir, as_of, ttl_days), "cached_at")


# The same job in DuckDB SQL over the input tables: as_of is the newest page
# fetch, TTL 365 days; on equal cache times the row with the largest fields wins.
PAGE_CACHE_READ_SQL = r"""
with now_at as (select max(fetched_at) as t from detail_pages),
usable as (
  select cache_key, cached_at, cast(fields as json) as j
  from page_cache
  where fields is not null and json_valid(fields) and json_type(cast(fields as json)) = 'OBJECT'
    and strpos(cache_key, '/') > 0
),
typed as (
  select cache_key,
         split_part(cache_key, '/', 1) as "group",
         substr(cache_key, strpos(cache_key, '/') + 1) as name,
         cached_at,
         case when json_type(j, '$.structural_rank') in ('BIGINT', 'UBIGINT')
              then try_cast(j->>'$.structural_rank' as bigint) end as structural_rank,
         case when json_type(j, '$.num_dmperm_blocks') in ('BIGINT', 'UBIGINT')
              then try_cast(j->>'$.num_dmperm_blocks' as bigint) end as num_dmperm_blocks,
         case when json_type(j, '$.page_pattern_symmetry') in ('BIGINT', 'UBIGINT', 'DOUBLE')
              then try_cast(j->>'$.page_pattern_symmetry' as double) end as page_pattern_symmetry,
         case when json_type(j, '$.cholesky_candidate') = 'BOOLEAN'
              then cast(j->>'$.cholesky_candidate' as boolean) end as cholesky_candidate,
         case when json_type(j, '$.rb_type') = 'VARCHAR' then j->>'$.rb_type' end as rb_type,
         case when json_type(j, '$.date') = 'VARCHAR' then j->>'$.date' end as date,
         case when json_type(j, '$.condition_number') in ('BIGINT', 'UBIGINT', 'DOUBLE')
              then try_cast(j->>'$.condition_number' as double) end as condition_number,
         case when json_type(j, '$.numerical_rank') in ('BIGINT', 'UBIGINT')
              then try_cast(j->>'$.numerical_rank' as bigint) end as numerical_rank
  from usable, now_at
  where date_diff('microsecond', cached_at, now_at.t) < 365 * 86400 * cast(1000000 as bigint)
),
ranked as (
  select *, row_number() over (
    partition by cache_key
    order by cached_at desc, "group" desc, name desc, structural_rank desc nulls last,
             num_dmperm_blocks desc nulls last, page_pattern_symmetry desc nulls last,
             cholesky_candidate desc nulls last, rb_type desc nulls last, date desc nulls last,
             condition_number desc nulls last, numerical_rank desc nulls last) as rn
  from typed
)
select cache_key, "group", name, cached_at, structural_rank, num_dmperm_blocks, page_pattern_symmetry,
       cholesky_candidate, rb_type, date, condition_number, numerical_rank
from ranked where rn = 1
"""


def page_cache_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh pages into the cache and rewrite it as one table."""
    merged = pg.page_cache_merge(page_cache_table(spark, tables_dir), page_stats(spark, tables_dir))
    path = work_path(spark, "page_cache")
    merged.write.mode("overwrite").parquet(path)
    return with_instants(spark.read.parquet(path), "cached_at")


def enriched_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.enrich(current_catalog(spark, tables_dir), page_stats(spark, tables_dir))


def enrich_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_catalog(spark, tables_dir).select(
        "snapshot_id", "matrix_id", "group", "name", "has_page", *pg.ENRICH_COLUMNS
    )


def pages_to_fetch(
    spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None, ttl_days: int = 365
) -> DataFrame:
    fresh = page_cache_read(spark, tables_dir, as_of, ttl_days)
    return pg.pages_to_fetch(current_catalog(spark, tables_dir), page_stats(spark, tables_dir), fresh)


def page_catalog_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.page_catalog_mismatch(enriched_catalog(spark, tables_dir))
