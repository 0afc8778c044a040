"""Jobs that plain SQL can state, compared with that SQL run by DuckDB."""

import math
import os

import duckdb
import pytest

from matcat.plans import landing, lookup, pages

TABLES = ("landed_files", "matrix_requests", "page_cache", "detail_pages")
CASES = [
    (landing.checksum_read, landing.CHECKSUM_READ_SQL),
    (landing.checksum_verify, landing.CHECKSUM_VERIFY_SQL),
    (landing.stale_partials, landing.STALE_PARTIALS_SQL),
    (lookup.resolve_identifier, lookup.RESOLVE_IDENTIFIER_SQL),
    (pages.page_cache_entries, pages.PAGE_CACHE_READ_SQL),
]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{tables}/{name}.parquet')")
    want = con.execute(sql)
    columns = [d[0] for d in want.description]
    want_rows = _rows(want.fetchall())
    got_rows = _rows(job(spark, tables).select(*columns).collect())
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
