"""Matrix Market parsing: chunked parsing equals parsing each member whole."""

import math

import pyarrow as pa
import pytest
from matcat.plans import matrices

# Small made-up members; names say what each one exercises.
MEMBERS = {
    "good_real.mtx": "%%MatrixMarket matrix coordinate real general\n% comment\n\n3 3 4\n1 1 1.5\n2 3 -2\n% inside\n3 1 4e2\n\n3 3 0\n",
    "crlf_int.mtx": "%%MatrixMarket matrix coordinate integer general\r\n2 2 2\r\n1 2 7\r\n2 1 -3\r\n",
    "sym.mtx": "%%MatrixMarket matrix coordinate real symmetric\n4 4 3\n1 1 2\n3 1 5\n4 2 -1\n",
    "skew_complex.mtx": "%%MatrixMarket matrix coordinate complex skew-symmetric\n3 3 2\n2 1 1 2\n3 2 0.5 -1\n",
    "herm.mtx": "%%MatrixMarket matrix coordinate complex hermitian\n2 2 2\n1 1 3 0\n2 1 1 4\n",
    "pattern.mtx": "%%MatrixMarket matrix coordinate pattern general\n5 5 4\n1 2\n2 3\n3 4\n4 5\n",
    "late_bad.mtx": "%%MatrixMarket matrix coordinate real general\n4 4 5\n1 1 1\n2 2 2\n3 3 3\n4 4 4\n4 4 x\n",
    "out_of_range.mtx": "%%MatrixMarket matrix coordinate real general\n2 2 2\n1 1 1\n3 1 1\n",
    "mismatch.mtx": "%%MatrixMarket matrix coordinate real general\n2 2 5\n1 1 1\n2 2 1\n",
    "bad_banner.mtx": "%%MatrixMarket matrix coordinate real\n2 2 1\n1 1 1\n",
    "numbers.mtx": "%%MatrixMarket matrix coordinate real general\n3 3 4\n 1\t1 nan \n+2 1 -inf\n0_3 3 .5\n",
    "fraction.mtx": "%%MatrixMarket matrix coordinate integer general\n2 2 1\n1 1 1.5\n",
    "java_number.mtx": "%%MatrixMarket matrix coordinate real general\n2 2 1\n1 1 1.5d\n",
    "wide.mtx": "%%MatrixMarket matrix coordinate real general\n99999999999999999999 2 1\n1 1 1.5\n",
    "array.mtx": "%%MatrixMarket matrix array real general\n2 2\n1\n2\n3\n4\n",
    "empty.mtx": "",
    "utf8.mtx": "%%MatrixMarket matrix coordinate real general\n% café ü\n1 2 1\n1 2 9.25\n",
}


def _members(spark):
    rows = [("/landing/mm/G/m.tar.gz", "mm", "G", "m", k, 0, len(v.encode()), v.encode()) for k, v in MEMBERS.items()]
    return spark.createDataFrame(
        rows, "archive string, format string, group string, name string, member string, pos int, size bigint, content binary"
    )


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


def test_matrix_rows_take_one_shuffle(spark):
    entries = [("a", "real", 1, 3, 2.0, None), ("a", "real", 1, 1, 5.0, None), ("a", "real", 1, 3, 1.0, None), ("a", "real", 2, 2, 0.0, None),
               ("c", "complex", 1, 1, 0.0, 4.0), ("p", "pattern", 4, 1, None, None)]
    table = spark.createDataFrame(entries, "file string, field string, i bigint, j bigint, re double, im double")
    rows = matrices.matrix_rows(table)
    assert sorted(tuple(r) for r in rows.collect()) == [("a", 1, [1, 3], [5.0, 3.0], None), ("c", 1, [1], [0.0], [4.0]), ("p", 4, [1], [1.0], None)]
    assert matrices.matrix_rows(table)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
