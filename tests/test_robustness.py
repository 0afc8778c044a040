"""Odd inputs that once stopped a job or changed its answer. All of them are made up for the tests."""

import gzip
import io
import os
import tarfile

from matcat.operators import catalog as cat
from matcat.operators import dataset, landing, report
from matcat.operators.filters import FilterSpec
from matcat.operators.searches import parse_ranges
from matcat.plans import manifest, search
from matcat.sources.archives import archive_rows
from matcat.streaming import ingest
from pyspark.sql import functions as F


def test_checksum_file_that_is_not_utf8(spark):
    files = spark.createDataFrame([("/a.mat.md5", b"\xff\xfe"), ("/b.mat.md5", b"ab12  b.mat")], "path string, content binary")
    got = {r["target"]: r["expected"] for r in landing.checksum_read(files).collect()}
    assert got["/b.mat"] == "ab12" and got["/a.mat"] not in (None, "ab12")


def test_gzip_damaged_in_its_last_bytes():
    raw = io.BytesIO()
    with tarfile.open(fileobj=raw, mode="w") as tar:
        info = tarfile.TarInfo("m/m.mtx")
        info.size = 4
        tar.addfile(info, io.BytesIO(b"data"))
    good = gzip.compress(raw.getvalue())
    status = lambda content: [r[7] for r in archive_rows("a", content) if r[1] == "status"]
    assert status(good) == ["ok"]
    for bad in (good[:-8], good[:-4], good[:-8] + b"\0\0\0\0" + good[-4:]):
        assert status(bad) == ["corrupt_archive"]


def test_csv_round_trip(spark, tmp_path):
    rows = [(" pad ", 1), ("a\rb", 2), ("a\nb", 3), ("", 4), (None, 5), ('q"x", y', 6)]
    dataset.write_csv(spark.createDataFrame(rows, "t string, n int"), f"{tmp_path}/c")
    got = dataset.read_csv(spark, f"{tmp_path}/c", "t string, n int").orderBy("n").collect()
    assert [tuple(r) for r in got] == rows


def test_percent_of_any_size(spark):
    df = spark.createDataFrame([(0.615,), (1e40,), (float("nan"),)], "x double").select(report._percent(F.col("x")).alias("p"))
    first, large, nan = (r["p"] for r in df.collect())
    assert first == "62%" and len(large) == 44 and nan == "nan%"


def test_stopped_batch_is_written_again(spark, sf001, tmp_path):
    """Three files in three batches; the second batch's commit is lost before the restart."""
    files = spark.read.parquet(f"{sf001}/catalog_files.parquet").where("content is not null").limit(3).collect()
    schema = spark.read.parquet(f"{sf001}/catalog_files.parquet").schema
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "state"))

    def arrive(row):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(source)
        ingest.start_catalog_ingest(spark.readStream.schema(schema).parquet(source), out, checkpoint).awaitTermination()

    arrive(files[0])
    arrive(files[1])
    os.remove(f"{checkpoint}/commits/1")
    if os.path.exists(f"{checkpoint}/commits/.1.crc"):
        os.remove(f"{checkpoint}/commits/.1.crc")
    arrive(files[2])
    want = cat.catalog_lines(spark.createDataFrame(files, schema)).where("valid").count()
    assert spark.read.parquet(f"{out}/catalog").count() == want
    assert spark.read.parquet(f"{out}/header").count() == 3


def test_lists_and_manifests_obey_page_filters(spark, sf001):
    none = FilterSpec(cond=(None, 0.0))
    assert manifest.manifest_for(spark, sf001, "mm", none).count() <= manifest.manifest_for(spark, sf001, "mm").count() // 10
    some = FilterSpec(cond=(None, 1e5))
    rows = search.matching(spark, sf001, some)
    assert rows.where("condition_number > 1e5 and not isnan(condition_number)").count() == 0 and rows.count() > 0


def test_range_ends_beyond_bigint_bound_at_its_ends(spark):
    got = parse_ranges(spark.createDataFrame([("1:1e30",)], "text string"), integer=True).first()
    assert (got["lo"], got["hi"], got["error"]) == (1, 2**63 - 1, None)
