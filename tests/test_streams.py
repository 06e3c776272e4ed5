"""The incremental jobs end where the batch jobs end, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine import schemas
from vitrine.operators import crawl as cr
from vitrine.operators import enrich as en
from vitrine.sources.tables import read_table
from vitrine.streaming import jobs
from vitrine.streaming import upserts as up


def _split_into(df, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files landing one after another."""
    paths = []
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)))
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        keyed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing: str, upto: int):
    """Copy the first ``upto`` prepared files into the landing folder."""
    import glob
    import shutil

    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(landing, f"file-{i}.parquet")
            if not os.path.exists(target):
                shutil.copy(f, target)


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return {t: read_table(spark, sf001, t) for t in ("products", "model_replies", "crawl_responses", "shops")}


def test_enrich_stream_restarts_and_equals_batch(spark, tables, tmp_path):
    parts = _split_into(tables["products"], str(tmp_path / "prep"), 3)
    landing, base = str(tmp_path / "landing"), str(tmp_path / "job")
    folders = jobs.stream_folders(base)
    _land(parts, landing, 1)
    jobs.enrich_stream(spark, landing, tables["model_replies"], folders["sink"], folders["checkpoint"])
    _land(parts, landing, 3)
    jobs.enrich_stream(spark, landing, tables["model_replies"], folders["sink"], folders["checkpoint"], max_files=1)
    jobs.enrich_stream(spark, landing, tables["model_replies"], folders["sink"], folders["checkpoint"])
    got = jobs.read_enriched(spark, folders["sink"])
    want = en.enrich_products(tables["products"], tables["model_replies"])
    assert got.count() == tables["products"].count()
    assert _same(got, want, en.ENRICH_COLUMNS)


def test_replayed_batch_changes_nothing(spark, tables, tmp_path):
    from vitrine.streaming.upserts import write_delta

    sink = str(tmp_path / "sink")
    rows = en.enrich_products(tables["products"], tables["model_replies"]).select(*en.ENRICH_COLUMNS)
    write_delta(rows, sink, 0)
    write_delta(rows, sink, 0)
    assert _same(jobs.read_enriched(spark, sink), rows, en.ENRICH_COLUMNS)


def test_replies_stream_equals_batch(spark, tables, tmp_path):
    parts = _split_into(tables["model_replies"], str(tmp_path / "prep"), 3)
    landing = str(tmp_path / "landing")
    folders = jobs.stream_folders(str(tmp_path / "job"))
    _land(parts, landing, 2)
    jobs.replies_stream(spark, landing, tables["products"], folders["land"], folders["sink"], folders["checkpoint"],
                        max_files=1)
    _land(parts, landing, 3)
    jobs.replies_stream(spark, landing, tables["products"], folders["land"], folders["sink"], folders["checkpoint"])
    got = jobs.read_replies_applied(spark, tables["products"], folders["sink"])
    want = en.enrich_products(tables["products"], tables["model_replies"])
    assert _same(got, want, en.ENRICH_COLUMNS)


def test_records_stream_equals_batch(spark, tables, tmp_path):
    parts = _split_into(tables["crawl_responses"], str(tmp_path / "prep"), 3)
    landing = str(tmp_path / "landing")
    folders = jobs.stream_folders(str(tmp_path / "job"))
    _land(parts, landing, 1)
    jobs.records_stream(spark, landing, tables["shops"], folders["land"], folders["sink"], folders["checkpoint"])
    _land(parts, landing, 3)
    jobs.records_stream(spark, landing, tables["shops"], folders["land"], folders["sink"], folders["checkpoint"],
                        max_files=1)
    got = jobs.read_records(spark, folders["sink"])
    want = cr.page_product_records(cr.resolve_responses(tables["crawl_responses"]), tables["shops"])
    assert got.count() == got.select("product_url").distinct().count()
    assert _same(got, want, jobs.RECORD_STREAM_COLUMNS)


def test_stream_schema_is_declared():
    assert [f.name for f in jobs.ENRICH_SCHEMA.fields] == en.ENRICH_COLUMNS
    assert schemas.CRAWL_RESPONSES.fieldNames()[0] == "url"


def test_folding_changes(spark, tmp_path, monkeypatch):
    """Made-up keyed changes: folds keep the table as it reads, at any moment and after a stop."""
    schema = StructType([StructField("key", LongType()), StructField("value", StringType())])
    sink, want = str(tmp_path / "sink"), {}

    def write(batch: int) -> None:
        rows = {k: f"{batch}-{k}" for k in range(batch % 5, 20, 3)}
        want.update(rows)
        up.write_delta(spark.createDataFrame(list(rows.items()), schema).coalesce(1), sink, batch)

    def read():
        return up.latest_by_key(up.read_deltas(spark, sink, schema), ["key"])

    def rows(df):
        return dict(df.select("key", "value").collect())

    assert up.fold_deltas(spark, sink, schema, ["key"]) is None and rows(read()) == {}
    for batch in range(6):
        write(batch)
    early, before = read(), dict(want)
    # A fold that stops before its mark is written changes nothing.
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            up.fold_deltas(spark, sink, schema, ["key"])
    assert rows(read()) == want and up.last_fold(spark, sink) is None
    assert up.fold_deltas(spark, sink, schema, ["key"]) == 5 and rows(read()) == want
    assert up.fold_deltas(spark, sink, schema, ["key"]) == 5 and len(os.listdir(os.path.join(sink, "folds"))) == 1
    files = len(read().inputFiles())
    write(5)  # A batch that the fold already has is replayed with the same rows.
    for batch in range(6, 10):
        write(batch)
    assert rows(early) == before
    assert rows(read()) == want
    assert up.fold_deltas(spark, sink, schema, ["key"]) == 9 and rows(read()) == want
    assert len(read().inputFiles()) <= files and up.finished_writes(spark, sink, after=9) == {}
