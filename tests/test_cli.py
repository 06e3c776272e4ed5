"""The command-line runner lists every job, each documented."""

from __future__ import annotations

import inspect

import pytest

import vitrine.__main__ as cli


def test_every_job_is_listed_and_documented():
    jobs = cli.jobs()
    assert len(jobs) >= 80
    for name, fn in jobs.items():
        assert fn.__doc__, name
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "root"], name


def test_runs_one_job(spark, sf0001, capsys):
    assert cli.main(["top_products", sf0001, "--show", "3"]) == 0
    assert "product_id" in capsys.readouterr().out


def test_facets_narrow_a_report(spark, sf0001, capsys, tmp_path):
    out = str(tmp_path / "sizes")
    assert cli.main(["cluster_sizes", sf0001, "--cluster", "1", "--in-stock", "--out", out]) == 0
    assert [r["cluster_id"] for r in spark.read.parquet(out).collect()] == [1]
    assert cli.main(["catalog_kpis", sf0001, "--brand", "no such brand", "--out", str(tmp_path / "kpis")]) == 0
    assert spark.read.parquet(str(tmp_path / "kpis")).first()["faceted"] == 0
    with pytest.raises(SystemExit):
        cli.main(["pending_products", sf0001, "--cluster", "1"])
    assert "takes no facets" in capsys.readouterr().err
