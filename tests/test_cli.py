"""The command line lists the jobs and runs one into Parquet."""

from __future__ import annotations

from shortsight import cli


def test_list_and_run(spark, sf0001, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert any(line.startswith("short_daily_gains") for line in listed)
    out = str(tmp_path / "bounds")
    assert cli.main(["run", "collection_bounds", "--source", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
