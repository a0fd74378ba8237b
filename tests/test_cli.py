"""The command line lists the jobs and runs one over a tables folder."""

from clickweave.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("enrich_keep_missing", "match_rate", "scan_manifest", "late_filed_clicks"):
        assert f"{name}:" in out


def test_run_one_job(spark, sf0001, capsys):
    assert main(["run", "match_rate", "--tables", sf0001, "--show", "6"]) == 0
    out = capsys.readouterr().out
    assert "rows: 6" in out and "campaigns" in out
