"""Tests for the command-line interface."""

import pytest

from larderlab import cli
from larderlab.sources.store import StoredTable


def test_job_accepts_options_and_saves_output(
    spark, ten_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    cli.main(
        [
            "nearest_products",
            ten_dir,
            "--k",
            "2",
            "--save",
            str(tmp_path),
            "--show",
            "3",
        ]
    )
    assert "only showing top 3 rows" in capsys.readouterr().out
    assert StoredTable(spark, str(tmp_path)).read().count() == 10


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_unsupported_job_option_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(["column_gaps", "tables", "--seed", "1"])
    assert "unrecognized arguments" in capsys.readouterr().err
