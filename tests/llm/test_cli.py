"""Tests for the corpus query CLI."""

from larderlab.cli import discover_jobs, main
from larderlab.llm import queries
from larderlab.sources.store import StoredTable


def test_cli_runs_corpus_query(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("larderlab.cli.build_session", lambda settings: spark)
    assert len(discover_jobs([queries])) == 9
    main(
        ["piece_round_trips", small_dir, "--save", str(tmp_path), "--show", "1"],
        [queries],
    )
    assert StoredTable(spark, str(tmp_path)).read().count() == 200
