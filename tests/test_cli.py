"""End-to-end CLI tests covering the lifecycle of a store."""

import pytest

from tests.support import NOW
from tillwatch.cli import main

AS_OF_ARGS = ("--as-of", NOW.isoformat())


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *args, store="store", code=0):
        assert main([command, str(tmp_path / store), *map(str, args)], spark) == code
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_missing_store_is_not_created_implicitly(run, tmp_path):
    assert "run init first" in run("expire", code=1)
    assert not (tmp_path / "store").exists()


def test_rejects_reversed_month_range(run, capsys):
    with pytest.raises(SystemExit):
        run("backfill", "history", "merchants", "--months", "2026-06..2024-07")
    assert "2024-07 is before 2026-06" in capsys.readouterr().err


def test_store_lifecycle_from_init_to_restore(run, edge_dir, tmp_path):
    run("init")
    run("retention", 400)
    definition_path = tmp_path / "rollup.json"
    definition_path.write_text(
        '{"name": "per_day", "time_column": "day_start", "grain": "day"}'
    )
    assert run("rollup", definition_path) == "added\n"
    export_paths = (
        f"{edge_dir}/{name}.parquet"
        for name in ("history_transactions", "merchant_export")
    )
    assert "loaded 15 payments" in run("backfill", *export_paths, "--months", "2025-04")
    run(
        "ingest",
        f"{edge_dir}/event_feed*",
        tmp_path / "progress",
        "--once",
        *AS_OF_ARGS,
    )

    assert "z_score" in run("watchlist", *AS_OF_ARGS)
    assert "2027-11-26 14:30" in run("dashboard", "operations", *AS_OF_ARGS)
    assert "Champions" in run("dashboard", "history")
    assert "ingestion_lag" in run("dashboard", "monitoring", *AS_OF_ARGS)
    assert "fitted_rate" in run("investigate", "priors", "--rows", 1)
    assert "cannot be resolved" in run("sql", "SELECT colour FROM merchants", code=1)
    assert "checks failed: detection" in run("verify", *AS_OF_ARGS, code=1)
    run("retention", 90, "--table", "events")
    assert "checks failed: retention, detection" in run("verify", *AS_OF_ARGS, code=1)

    assert "day_start" in run("columns")
    assert "2027-08-01" in run("partitions", *AS_OF_ARGS)
    assert "events: removed 2027-08" in run("expire", *AS_OF_ARGS)
    assert run("leftovers").startswith("0 bytes")
    assert "compacted 3 partitions" in run("compact", "daily_stats")
    assert "not partitioned" in run("compact", "merchants", code=1)
    assert "rebuilt nothing" in run("repair", "2027-09-01")
    run("relayout", "events", "day")

    run("backup", tmp_path / "backups", "friday")
    run("restore", tmp_path / "backups" / "friday", store="copy")
    run("restore", tmp_path / "backups" / "friday", "--table", "merchants")
    run("drop", "merchants_restored")
    run("merchants", f"{edge_dir}/merchant_export.parquet")
    query = "SELECT segment, count(*) FROM rollup_with_segments GROUP BY 1 ORDER BY 1"
    assert run("sql", query, store="copy") == run("sql", query)
    run("sql", "SELECT * FROM merchants", "--csv", tmp_path / "export")
    assert list((tmp_path / "export").glob("*.csv"))
