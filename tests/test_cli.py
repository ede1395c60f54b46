"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from hoopmart.cli import ORIGIN_ENV_VAR, main
from hoopmart.sources.store import Store
from tests.support.league import InMemorySource, game, utc_datetime, values


def test_sync_loads_late_arriving_game_into_its_season(spark, tmp_path):
    late_game = game("late", "2021-01-01", created_at=utc_datetime("2024-05-01"))
    origin = InMemorySource(spark, games=[game("a"), late_game]).write(
        tmp_path / "origin"
    )
    args = ["--warehouse", str(tmp_path / "warehouse")]
    for run_date in ("2024-04-01", "2024-06-01"):
        main(["sync", *args, "--origin", origin, run_date])
        main(["load-lookups", *args, "--lookups", origin])
        main(["refresh-seasons", *args, "--output", str(tmp_path / run_date)])
    rebuilt_df = spark.read.parquet(str(tmp_path / run_date)).filter("is_rebuilt")
    assert values(rebuilt_df, "season_start_year", "changed_inputs") == [
        (None, ""),
        (2020, "games"),
    ]
    assert values(Store(spark, args[1]).read("fct_game_results"), "game_id") == [
        "a",
        "late",
    ]


def test_audit_reports_no_drift_for_fresh_warehouse(spark, warehouse, tmp_path):
    main(["audit", "--warehouse", warehouse, "--output", str(tmp_path / "drift")])
    assert spark.read.parquet(str(tmp_path / "drift")).isEmpty()


def test_refresh_requires_origin(tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(ORIGIN_ENV_VAR, raising=False)
    with pytest.raises(SystemExit):
        main(["refresh", "--warehouse", str(tmp_path)])
    assert "--origin" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
