"""Tests for the query plan properties that the jobs need to scale on a large cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hoopmart.analytics import queries
from hoopmart.models.catalog import select_models
from hoopmart.models.intermediate.games import with_team_codes
from hoopmart.models.tables import DateRange, open_tables
from hoopmart.operators.lineage import Scratch, materialize, get_shared_dir
from hoopmart.operators.membership import filter_bloom_matches, bloom_semi_join
from hoopmart.plans.repeats import DEDUP_SPECS, deduplicate
from hoopmart.plans.verification import diff_rows
from hoopmart.streaming.standings import aggregate_matchup_records
from tests.support.compare import assert_same_rows
from tests.support.league import create_tables, team, values
from tests.support.session import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    count_shuffled_rows,
    settings,
    get_shuffled_columns,
)

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1024,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
}


def test_skewed_team_join_key_is_split_across_tasks(spark):
    team_name_expr = "concat('Club ', IF(id % 3 = {}, 0, id % 1000))"
    games_df = spark.range(60_000, numPartitions=16).selectExpr(
        "md5(string(id)) AS game_id",
        f"{team_name_expr.format(0)} AS home_team",
        f"{team_name_expr.format(1)} AS visitor_team",
        "2024 AS season_start_year",
    )
    tables = create_tables(
        spark, team_maps=[team(f"C{n}", f"Club {n}") for n in range(1000)]
    )
    with settings(spark, NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = with_team_codes(games_df, tables["team_maps"])
        joined_df = joined_df.withColumn("task", F.spark_partition_id())
        joined_pdf = joined_df.toArrow().to_pandas()
    assert get_physical_plan(joined_df).count("Join(skew=true)") == 2
    assert (joined_pdf.visitor_team == "C0").mean() > 1 / 3
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 20


@pytest.mark.parametrize("name", select_models("fact"))
def test_only_season_tables_are_broadcast_above_threshold(spark, dirty_folder, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(open_tables(spark, dirty_folder)[name])
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {"season_start_year"}
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize("name", select_models("fact"))
def test_fact_batch_prunes_season_partitions(spark, warehouse, name):
    tables = open_tables(spark, warehouse)
    date_range = DateRange(date(2025, 3, 1))
    with settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        batch_df = tables.derive(name, date_range)
        scans = re.findall(
            r"FileScan.*?/tables/(\w+).*?PartitionFilters: \[(.*?)]",
            get_physical_plan(batch_df),
        )
    partition_filters = [
        filters for table, filters in scans if table.startswith(("int_", "resolved_"))
    ]
    assert partition_filters and all(
        ">= 2024" in filters for filters in partition_filters
    )
    assert not any(table.startswith("player_") for table, _ in scans)
    assert_same_rows(batch_df, tables[name].where(date_range.condition()))


def test_bloom_filter_drops_most_stored_keys_before_shuffle(spark):
    stored_df = spark.range(200_000).selectExpr("md5(string(id)) AS key", "id")
    batch_keys_df = stored_df.where("id % 100 = 0").select("key")
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            2000 <= filter_bloom_matches(stored_df, batch_keys_df, 2000).count() < 4000
        )
        matched_df = bloom_semi_join(stored_df, batch_keys_df, 2000)
        assert values(matched_df, "id") == list(range(0, 200_000, 100))
        assert re.search(
            r"(?s)Exchange hashpartitioning\(key.*BroadcastHashJoin",
            get_physical_plan(matched_df),
        )


def test_full_shot_rows_are_shuffled_only_once(spark, dirty_folder):
    with settings(spark, NO_BROADCAST_CONF):
        shuffles = get_shuffled_columns(
            open_tables(spark, dirty_folder)["fct_player_shots"]
        )
    assert sum("shot_x_coordinate" in columns for columns in shuffles) == 1


def test_line_scores_are_scanned_once_and_shuffled_twice(spark, dirty_folder):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        periods_df = open_tables(spark, dirty_folder)["fct_quarter_scoring"]
        assert (
            sum("q1_points" in columns for columns in get_shuffled_columns(periods_df))
            == 2
        )
        assert len(re.findall("FileScan.*q1", get_physical_plan(periods_df))) == 1


def test_deduplicate_shuffles_only_rows_with_duplicate_keys(spark, dirty_folder):
    shots_df = open_tables(spark, dirty_folder)["player_shot_charts"]
    with Scratch(spark) as scratch, settings(spark, NO_BROADCAST_CONF):
        for output_df in deduplicate(
            shots_df, DEDUP_SPECS["player_shot_charts"], scratch
        ):
            assert count_shuffled_rows(output_df, "top_px") < shots_df.count() / 10


def test_diff_rows_shuffles_only_mismatched_buckets(spark, dirty_folder):
    shots_df = open_tables(spark, dirty_folder)["player_shot_charts"]
    diff_df = diff_rows(shots_df, shots_df.where("id <> 7"))
    assert values(diff_df, "side", "id") == [("stale", 7)]
    assert 0 < count_shuffled_rows(diff_df, "top_px") < 100


def test_skewed_team_is_aggregated_by_opponent_before_lookup_join(spark):
    games_df = spark.range(60_000).selectExpr(
        "'Ants' AS home_team",
        "IF(id % 2 = 0, 'Bees', 'Cods') AS visitor_team",
        "2024 AS season_start_year",
        "DATE '2025-01-01' AS game_date",
        "2 AS home_points",
        "1 AS visitor_points",
        "1 AS point_differential",
    )
    with settings(spark, NO_BROADCAST_CONF):
        records_df = aggregate_matchup_records(
            games_df, create_tables(spark)["team_maps"]
        )
        assert values(records_df.where("team = 'ANT'"), "wins") == [30_000, 30_000]
        assert not any(
            "game_date" in columns for columns in get_shuffled_columns(records_df)
        )


def test_small_lookups_are_broadcast_and_shots_are_not_shuffled(spark, dirty_folder):
    plan = get_physical_plan(open_tables(spark, dirty_folder)["match_shots_to_games"])
    assert re.search(r"Join.*", plan).group().endswith("LeftOuter, BuildRight, false")


@pytest.mark.parametrize(
    "query", [queries.player_leaderboard, queries.report_pace_and_scoring]
)
def test_percentiles_are_not_computed_for_analyses_without_tiers(
    spark, dirty_folder, query
):
    assert "Window" not in get_physical_plan(query(spark, dirty_folder))


def test_top_n_limit_is_applied_before_shuffle(spark, warehouse):
    plan = get_physical_plan(queries.top_performances(spark, warehouse))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_shot_staging_has_no_shuffle_at_any_scale(spark, samples):
    for scale in ("sf0.001", "sf0.1"):
        shots_df = open_tables(spark, samples / scale)["stg_player_shot_charts"]
        assert "Exchange" not in get_physical_plan(shots_df)


def test_materialize_writes_to_shared_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_dir(spark) in path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
