"""Tests for broadcast, shuffle and per-task data volumes. All test data is synthetic."""

import re
from datetime import date

import pyarrow.parquet as pq
from hoopmart.learning.plus_minus import player_adjusted_plus_minus
from hoopmart.models.tables import open_tables
from hoopmart.operators import sizing
from hoopmart.operators.lineage import materialize
from hoopmart.operators.membership import bloom_semi_join, bloom_anti_join
from hoopmart.plans.refresh import build
from hoopmart.plans.synchronization import sync_sources
from hoopmart.plans.verification import diff_rows
from hoopmart.sources.store import Store
from hoopmart.streaming.shots import add_shots
from tests.support.league import (
    InMemorySource,
    box_score,
    game,
    utc_datetime,
    shot,
    create_tables,
    values,
)
from tests.support.session import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    plans_run,
    count_broadcast_rows,
    settings,
)

# A few thousand IDs fit under this threshold on disk, but far exceed it as a hash table.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "200k"}


def test_large_key_set_is_broadcast_only_as_bloom_filter(spark):
    stored_df = spark.range(200_000)
    keys_df = materialize(spark.range(0, 200_000, 10, numPartitions=1))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        matched_df = bloom_semi_join(stored_df, keys_df, 20_000)
        assert (
            count_broadcast_rows(matched_df, "id")
            == 0
            < count_broadcast_rows(matched_df, "_word")
            < 400
        )
        assert values(matched_df, "id") == list(range(0, 200_000, 10))
        unmatched_df = bloom_anti_join(stored_df, keys_df, 20_000)
        assert values(unmatched_df, "id") == [n for n in range(200_000) if n % 10]


def test_large_sync_does_not_broadcast_shot_ids(spark, tmp_path):
    shots = [shot(n, created_at=utc_datetime("2024-03-05")) for n in range(5000)]
    source = InMemorySource(spark, player_shot_charts=shots)
    sync_sources(spark, source, str(tmp_path), utc_datetime("2024-03-01"))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), plans_run(spark) as plans:
        results = sync_sources(spark, source, str(tmp_path), utc_datetime("2024-04-01"))
    assert ("player_shot_charts", 5000, 0, 5000) in results
    assert plans and not re.search(
        r"BroadcastExchange\nInput \[1]: \[id#", "".join(plans)
    )


def test_shots_join_games_with_shuffled_hash_join(spark, dirty_folder):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            open_tables(spark, dirty_folder)["int_player_shots_enriched"]
        )
    assert "ShuffledHashJoin [coalesce(game_date" in plan
    assert "Sort [coalesce(game_date" not in plan


def test_plus_minus_iterations_do_not_shuffle_shares(spark):
    rows = [box_score("g", "ann"), box_score("g", "bob", "BEE", "12:00")]
    tables = create_tables(spark, games=[game("g")], player_game_basic_stats=rows)
    input_dfs = tables.pick("stg_player_game_basic_stats", "conformed_games")
    with settings(spark, NO_BROADCAST_CONF), plans_run(spark) as plans:
        assert player_adjusted_plus_minus(*input_dfs).count() == 2
    iteration_plans = [
        plan for plan in plans if "WriteFiles" in plan and "product#" in plan
    ]
    share_shuffle_pattern = (
        r"\) Exchange\nInput.*share#.*\nArguments: .*ENSURE_REQUIREMENTS"
    )
    assert len(iteration_plans) > 1 and not re.search(
        share_shuffle_pattern, "".join(iteration_plans)
    )


def test_add_shots_shuffles_only_source_columns(spark, dirty_folder, tmp_path):
    shots_df, games_df = open_tables(spark, dirty_folder).pick(
        "player_shot_charts", "conformed_games"
    )
    with settings(spark, NO_BROADCAST_CONF), plans_run(spark) as plans:
        add_shots(shots_df, games_df, Store(spark, tmp_path))
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput.*", "".join(plans)))
    assert "top_px#" in shuffle_inputs and not re.search(
        "raw#|shot_x_coordinate#", shuffle_inputs
    )


def test_diff_rows_aggregates_in_partitions_of_bounded_size(
    spark, dirty_folder, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 20_000)
    shots_df = open_tables(spark, dirty_folder)["player_shot_charts"]
    plan = get_physical_plan(diff_rows(shots_df, shots_df.filter("id % 2 = 0")))
    post_shuffle, num_partitions, pre_shuffle = re.split(
        r"Exchange hashpartitioning\(id#.*, (\d+)\), .*", plan
    )
    assert 8 < sizing.estimate_input_bytes(shots_df) / 10_000 <= int(num_partitions)
    assert (
        "HashAggregate(keys=[id#" in post_shuffle
        and "HashAggregate(keys=[id#" not in pre_shuffle
    )


def test_shots_join_charts_with_shuffled_hash_join(spark, dirty_folder):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(open_tables(spark, dirty_folder)["fct_player_shots"])
    assert re.search(r"ShuffledHashJoin .*_chart_player_id", plan)
    assert "Sort [coalesce(player_id" not in plan
