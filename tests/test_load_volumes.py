"""Test shuffle volume during refreshes, loads and audits. All test data is synthetic."""

import re

import pytest

from hoopmart.functions import keys
from hoopmart.models.intermediate.shots import SHOOTER_KEY_COLUMN
from hoopmart.models.tables import Tables, open_tables
from hoopmart.operators.assertions import find_failures, unique
from hoopmart.operators.lineage import materialize
from hoopmart.operators.membership import prune_keys, bloom_anti_join
from hoopmart.operators.packing import transform_packed
from hoopmart.plans.refresh import build, extract_sources, refresh
from hoopmart.session import COPARTITIONED_JOIN_CONF
from hoopmart.sources import clustering
from hoopmart.sources.store import Store
from tests.support.compare import assert_same_rows
from tests.support.league import (
    InMemorySource,
    box_score,
    create_df,
    game,
    shot,
    create_tables,
    values,
)
from tests.support.session import (
    NO_BROADCAST_CONF,
    plans_run,
    count_shuffled_rows,
    settings,
    get_shuffled_columns,
)

# Spark's default join settings, with broadcast joins disabled to simulate large tables.
BASELINE_CONF = NO_BROADCAST_CONF | dict.fromkeys(COPARTITIONED_JOIN_CONF, "true")


def get_shuffled_columns_for_plans(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the given plans."""
    inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def find_write_plans(table: str, plans: list[str]) -> list[str]:
    write_plans = [
        plan
        for plan in plans
        if re.search(rf"Arguments: \S+/tables/{table}/load=", plan)
    ]
    assert write_plans
    return write_plans


@pytest.fixture(scope="module")
def plain_refresh(spark, dirty_folder, tmp_path_factory) -> tuple[Store, list[str]]:
    """Run a full refresh with `BASELINE_CONF` and return the store and the executed plans."""
    root = str(tmp_path_factory.mktemp("plain"))
    with settings(spark, BASELINE_CONF), plans_run(spark) as plans:
        refresh(spark, dirty_folder, root, full=True)
    return Store(spark, root), plans


def test_box_scores_are_copied_and_joined_without_shuffle(
    spark, plain_refresh, dirty_folder
):
    store, plans = plain_refresh
    for table in ("player_game_basic_stats", "player_game_adv_stats"):
        assert not get_shuffled_columns_for_plans(find_write_plans(table, plans))
    shuffles = get_shuffled_columns_for_plans(
        find_write_plans("int_player_performance", plans)
    )
    assert shuffles and not any("player_id" in columns for columns in shuffles)
    expected_df = open_tables(spark, dirty_folder)["int_player_performance"]
    assert_same_rows(store.read("int_player_performance"), expected_df)


def test_high_bucket_count_writes_one_file_per_bucket(
    spark, dirty_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustering, "MAX_DIRECT_BUCKETS", 1)
    with settings(spark, {clustering.MAX_PARTITION_BYTES_KEY: "20k"}), plans_run(
        spark
    ) as plans:
        store = extract_sources(spark, dirty_folder, str(tmp_path))
    assert get_shuffled_columns_for_plans(find_write_plans("line_scores", plans))
    assert len(store.read("line_scores").inputFiles()) <= store.notes["buckets"]


def test_bit_packing_round_trips_in_range_and_overflow_values(spark):
    edge_values = [None, -(2**63), -1, 0, 1, 6, 7, 8, 2**63 - 1]
    rows = [
        (n, m, flag)
        for n in edge_values
        for m in (None, -1, 5)
        for flag in (None, True, False)
    ]
    df = create_df(spark, "n bigint, m int, flag boolean", rows)

    def check_and_repartition(packed_df):
        assert set(values(packed_df, "n")) == {None, -(2**63), -1, 7, 8, 2**63 - 1}
        return packed_df.repartition(2)

    unpacked_df = transform_packed(
        df, {"n": 3, "m": 58, "flag": 2}, check_and_repartition
    )
    assert unpacked_df.dtypes == df.dtypes and values(unpacked_df) == values(df)


def test_shots_are_shuffled_packed_and_without_long_keys(spark, dirty_folder):
    with settings(spark, NO_BROADCAST_CONF):
        fact_df = open_tables(spark, dirty_folder)["fct_player_shots"]
        shuffled_columns = set().union(*get_shuffled_columns(fact_df))
        arrow_table = fact_df.toArrow()
    assert "_packed" in shuffled_columns and not shuffled_columns & {
        "player_key",
        "shot_distance_zone",
    }
    assert_same_rows(open_tables(spark, dirty_folder)["fct_player_shots"], arrow_table)


@pytest.mark.parametrize(
    "fact, shuffles",
    [
        ("fct_player_game_stats", 0),
        ("fct_player_game_shooting", 1),
        ("fct_quarter_scoring", 0),
    ],
)
def test_large_facts_shuffle_only_for_aggregation(
    spark, plain_refresh, dirty_folder, fact, shuffles
):
    store, plans = plain_refresh
    fact_columns = {"player_id", "player_key", "points_scored"}
    fact_shuffles = {
        frozenset(columns)
        for columns in get_shuffled_columns_for_plans(find_write_plans(fact, plans))
        if columns & fact_columns
    }
    assert len(fact_shuffles) == shuffles
    assert_same_rows(store.read(fact), open_tables(spark, dirty_folder)[fact])


def test_rebuilt_fact_uses_current_arena_keys(spark, plain_refresh):
    store = plain_refresh[0].snapshot()
    assert (
        not store.read("fct_player_game_stats")
        .filter("arena_key IS NOT NULL")
        .isEmpty()
    )
    store.overwrite("dim_arenas", store.read("dim_arenas").limit(0))
    fact_df = Tables(store, store).derive("fct_player_game_stats")
    assert set(values(fact_df, "arena_key")) == {None}


def test_initial_collision_check_shuffles_only_hashes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keys, "ID_BITS", 16)
    source = InMemorySource(
        spark, player_game_basic_stats=[box_score("g", "ann", ft=900, fta=1000)]
    )
    with plans_run(spark) as plans:
        tables = build(
            spark, str(tmp_path), ["reassigned_free_throws"], origin=source
        ).tables
    assert {"hash"} in get_shuffled_columns_for_plans(plans)
    collisions = values(Tables(source)["reassigned_free_throws"])
    assert values(tables["reassigned_free_throws"]) == collisions != []


def test_duplicate_ids_are_detected_without_shuffling_unique_ids(spark):
    extra_ids_df = create_df(
        spark, "id bigint", [(n,) for n in (-64, -1, -1, 63, 20_000, None, None)]
    )
    failures_df = find_failures(
        spark.range(-100, 20_000).union(extra_ids_df), [unique("id")]
    )
    expected = [('{"id":-1}', 3), ('{"id":-64}', 2), ('{"id":63}', 2)]
    assert values(failures_df, "failing", "occurrences") == expected
    assert count_shuffled_rows(failures_df, "id") < 1000


def test_enriched_shots_write_shuffles_full_rows_only_for_game_join(plain_refresh):
    shuffles = get_shuffled_columns_for_plans(
        find_write_plans("int_player_shots_enriched", plain_refresh[1])
    )
    [shot_columns] = {
        frozenset(columns) for columns in shuffles if "shot_x_coordinate" in columns
    }
    assert "game_date" in shot_columns and "game_id" not in shot_columns
    assert not any("_chart_player_id" in columns for columns in shuffles)


def test_only_known_shooters_get_key_regardless_of_game_match(spark):
    overrides = [{}, {"opponent": None}, {"date_text": "unreadable"}]
    shots = [
        shot(10 * n + len(p), p, **overrides[n])
        for n in range(3)
        for p in ("ann", "nobody")
    ]
    box_scores = [box_score("g", "ann", ft=1, fta=1)]
    tables = create_tables(
        spark,
        games=[game("g")],
        player_shot_charts=shots,
        player_game_basic_stats=box_scores,
    )
    with settings(spark, NO_BROADCAST_CONF):
        attempts_df = tables.derive("int_player_shots_enriched", to_store=True)
        key_matches = values(
            attempts_df.selectExpr(
                "player_id", f"{SHOOTER_KEY_COLUMN} <=> md5(player_id)"
            )
        )
    assert key_matches == [("ann", True)] * 4 + [("nobody", False)] * 3


def test_rows_replaced_by_large_batch_are_not_shuffled(spark):
    stored_df = materialize(
        spark.range(40_000).selectExpr("nullif(id, 1) AS k", "id AS figure")
    )
    batch_df = materialize(spark.range(0, 400_000, 2).selectExpr("nullif(id, 0) AS k"))
    with settings(spark, NO_BROADCAST_CONF):
        pruned_keys_df, key_count = prune_keys(stored_df, batch_df, 200_000)
        retained_df = bloom_anti_join(stored_df, pruned_keys_df, key_count)
        assert (
            19_999 <= key_count < 25_000
            and count_shuffled_rows(retained_df, "figure") < 2000
        )
        assert values(retained_df, "figure") == [0, *range(1, 40_000, 2)]
