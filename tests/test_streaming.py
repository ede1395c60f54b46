"""Tests for the streaming jobs with out-of-order input and failures before and after publishing."""

import uuid
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hoopmart.sources.store import MAX_FOLDERS, Store
from hoopmart.streaming.box_pairs import PAIRS_TABLE, pair_box_scores
from hoopmart.streaming.feeds import read_feed
from hoopmart.streaming.line_scores import (
    KEYLESS_TABLE,
    read_current_line_scores,
    merge_line_scores,
)
from hoopmart.streaming.shots import (
    SHOTS_TABLE,
    add_shots,
    ingest_shots,
    read_loaded_shots,
    read_quarantined_shots,
    retry_unmatched,
    read_shot_outcomes,
)
from hoopmart.streaming.standings import STANDINGS_TABLE, track_standings
from tests.support.league import (
    box_score,
    game,
    line_score,
    utc_datetime,
    advanced_box_score,
    shot,
    create_tables,
    values,
    write_rows,
)

BASIC = "player_game_basic_stats"
ADVANCED = "player_game_adv_stats"


def day(offset_days: float):
    return utc_datetime("2024-03-01") + timedelta(days=offset_days)


@pytest.fixture(params=["in one batch", "batch by batch with stops"])
def stream(request, spark, tmp_path, monkeypatch):
    """Return a function that runs a job on (source table, rows) batches and returns its Store.

    In batch-by-batch mode, the second batch fails twice: just before publishing, then just after.
    """
    destination = str(tmp_path / "out")
    original_publish = Store.publish

    def fail_before_publish(store):
        raise InterruptedError

    def fail_after_publish(store):
        original_publish(store)
        raise InterruptedError

    def run_job(job, batches, *static_inputs) -> Store:
        input_dirs = {name: tmp_path / name for name, _ in batches}
        for input_dir in input_dirs.values():
            input_dir.mkdir()

        def process_available_files():
            feeds = [
                read_feed(spark, name, str(input_dir))
                for name, input_dir in input_dirs.items()
            ]
            job(*feeds, *static_inputs, destination).awaitTermination()

        for batch_index, (name, rows) in enumerate(batches):
            write_rows(input_dirs[name] / f"{uuid.uuid4().hex}.parquet", name, rows)
            if request.param == "in one batch":
                continue
            for failing_publish in (
                [fail_before_publish, fail_after_publish] if batch_index == 1 else []
            ):
                with monkeypatch.context() as patch:
                    patch.setattr(Store, "publish", failing_publish)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        process_available_files()
            process_available_files()
        process_available_files()
        return Store(spark, destination)

    return run_job


def test_every_shot_is_loaded_or_quarantined_exactly_once(spark, stream):
    duplicate_games = [game("b"), game("a", home="Bees", visitor="Ants")]
    games_df = create_tables(spark, games=duplicate_games)["conformed_games"]
    batches = [
        [shot(1, shot_result=True), shot(2, None, deleted_at=day(9))],
        [shot(3, team=None), shot(4, team="BEE", opponent="ANT")],
        [shot(5, date_text="2024-03-04"), shot(6, opponent=None)],
    ]
    store = stream(
        ingest_shots, [("player_shot_charts", rows) for rows in batches], games_df
    )
    columns = ["shot_id", "outcome", "points_generated", "matched_games", "game_id"]
    assert values(read_shot_outcomes(store), *columns) == [
        (1, "loaded", 2, 2, "a"),
        (2, "deleted", None, 0, None),
        (3, "incomplete", None, 0, None),
        (4, "loaded", 0, 2, "a"),
        (5, "bad_date", 0, 0, None),
        (6, "unmatched", 0, 0, None),
    ]
    assert values(read_loaded_shots(store), "shot_id") == [1, 4]
    assert ("bad_date", "2024-03-04") in values(
        read_quarantined_shots(store), "reason", "date_text"
    )


def test_each_batch_reads_latest_games_and_folder_count_is_bounded(spark, tmp_path):
    num_batches = MAX_FOLDERS + 3
    for n in range(num_batches):
        write_rows(tmp_path / f"in/{n}.parquet", "player_shot_charts", [shot(n)])
    snapshots = [
        create_tables(spark, games=games)["conformed_games"]
        for games in ([], [game("g")])
    ]
    games_per_batch = iter([snapshots[0], *[snapshots[1]] * num_batches])
    stream_df = read_feed(
        spark, "player_shot_charts", str(tmp_path / "in"), files_per_batch=1
    )
    ingest_shots(
        stream_df, lambda: next(games_per_batch), str(tmp_path / "out")
    ).awaitTermination()

    store = Store(spark, tmp_path / "out")
    assert values(read_shot_outcomes(store), "shot_id") == list(range(num_batches))
    assert read_loaded_shots(store).count() == num_batches - 1
    assert (
        store.release_number == num_batches
        and len(store.locations(SHOTS_TABLE)) <= MAX_FOLDERS
    )


def test_retry_loads_newly_matched_shots_and_leaves_others_unchanged(spark, tmp_path):
    shots = [shot(n, date_text=f"Mar {n},2024") for n in (4, 5, 6, 99)]
    store = Store(spark, tmp_path)
    initial_tables = create_tables(
        spark, games=[game("since deleted")], player_shot_charts=shots
    )
    add_shots(*initial_tables.pick("player_shot_charts", "conformed_games"), store)
    store.publish()

    games_df = create_tables(
        spark, games=[game(game_id, "2024-03-05") for game_id in "ba"]
    )["conformed_games"]
    unmatched_row = (6, date(2024, 3, 6), "unmatched", 0, None)
    loaded_row = (5, date(2024, 3, 5), "loaded", 2, "a")
    assert values(retry_unmatched(games_df, tmp_path)) == [loaded_row, unmatched_row]
    assert values(retry_unmatched(games_df, tmp_path)) == [unmatched_row]
    updated_store = Store(spark, tmp_path)
    assert values(read_loaded_shots(updated_store), "shot_id", "game_id") == [
        (4, "since deleted"),
        (5, "a"),
    ]
    assert values(read_quarantined_shots(updated_store), "id", "reason") == [
        (6, "unmatched"),
        (99, "bad_date"),
    ]


def test_standings_count_each_game_once_including_late_arrivals(spark, stream):
    batches = [
        [game("a", "2024-04-01")],
        [game("b", "2023-11-01", score=(80, 85)), game("tied", score=(9, 9))],
        [
            game("c", "2023-12-01", home="Cods"),
            game("d", "2015-01-01"),
            game("e", home="Nobody"),
        ],
    ]
    team_maps_df = create_tables(spark)["team_maps"]
    store = stream(track_standings, [("games", rows) for rows in batches], team_maps_df)
    assert values(store.read(STANDINGS_TABLE)) == [
        (2014, "ANT", 1, 1, 0, 100, 90, date(2015, 1, 1)),
        (2014, "BEE", 1, 0, 1, 90, 100, date(2015, 1, 1)),
        (2023, "ANT", 2, 1, 1, 180, 175, date(2024, 4, 1)),
        (2023, "BEE", 3, 1, 2, 265, 280, date(2024, 4, 1)),
        (2023, "COD", 1, 1, 0, 100, 90, date(2023, 12, 1)),
    ]


def test_merge_keeps_latest_change_and_stale_rows_do_not_undo_deletes(stream):
    batches = [
        [
            line_score("corrected", "ANT", 2, created_at=day(1), updated_at=day(200)),
            line_score("deleted", "ANT", 1, created_at=day(1), deleted_at=day(5)),
            line_score("undated", "ANT", 1, total=9),
        ],
        [
            line_score("replaced", "ANT", 9, created_at=day(1), deleted_at=day(3)),
            line_score("undated", "ANT", 2, total=8),
            line_score(None, "ANT", 1),
        ],
        [
            line_score("corrected", "ANT", 1, created_at=day(2)),
            line_score("deleted", "ANT", 1, created_at=day(4)),
            line_score("replaced", "ANT", 3, created_at=day(3)),
        ],
    ]
    store = stream(merge_line_scores, [("line_scores", rows) for rows in batches])
    current_rows = values(read_current_line_scores(store), "game_id", "q1")
    assert current_rows == [("corrected", 2), ("replaced", 3), ("undated", 1)]
    assert store.read(KEYLESS_TABLE).count() == 1


def test_stream_fails_when_store_is_ahead_of_checkpoint(spark, tmp_path):
    store = Store(spark, tmp_path / "out")
    store.notes["batch_id"] = 5
    store.publish()
    write_rows(
        tmp_path / "in/first.parquet", "line_scores", [line_score("g", "ANT", 1)]
    )
    changes_df = read_feed(spark, "line_scores", str(tmp_path / "in"))
    with pytest.raises(StreamingQueryException, match="out of step"):
        merge_line_scores(changes_df, store.root.path).awaitTermination()


def test_box_scores_join_within_thirty_days_in_either_arrival_order(stream):
    just_outside_window = day(30) + timedelta(microseconds=1)
    batches = [
        (
            BASIC,
            [
                box_score("g", name, pts=7, created_at=day(0))
                for name in ("ann", "bob", "bob")
            ],
        ),
        (
            ADVANCED,
            [
                advanced_box_score("g", "ann", created_at=just_outside_window),
                advanced_box_score("g", "bob", bpm=2.0, created_at=day(30)),
                advanced_box_score("g", "cy", created_at=day(-400)),
                advanced_box_score("g", "di", created_at=day(0)),
            ],
        ),
        (
            BASIC,
            [
                box_score("g", "cy", created_at=day(-430)),
                box_score("g", "di", status="Injured", created_at=day(0)),
                box_score("g", "bob", pts=8, created_at=day(60)),
            ],
        ),
    ]
    pairs_df = stream(pair_box_scores, batches).read(PAIRS_TABLE)
    day_offset_expr = "datediff(complete_at, '2024-03-01')"
    assert values(
        pairs_df, "player_id", "points", "box_plus_minus", day_offset_expr
    ) == [
        ("bob", 7, 2, 30),
        ("bob", 7, 2, 30),
        ("bob", 8, 2, 60),
        ("cy", 0, 0, -400),
    ]
