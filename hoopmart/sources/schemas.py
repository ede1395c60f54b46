"""Declared schemas for the seven source tables and four manually maintained lookup tables.

Every column is nullable so that invalid rows reach the data quality checks.
"""

# Every source table ends with audit timestamps for creation, last update and soft deletion.
AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "deleted_at")
_AUDIT_DDL = ", ".join(f"{name} timestamp" for name in AUDIT_TIMESTAMP_COLUMNS)

_BOX_SCORE_DDL = """
    fg bigint, fga bigint, fg_percent double,
    three_p bigint, three_pa bigint, three_p_percent double,
    ft bigint, fta bigint, ft_percent double,
    orb bigint, drb bigint, trb bigint,
    ast bigint, stl bigint, blk bigint, tov bigint, pf bigint, pts bigint"""

_ADVANCED_STATS_DDL = """
    ts_percent double, efg_percent double, three_p_ar double, f_tr double,
    orb_percent double, drb_percent double, trb_percent double,
    ast_percent double, stl_percent double, blk_percent double,
    tov_percent double, usg_percent double, o_rtg double, d_rtg double"""

SOURCE_SCHEMAS = {
    "games": f"""
        game_id string, game_date date, home_team string, visitor_team string,
        home_pts bigint, visitor_pts bigint, is_playoff boolean, start_time_et string,
        arena string, game_duration string, box_score_url string, {_AUDIT_DDL}""",
    "line_scores": f"""
        game_id string, team string, q1 bigint, q2 bigint, q3 bigint, q4 bigint,
        ot1 bigint, ot2 bigint, ot3 bigint, total bigint, {_AUDIT_DDL}""",
    "team_game_basic_stats": f"game_id string, team string, mp bigint, {_BOX_SCORE_DDL}, {_AUDIT_DDL}",
    "team_game_adv_stats": f"game_id string, team string, mp bigint, {_ADVANCED_STATS_DDL}, {_AUDIT_DDL}",
    "player_game_basic_stats": f"""
        game_id string, player_id string, team string, player_name string, status string,
        mp string, {_BOX_SCORE_DDL}, gm_sc double, plus_minus bigint, {_AUDIT_DDL}""",
    "player_game_adv_stats": f"""
        game_id string, player_id string, team string, player_name string,
        mp string, {_ADVANCED_STATS_DDL}, bpm double, {_AUDIT_DDL}""",
    "player_shot_charts": f"""
        id bigint, player_id string, season bigint, date_text string, qtr string,
        time_remaining string, top_px bigint, left_px bigint, shot_result boolean,
        shot_type string, distance_ft bigint, has_lead boolean, team_score bigint,
        opponent_team_score bigint, team string, opponent string, {_AUDIT_DDL}""",
}

LOOKUP_SCHEMAS = {
    "team_maps": """
        team_abbr string, full_name string, start_year int, end_year int,
        is_current boolean, code_source string, notes string""",
    "arena_maps": """
        arena_name string, city string, state_or_country string, arena_location string,
        start_date date, end_date date""",
    "arena_mappings": """
        arena_name string, city string, state_or_country string, arena_location string""",
    "team_abbreviation_mappings": "source_abbr string, team_abbr string",
}

RAW_SCHEMAS = SOURCE_SCHEMAS | LOOKUP_SCHEMAS

RAW_DESCRIPTIONS = {
    "games": "Every listed game as extracted: date, full team names, final score and arena.",
    "line_scores": "A team's points in each period of a game, as extracted.",
    "team_game_basic_stats": "A team's counting statistics in a game, as extracted.",
    "team_game_adv_stats": "The provider's rates and ratings of a team in a game, as extracted.",
    "player_game_basic_stats": "A listed player's status and counting statistics, as extracted.",
    "player_game_adv_stats": "The provider's rates and ratings of a player, as extracted.",
    "player_shot_charts": "Each charted field-goal attempt with its position, as extracted.",
    "team_maps": "Hand-kept: each team code, its full name and the seasons in which it is valid.",
    "arena_maps": "Hand-kept: where an arena is, and when its name was in use.",
    "arena_mappings": "Hand-kept: the list of arenas, one row for each name.",
    "team_abbreviation_mappings": "Hand-kept: the present franchise code of each team code.",
}

# Declared column names mapped to the SQL keywords the source database or a lookup file may use.
SOURCE_COLUMN_NAMES = {
    "game_date": "date",
    "date_text": "date",
    "top_px": "top",
    "left_px": "left",
    "shot_result": "result",
    "has_lead": "lead",
    "code_source": "source",
    "arena_location": "location",
}
