"""Predict the home team's win probability from both teams' pre-game form."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.numeric import log_odds_to_probability
from hoopmart.models.intermediate.games import unpivot_game_teams
from hoopmart.operators.aggregation import aggregate_by
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.lineage import materialize
from hoopmart.operators.projection import derive

GAME_OUTPUT_COLUMNS = (
    "game_id",
    "game_date",
    "home_team",
    "visitor_team",
    "is_home_team_winner",
)

# Form is a team's mean margin on prior dates, within the season and across all seasons.
FORM_WINDOWS = {"season_form": "team, season_start_year", "long_form": "team"}
# Smooth form with this many zero-margin pseudo-games, so that a single result cannot dominate.
PRIOR_GAMES = 5
RIDGE_PENALTY = 0.01


def game_winner_model(games: DataFrame) -> DataFrame:
    """Score the latest season's games with a logistic regression trained on all earlier seasons.

    Features use only dates before the game. With no earlier seasons, every probability is 0.5.
    """
    results = games.select(
        *GAME_OUTPUT_COLUMNS, "season_start_year", "home_points", "visitor_points"
    )
    features = materialize(with_form_differentials(materialize(results)))
    latest_season = F.lit(features.selectExpr("max(season_start_year)").first()[0])
    log_odds = _fit_log_odds_expr(
        features.filter(features.season_start_year < latest_season)
    )
    latest_games = features.filter(features.season_start_year == latest_season)
    return latest_games.select(
        *GAME_OUTPUT_COLUMNS,
        log_odds_to_probability(log_odds).alias("home_win_probability"),
    )


def with_form_differentials(games: DataFrame) -> DataFrame:
    """Add the home-minus-visitor form differential for each window in `FORM_WINDOWS`."""
    # Pre-aggregate by team and date, so window size is bounded by the date count even under skew.
    daily_totals = aggregate_by(
        unpivot_game_teams(games),
        ["team", "season_start_year", "game_date"],
        games="count(*)",
        margin="sum(points_for - points_against)",
    )
    form_exprs = []
    for name, partition_keys in FORM_WINDOWS.items():
        prior_window = f"""OVER (PARTITION BY {partition_keys} ORDER BY game_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        mean_margin = (
            f"sum(margin) {prior_window} / (sum(games) {prior_window} + {PRIOR_GAMES})"
        )
        form_exprs.append(f"coalesce({mean_margin}, 0) AS {name}")
    team_form = daily_totals.selectExpr(
        "team", "game_date", f"struct({', '.join(form_exprs)}) AS form"
    )
    for side in ("home", "visitor"):
        join_keys = {f"{side}_team": "team", "game_date": "game_date"}
        games = lookup_join(games, team_form, join_keys).withColumnRenamed("form", side)
    differentials = {name: f"home.{name} - visitor.{name}" for name in FORM_WINDOWS}
    return derive(games, **differentials).drop("home", "visitor")


def _fit_log_odds_expr(training_games: DataFrame) -> str:
    """Fit the home win log-odds and return them as SQL, so that scoring needs no model object."""
    if training_games.isEmpty():
        return "0D"
    assembler = VectorAssembler(inputCols=list(FORM_WINDOWS), outputCol="features")
    labelled = assembler.transform(
        derive(training_games, label="double(is_home_team_winner)")
    )
    model = LogisticRegression(family="binomial", regParam=RIDGE_PENALTY).fit(labelled)
    weights = zip(FORM_WINDOWS, model.coefficients.toArray().tolist(), strict=True)
    # The intercept is infinite if all labels are equal. SQL has no infinity literal, so use a cast.
    terms = [
        f"double('{model.intercept}')",
        *(f"{weight}D * {name}" for name, weight in weights),
    ]
    return " + ".join(terms)
