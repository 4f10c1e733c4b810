"""Player-season models. The holdout split is by player, so no player is in both the training and holdout sets."""

import json

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch import metrics
from peerpitch.chart import MIN_MINUTES
from peerpitch.functions import pitch
from peerpitch.functions.clock import minutes
from peerpitch.functions.numbers import to_decimal, ratio
from peerpitch.functions.sql import literal, literal_list
from peerpitch.keys import PLAYER_SEASON_KEYS, SCOPE_KEYS
from peerpitch.models.linear import feature_array, fit_ridge, is_holdout
from peerpitch.operators import ranking, seasons
from peerpitch.staging import lookup, materialize, materialize_with_metrics

_HAS_VALID_LOCATION = pitch.is_on_pitch("location")
_DEPTH = pitch.x_coord("location")
_WIDTH = f"abs({pitch.y_coord('location')} - {pitch.GOAL_Y})"
_EXTRA_EVENT_TYPES = {
    "saves": "Goal Keeper",
    "clearances": "Clearance",
    "pressures": "Pressure",
}

# The standard totals, plus extra ones that capture a player's action types and locations.
_POSITION_TOTALS = {
    **metrics.TOTALS,
    **{
        name: metrics.indicator(f"type = '{event_type}'")
        for name, event_type in _EXTRA_EVENT_TYPES.items()
    },
    "located": metrics.indicator(_HAS_VALID_LOCATION),
    "depth_yards": f"if({_HAS_VALID_LOCATION}, {to_decimal(_DEPTH)}, NULL)",
    "width_yards": f"if({_HAS_VALID_LOCATION}, {to_decimal(_WIDTH)}, NULL)",
}
_POSITION_FEATURES = {
    **{name: f"sqrt(greatest({rate}, 0))" for name, rate in metrics.RATES.items()},
    **{name: f"sqrt({metrics.per90(name)})" for name in _EXTRA_EVENT_TYPES},
    "depth": f"coalesce({ratio('depth_yards', 'located')}, {pitch.LENGTH / 2})",
    "width": f"coalesce({ratio('width_yards', 'located')}, {pitch.WIDTH / 4})",
}

# Shot volume is more stable than shot quality, so it helps predict how much of a season's xG is repeatable.
_FORECAST_FEATURES = {
    "npxg": "coalesce(npxg_per90, 0)",
    "shots": "coalesce(shots_per90, 0)",
}


def predict_position_groups(
    events: DataFrame, position_map: DataFrame, min_minutes: float = MIN_MINUTES
) -> DataFrame:
    """Predict each eligible player's position group from rates and event locations, using multinomial regression.

    Intended for players whose position is missing from the map: ``predicted_group`` can assign them to a peer pool.
    """
    totals = seasons.compute_season_totals(events, _POSITION_TOTALS)
    eligible = ranking.regulars(
        totals.selectExpr("*", f"{minutes('played_ms')} AS minutes"), min_minutes
    )
    players, stats = materialize_with_metrics(
        ranking.with_position_group(eligible, position_map).selectExpr(
            *PLAYER_SEASON_KEYS,
            "position_group AS known_group",
            f"{is_holdout('player_id')} AS holdout",
            f"{feature_array(_POSITION_FEATURES)} AS features",
        ),
        groups="to_json(sort_array(collect_set(if(holdout, NULL, known_group))))",
    )
    output_columns = [*PLAYER_SEASON_KEYS, "known_group", "holdout"]
    groups = json.loads(stats["groups"])
    if len(groups) < 2:
        group, confidence = (literal(groups[0]), "1") if groups else ("NULL", "NULL")
        return players.selectExpr(
            *output_columns,
            f"string({group}) AS predicted_group",
            f"double({confidence}) AS confidence",
        )

    players = players.withColumn("features", array_to_vector(F.col("features")))
    training_df = players.filter("known_group IS NOT NULL AND NOT holdout").selectExpr(
        "features",
        f"double(array_position(array({literal_list(groups)}), known_group) - 1) AS label",
    )
    model = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=25, tol=1e-3
    ).fit(training_df)
    return (
        model.transform(players)
        .withColumn("probability", vector_to_array(F.col("probability")))
        .selectExpr(
            *output_columns,
            f"get(array({literal_list(groups)}), int(prediction)) AS predicted_group",
            "round(array_max(probability), 6) AS confidence",
        )
    )


def forecast_npxg(
    player_seasons: DataFrame,
    adjacent_seasons: DataFrame,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Forecast each eligible player's non-penalty expected goals per 90 in the competition's next season.

    A ridge regression on this season's expected goals and shots shrinks outlier seasons towards the mean for similar
    players. If no training player has two consecutive seasons, the forecast falls back to this season's value.
    """
    eligible = materialize(
        ranking.regulars(player_seasons, min_minutes).join(
            lookup(adjacent_seasons), SCOPE_KEYS
        )
    )
    next_season = eligible.selectExpr(
        "competition_id",
        "season_id AS next_season_id",
        "player_id",
        "npxg_per90 AS next_npxg_per90",
    )
    paired = eligible.join(
        next_season, ["competition_id", "next_season_id", "player_id"], "left"
    ).selectExpr("*", f"{is_holdout('player_id')} AS holdout")
    model = fit_ridge(
        paired.filter("next_npxg_per90 IS NOT NULL AND NOT holdout"),
        "next_npxg_per90",
        _FORECAST_FEATURES,
    )
    forecast = (
        f"greatest({model.value(_FORECAST_FEATURES)}, 0D)" if model else "npxg_per90"
    )
    return paired.selectExpr(
        *PLAYER_SEASON_KEYS,
        "npxg_per90",
        "next_npxg_per90",
        "holdout",
        f"{forecast} AS forecast",
    )
