"""Expected goals and pass completion models, trained on the location and context of each action.

Neither model uses player identity or the provider's own estimate as a feature. The holdout split is by match, so no
match appears in both the training and holdout sets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from peerpitch import metrics
from peerpitch.functions import pitch
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import EVENT_KEYS, PLAYER_SEASON_KEYS
from peerpitch.models.linear import (
    LinearModel,
    fit_logistic,
    binary_feature,
    compute_holdout_log_loss,
    is_holdout,
)
from peerpitch.operators.events import deduplicate_events


@dataclass(frozen=True)
class ActionModel:
    """A logistic regression specification for one event type: its filter, label and features."""

    name: str
    condition: str
    label: str
    success: str
    probability: str
    inputs: Sequence[str]
    features: Mapping[str, str]

    def actions(self, events: DataFrame) -> DataFrame:
        """Return the deduplicated matching events with their label, input columns and ``holdout`` flag."""
        return deduplicate_events(
            events.filter(self.condition),
            *PLAYER_SEASON_KEYS,
            f"{self.success} AS {self.label}",
            *self.inputs,
        ).selectExpr("*", f"{is_holdout('match_id')} AS holdout")

    def fit(self, actions: DataFrame) -> LinearModel:
        return fit_logistic(actions.filter("NOT holdout"), self.label, self.features)

    def score(self, actions: DataFrame, model: LinearModel) -> DataFrame:
        probability = f"{model.probability(self.features)} AS {self.probability}"
        return actions.selectExpr(
            *EVENT_KEYS, *PLAYER_SEASON_KEYS, self.label, "holdout", probability
        )

    def evaluate(self, scored: DataFrame) -> DataFrame:
        return compute_holdout_log_loss(scored, self.label, self.probability)


def _clamp_to_pitch(point: str, prefix: str = "") -> list[str]:
    """Return expressions that clamp a point's coordinates to the pitch, so that outliers cannot distort the fit."""
    return [
        f"least(greatest({pitch.x_coord(point)}, 0), {pitch.LENGTH}) AS {prefix}x",
        f"least(greatest({pitch.y_coord(point)}, 0), {pitch.WIDTH}) AS {prefix}y",
    ]


_DEPTH = f"({pitch.GOAL_X} - x)"
_OFFSET = f"({pitch.GOAL_Y} - y)"
_GOAL_DISTANCE = f"hypot({_DEPTH}, {_OFFSET})"
_PASS_LENGTH = "hypot(end_x - x, end_y - y)"
_IS_HIGH_PASS = binary_feature("pass_height = 'High Pass'")

EXPECTED_GOALS = ActionModel(
    name="xg_model",
    condition=f"{metrics.NON_PENALTY_SHOT} AND {pitch.is_valid_point('location')}",
    label="is_goal",
    success=metrics.GOAL,
    probability="goal_probability",
    inputs=[
        *_clamp_to_pitch("location"),
        "shot_type",
        "shot_body_part",
        "under_pressure",
    ],
    features={
        "range": f"{_GOAL_DISTANCE} / 10",
        "log_range": f"log1p({_GOAL_DISTANCE})",
        "goal_angle": f"atan2({pitch.GOAL_WIDTH} * {_DEPTH}, pow({_GOAL_DISTANCE}, 2) - {(pitch.GOAL_WIDTH // 2) ** 2})",
        "offset": f"abs({_OFFSET}) / 10",
        "header": binary_feature("shot_body_part = 'Head'"),
        "free_kick": binary_feature("shot_type = 'Free Kick'"),
        "pressed": binary_feature("under_pressure"),
    },
)

PASS_COMPLETION = ActionModel(
    name="pass_model",
    condition=f"type = 'Pass' AND {pitch.is_valid_point('location')} AND {pitch.is_valid_point('pass_end_location')}",
    label="completed",
    success="pass_outcome IS NULL",
    probability="completion_probability",
    inputs=[
        *_clamp_to_pitch("location"),
        *_clamp_to_pitch("pass_end_location", "end_"),
        "pass_height",
        "under_pressure",
    ],
    features={
        "length": f"{_PASS_LENGTH} / 10",
        "log_length": f"log1p({_PASS_LENGTH})",
        "advance": "(end_x - x) / 10",
        "end_depth": f"end_x / {pitch.OWN_THIRD_END}",
        "into_final_third": f"greatest(end_x - {pitch.LENGTH - pitch.OWN_THIRD_END}, 0) / 10",
        "end_width": f"abs({pitch.GOAL_Y} - end_y) / 10",
        "high": _IS_HIGH_PASS,
        "high_length": f"{_IS_HIGH_PASS} * {_PASS_LENGTH} / 10",
        "low": binary_feature("pass_height = 'Low Pass'"),
        "pressed": binary_feature("under_pressure"),
    },
)


def compare_pass_completion_to_expected(scored_passes: DataFrame) -> DataFrame:
    """Compare each player-season's actual pass completion rate with the model's expected rate for the same passes."""
    return (
        scored_passes.filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(
            *aliased_columns(
                n_passes="count(1)",
                actual_pct="100 * avg(double(completed))",
                expected_pct="100 * avg(completion_probability)",
            )
        )
        .selectExpr("*", "actual_pct - expected_pct AS pct_above_expected")
    )
