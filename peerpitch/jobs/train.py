"""Train models, save them to the warehouse, and score new events with the saved models."""

from pyspark.sql import DataFrame

from peerpitch.models import styles
from peerpitch.models.actions import (
    PASS_COMPLETION,
    ActionModel,
    compare_pass_completion_to_expected,
)
from peerpitch.models.linear import LinearModel
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import materialize, run_concurrently


def train(
    action_model: ActionModel, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit a model and return every modelled event with its predicted probability.

    The weights are saved under the model's name, and the holdout log loss and baseline as ``{name}_evaluation``.
    """
    actions = materialize(action_model.actions(events))
    fitted_model = action_model.fit(actions)
    scored = action_model.score(actions, fitted_model)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            action_model.name, fitted_model.to_rows(warehouse.spark)
        ),
        lambda: warehouse.save(
            f"{action_model.name}_evaluation", action_model.evaluate(scored)
        ),
    )
    return scored


def score(
    action_model: ActionModel, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score events with the model most recently saved by :func:`train`."""
    return action_model.score(
        action_model.actions(events),
        LinearModel.from_rows(warehouse.table(action_model.name).read()),
    )


def train_passing(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """:func:`train` the pass model, and save each player's expected and actual completion as ``player_passing``."""
    scored = train(PASS_COMPLETION, events, warehouse)
    warehouse.save("player_passing", compare_pass_completion_to_expected(scored))
    return scored


def cluster_playing_styles(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Cluster percentile profiles into playing styles, and save the centroids and sizes as ``playing_styles``."""
    clustered = styles.cluster_styles(profiles)
    warehouse.save("playing_styles", styles.summarize_styles(clustered))
    return clustered.drop("centre")
