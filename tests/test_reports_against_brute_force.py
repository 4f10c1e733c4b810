"""Compare reports that cannot be expressed in SQL with plain Python reference implementations."""

import json

import pytest

from peerpitch.plans import teams
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "report",
    [teams.elo_ratings, teams.pass_network_centrality],
    ids=lambda report: report.__name__,
)
def test_iterative_report_matches_brute_force(spark, sample, report):
    """The split code paths run one Spark job per iteration, so ``test_iterative`` covers them on smaller inputs."""
    assert_same_rows(
        report(spark, str(sample.folder)).collect(),
        getattr(brute_force, report.__name__)(sample),
    )
