"""Compare players with their peers using the stored player-season table."""

from pyspark.sql import DataFrame

from peerpitch.chart import DEFAULT_GROUP, MIN_MINUTES
from peerpitch.errors import PlayerNotInPoolError
from peerpitch.functions.sql import aliased_columns, literal
from peerpitch.keys import LEAGUE_SEASON_KEYS
from peerpitch.operators import comparisons, profiles, ranking
from peerpitch.operators.filters import scopes_of, within
from peerpitch.sources.tables import Tables
from peerpitch.sources.warehouse import Warehouse
from peerpitch.staging import lookup, materialize


def _compare(
    requests: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    group: str,
    min_minutes: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the comparison results and the unresolved requests. Only the requested pools are ranked."""
    requested_seasons = requests.select(*LEAGUE_SEASON_KEYS).distinct()
    scopes = lookup(
        profiles.named_scopes(tables.match_list).join(
            requested_seasons, LEAGUE_SEASON_KEYS
        )
    )
    player_seasons = within(warehouse.player_seasons.read(), scopes_of(scopes))
    members = ranking.pool_members(
        player_seasons, tables.position_map, min_minutes, group
    )
    pools = ranking.group_into_pools(
        members, tables.metrics, "player_id", "player", "minutes"
    )
    resolved = materialize(comparisons.resolve_requests(requests, scopes, pools.rows))
    results = comparisons.build_player_comparisons(
        resolved, ranking.percentiles(pools, tables.metrics), tables.chart
    )
    return results, resolved.filter("error IS NOT NULL").select(
        *requests.columns, "error"
    )


def compare_requested_players(
    requests: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    group: str = DEFAULT_GROUP,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Return one row per metric for each request that matches a pool member; save the rest to ``comparison_errors``."""
    results, errors = _compare(requests, tables, warehouse, group, min_minutes)
    warehouse.save("comparison_errors", errors)
    return results


def compare_player(
    name: str,
    league: str,
    season: str,
    tables: Tables,
    warehouse: Warehouse,
    group: str = DEFAULT_GROUP,
    min_minutes: float = MIN_MINUTES,
) -> DataFrame:
    """Return a player's value and percentile for each metric, in chart order. Raises if they are not in the pool."""
    columns = aliased_columns(
        request_id="id",
        league=literal(league),
        season=literal(season),
        search_text=literal(name),
    )
    request = warehouse.spark.range(1).select(*columns)
    results, errors = _compare(request, tables, warehouse, group, min_minutes)
    if not errors.isEmpty():
        raise PlayerNotInPoolError(
            f"{name!r} is not a {group} with at least {min_minutes} minutes in {league} {season}"
        )
    return results.drop("request_id").orderBy("metric_order")
