"""Batch replay of the site's player search over a table of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.functions import captions, text
from peerpitch.functions.sql import aliased_columns
from peerpitch.keys import LEAGUE_SEASON_KEYS
from peerpitch.operators.substrings import join_on_substring
from peerpitch.sources import published
from peerpitch.staging import lookup, materialize, share_out

# Shard large manifests to avoid skew, so that the hits for a popular page are spread across many tasks.
_ENTRIES_PER_SHARD = 2_000
_MAX_SHARDS = 256

_QUERY_KEY = [*LEAGUE_SEASON_KEYS, "typed"]
_SEARCH_TEXT_EXPR = "coalesce(search_text, '') AS typed"


def get_current_manifests(files: DataFrame) -> DataFrame:
    """The manifest that each league season's page uses: of several, the one with the greatest path."""
    return materialize(
        published.read_manifests(files)
        .groupBy(*LEAGUE_SEASON_KEYS)
        .agg(
            *aliased_columns(
                manifest_path="max(manifest_path)",
                players="max_by(players, manifest_path)",
            )
        )
    )


def _run_search_queries(requests: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the matching manifest entries for each distinct query (league season and ``typed`` text)."""
    queries = requests.selectExpr(*LEAGUE_SEASON_KEYS, _SEARCH_TEXT_EXPR).distinct()
    n_shards_expr = (
        f"least(1 + size(players) div {_ENTRIES_PER_SHARD}, {_MAX_SHARDS}) AS n_shards"
    )
    sharded_manifests = manifests.selectExpr("*", n_shards_expr)
    entries = (
        published.manifest_entries(sharded_manifests)
        .selectExpr(
            "manifest_path", "entry_no % n_shards AS shard", "entry_no", "name", "slug"
        )
        .transform(share_out, "manifest_path", "entry_no")
        .withColumn("folded_name", text.search_key("name"))
    )
    search_terms = (
        queries.join(sharded_manifests.drop("players"), LEAGUE_SEASON_KEYS)
        .transform(share_out, *_QUERY_KEY)
        .withColumn("needle", text.search_needle(F.col("typed")))
        .selectExpr(
            "* EXCEPT (n_shards)", "explode(sequence(0, n_shards - 1)) AS shard"
        )
    )
    hits = join_on_substring(
        entries, "folded_name", search_terms, "needle", ["manifest_path", "shard"]
    )
    return hits.selectExpr(*_QUERY_KEY, "manifest_path", "entry_no", "name", "slug")


def search(requests: DataFrame, manifests: DataFrame) -> DataFrame:
    """Join each request to every entry in its manifest whose name contains the trimmed ``search_text``.

    Matching ignores case and accents and has no wildcards. Blank or null text matches every entry. Identical queries
    on the same page are evaluated once, and the results are then joined back to the request log.
    """
    hits = requests.selectExpr("*", _SEARCH_TEXT_EXPR).join(
        lookup(_run_search_queries(requests, manifests)), _QUERY_KEY
    )
    return hits.selectExpr(
        *requests.columns, "manifest_path", "entry_no", "name", "slug"
    )


def build_profile_captions(files: DataFrame) -> DataFrame:
    """Build the ``title``, ``subtitle`` and ``peer_line`` that the site displays for each readable profile."""
    subtitle = captions.subtitle(
        "profile_competition.league",
        "profile_competition.season",
        "profile_player.position_group",
        "profile_player.minutes",
    )
    peer_line = captions.peer_line(
        "profile_peers.n_players",
        "profile_peers.position_group",
        "profile_peers.min_minutes",
    )
    caption_cols = aliased_columns(
        title="profile_player.name", subtitle=subtitle, peer_line=peer_line
    )
    return (
        published.read_profiles(files)
        .filter("readable")
        .select("file_path", "readable", *caption_cols)
    )


def search_and_view(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each request's hit count and the first hit's profile captions, or a ``status`` explaining their absence.

    Identical queries on the same page are evaluated once.
    """
    manifests = get_current_manifests(files)
    request_queries = requests.selectExpr(
        "request_id", *LEAGUE_SEASON_KEYS, _SEARCH_TEXT_EXPR
    )
    first_hits = (
        _run_search_queries(requests, manifests)
        .groupBy(*_QUERY_KEY, "manifest_path")
        .agg(*aliased_columns(n_hits="count(1)", entry_no="min(entry_no)"))
        .join(
            published.manifest_entries(manifests.select("manifest_path", "players")),
            ["manifest_path", "entry_no"],
        )
        .selectExpr(
            *_QUERY_KEY,
            "n_hits",
            "slug",
            f"{published.profile_path('manifest_path', 'slug')} AS file_path",
        )
        .join(build_profile_captions(files), "file_path", "left")
    )
    return (
        request_queries.join(manifests.drop("players"), LEAGUE_SEASON_KEYS, "left")
        .join(lookup(first_hits), _QUERY_KEY, "left")
        .selectExpr(
            "request_id",
            """CASE WHEN manifest_path IS NULL THEN 'no_manifest' WHEN n_hits IS NULL THEN 'no_hit'
                WHEN readable THEN 'shown' ELSE 'load_error' END AS status""",
            "coalesce(n_hits, 0) AS n_hits",
            "slug",
            "title",
            "subtitle",
            "peer_line",
        )
    )
