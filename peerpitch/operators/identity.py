"""Entity resolution across the event feed, the expected-goals provider and the stat sheets.

Records are never compared pairwise. Each generates a few blocking keys from its name and context, and a key links two
providers only if it maps to exactly one identity, so a very common name costs one row and produces no match.
"""

from pyspark.sql import DataFrame

from peerpitch.functions import text
from peerpitch.functions.clock import minutes
from peerpitch.functions.numbers import nan_to_null
from peerpitch.functions.sql import aliased_columns, literal_list
from peerpitch.keys import (
    CLUB_SEASON_KEYS,
    LEAGUE_SEASON_KEYS,
    PLAYER_SEASON_KEYS,
    SCOPE_KEYS,
    TEAM_SEASON_KEYS,
)
from peerpitch.operators import seasons
from peerpitch.operators.groups import Groups
from peerpitch.operators.stat_tables import get_latest_sheets, get_cell_by_name
from peerpitch.sources.sheets import parse_sheets
from peerpitch.staging import lookup, materialize, run_concurrently, share_out

# Providers in priority order. An identity takes its canonical name from the first provider that has a record for it.
EVENTS, XG, STATS = PROVIDERS = ("events", "xg", "stats")

# Name matching methods, from highest to lowest confidence.
MATCH_METHODS = ("same_name", "shortened", "mistyped")

# Minimum name length for typo matching. Shorter names are too often one edit away from a different name.
MIN_TYPO_LENGTH = 6

# Players with the same name in one squad are disambiguated by position, spelling, and minutes bucketed at these widths.
# The buckets share no boundaries, and their combined weight equals that of each of the other two hints.
MINUTE_BANDS = (170, 350, 730)

# Tokenize a name key, stripping punctuation and replacing the sharp s with "ss" to match its uppercase spelling.
_NAME_TOKENS = r"regexp_extract_all(regexp_replace(replace(words, 'ß', 'ss'), r'[^\p{L}\p{N} ]', ''), '[^ ]+', 0)"
# Short forms of a name. For "ann marie lund": its leading words, "ann lund", "a lund" and "a marie lund".
_SHORT_FORMS = """array_remove(concat(
    transform(words, (word, i) -> array_join(slice(words, 1, i), '')),
    transform(words, (word, i) -> if(i = 0, '', get(words, 0) || word)),
    transform(words, (word, i) -> if(i = 0, '', left(get(words, 0), 1) || word)),
    array(left(get(words, 0), 1) || array_join(slice(words, 2, size(words)), ''))), '')"""
# The full name and each of its single-character deletions. Two spellings that are one edit apart share a variant.
_DELETION_VARIANTS = "transform(sequence(1, length(whole) + 1), i -> left(whole, i - 1) || substr(whole, i + 1))"

_SOURCE_KEY = ["provider", "source_id"]
_RECORD_KEY = [*_SOURCE_KEY, *CLUB_SEASON_KEYS, "name"]


def season_code(season: str) -> str:
    """Return SQL that converts a season to the external providers' format, e.g. ``2023/24`` to ``2324``."""
    return f"concat(substr({season}, 3, 2), substr({season}, 6, 2))"


def _build_provider_scope_lookup(match_list: DataFrame) -> DataFrame:
    return lookup(
        match_list.selectExpr(
            *SCOPE_KEYS, "league", f"{season_code('season')} AS season"
        ).distinct()
    )


def link_by_name(
    player_seasons: DataFrame, match_list: DataFrame, xg_players: DataFrame
) -> DataFrame:
    """Link event players to the expected-goals provider where a normalized name is unique per season on both sides.

    Linked rows include the provider's minutes and non-penalty xG, summed across teams, alongside the event feed's.
    """
    join_keys = [*LEAGUE_SEASON_KEYS, "name_key"]
    candidates = (
        xg_players.selectExpr(
            *CLUB_SEASON_KEYS,
            "xg_player_id",
            "player",
            "minutes",
            f"{nan_to_null('np_xg')} AS np_xg",
        )
        .distinct()
        .withColumn("name_key", text.name_key("player"))
        .groupBy(*LEAGUE_SEASON_KEYS, *aliased_columns(name_key="nullif(name_key, '')"))
        .agg(
            *aliased_columns(
                n_candidates="count(DISTINCT xg_player_id)",
                xg_player_id="min(xg_player_id)",
                provider_minutes="sum(minutes)",
                provider_npxg="sum(np_xg)",
            )
        )
    )
    players = (
        player_seasons.selectExpr(
            *PLAYER_SEASON_KEYS,
            "player",
            "minutes",
            "npxg",
            "coalesce(player, '') AS name_key",
        )
        .join(_build_provider_scope_lookup(match_list), SCOPE_KEYS)
        .withColumn("name_key", text.name_key("name_key"))
    )
    return (
        Groups.measure(players, join_keys)
        .totals(n_namesakes="1")
        .join(lookup(candidates), join_keys, "left")
        .selectExpr("*", "n_candidates = 1 AND n_namesakes = 1 AS linked")
        .selectExpr(
            *PLAYER_SEASON_KEYS,
            "player",
            "CASE WHEN n_candidates IS NULL THEN 'unmatched' WHEN linked THEN 'linked' ELSE 'ambiguous' END AS status",
            "coalesce(n_candidates, 0) AS n_candidates",
            "if(linked, xg_player_id, NULL) AS xg_player_id",
            "minutes",
            "if(linked, provider_minutes, NULL) AS provider_minutes",
            "npxg",
            "if(linked, provider_npxg, NULL) AS provider_npxg",
        )
    )


def _with_matching_features(records: DataFrame) -> DataFrame:
    """Materialize the records with name tokens (``words``) and weighted ``hints`` that disambiguate shared names."""
    weights = {"''": 1, "role": len(MINUTE_BANDS), "name": len(MINUTE_BANDS)}
    weights |= {
        f"concat('{width}:', string(floor(minutes / {width})))": 1
        for width in MINUTE_BANDS
    }
    hints = ", ".join(
        f"struct({hint} AS hint, {weight} AS weight)"
        for hint, weight in weights.items()
    )
    return materialize(
        records.withColumn("words", text.name_key("name")).selectExpr(
            "* EXCEPT (words)",
            f"{_NAME_TOKENS} AS words",
            f"array({hints}) AS hints",
        )
    )


def _keys(records: DataFrame, seeking: bool) -> DataFrame:
    """Return one row per record and blocking ``key``, with its match ``tier``; a lower tier means higher confidence.

    ``circles`` lists a record's search scopes from narrowest to widest. The widest allows only exact name matches.
    Short forms are prefixed with their join side, so they match the other side's full names but not its short forms.
    """
    own_prefix, other_prefix = (
        ("seeker:", "known:") if seeking else ("known:", "seeker:")
    )
    forms = f"""array(
        array(whole),
        if(is_near, short_forms, NULL),
        if(is_near AND length(whole) >= {MIN_TYPO_LENGTH}, slips, NULL))"""
    short_forms = f"array_append(transform({_SHORT_FORMS}, form -> '{own_prefix}' || form), '{other_prefix}' || whole)"
    return (
        share_out(records.filter("size(words) > 0"), *_RECORD_KEY)
        .selectExpr("*", "array_join(words, '') AS whole")
        .selectExpr(
            "*", f"{short_forms} AS short_forms", f"{_DELETION_VARIANTS} AS slips"
        )
        .selectExpr("*", "posexplode(circles) AS (circle_no, circle)")
        .selectExpr("*", "circle_no < size(circles) - 1 AS is_near")
        .selectExpr("*", f"posexplode({forms}) AS (method_no, forms)")
        .selectExpr("*", "explode(array_distinct(forms)) AS form")
        # In the narrowest scope, full and shortened names also generate one key per hint.
        .selectExpr(
            "*",
            "inline(if(circle_no = 0 AND method_no < 2, hints, slice(hints, 1, 1))) AS (hint, weight)",
        )
        .filter("hint IS NOT NULL")
        .selectExpr(
            *records.columns,
            "xxhash64(circle_no, circle, method_no, form, hint) AS key",
            "weight",
            f"circle_no * {len(MATCH_METHODS)} + method_no AS tier",
        )
    )


def _match_identities(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    """Match each unresolved source id to the identity with the best tier, then highest weight. Ties stay unmatched."""
    unambiguous_keys = (
        _keys(resolved, seeking=False)
        .groupBy("key")
        .agg(
            *aliased_columns(
                identity_id="min(identity_id)", rival_id="max(identity_id)"
            )
        )
        .filter("identity_id = rival_id")
    )
    return (
        _keys(unresolved, seeking=True)
        .select(*_SOURCE_KEY, "key", "tier", "weight")
        .join(lookup(unambiguous_keys.select("key", "identity_id")), "key")
        .groupBy(*_SOURCE_KEY, "tier", "identity_id")
        .agg(*aliased_columns(votes="sum(weight)"))
        .groupBy(*_SOURCE_KEY)
        .agg(
            *aliased_columns(
                best="min(struct(tier, -votes, identity_id))",
                rival="max(struct(-tier, votes, identity_id))",
            )
        )
        .filter("best.identity_id = rival.identity_id")
        .selectExpr(
            *_SOURCE_KEY,
            "best.identity_id",
            f"get(array({literal_list(MATCH_METHODS)}), best.tier % {len(MATCH_METHODS)}) AS method",
        )
    )


def _create_identities(records: DataFrame) -> DataFrame:
    """Create identities for unmatched source ids.

    The expected-goals provider may list one person under two ids, so its ids with the same name and position in the
    same squad share an identity. Other providers' ids are not deduplicated.
    """
    dedup_key = f"xxhash64(get(circles, 0), words, role, if(provider = '{XG}' AND size(words) > 0, '', source_id))"
    keyed_records = records.selectExpr(*_SOURCE_KEY, f"{dedup_key} AS entry")
    first_ids = keyed_records.groupBy("entry").agg(
        *aliased_columns(first_id="min(source_id)")
    )
    return (
        keyed_records.join(first_ids, "entry")
        .groupBy(*_SOURCE_KEY)
        .agg(*aliased_columns(first_id="min(first_id)"))
        .selectExpr(
            *_SOURCE_KEY,
            "xxhash64(provider, first_id) AS identity_id",
            "if(first_id = source_id, 'own_id', 'second_id') AS method",
        )
    )


def resolve_records(records: DataFrame) -> DataFrame:
    """Assign each record an ``identity_id``, the match ``method`` used, and the identity's ``canonical_name``.

    A record has a ``provider``, that provider's ``source_id`` for the person or club, a league, season, team and
    ``name``, its search scopes (``circles``), and a nullable ``role`` and ``minutes``. All records with the same
    provider and source id get one identity, so a match in one season resolves the other seasons too.
    """
    records = _with_matching_features(records)
    assignments = (
        records.filter(f"provider = '{EVENTS}'")
        .selectExpr(
            *_SOURCE_KEY,
            "xxhash64(provider, source_id) AS identity_id",
            "'own_id' AS method",
        )
        .distinct()
    )
    for provider in PROVIDERS[1:]:
        unresolved = records.filter(f"provider = '{provider}'")
        matched = materialize(
            _match_identities(unresolved, records.join(assignments, _SOURCE_KEY))
        )
        assignments = materialize(
            assignments.unionByName(matched).unionByName(
                _create_identities(unresolved.join(matched, _SOURCE_KEY, "left_anti"))
            )
        )
    resolved = (
        records.selectExpr(*_RECORD_KEY).distinct().join(assignments, _SOURCE_KEY)
    )
    name_priority = f"struct(array_position(array({literal_list(PROVIDERS)}), provider), -length(trim(name)), name)"
    canonical_names = resolved.groupBy("identity_id").agg(
        *aliased_columns(
            canonical_name=f"trim(min_by(name, if(name IS NULL, NULL, {name_priority})))"
        )
    )
    return resolved.join(lookup(canonical_names), "identity_id").selectExpr(
        *_RECORD_KEY, "identity_id", "canonical_name", "method"
    )


def resolve_clubs(
    match_list: DataFrame, xg_players: DataFrame, stat_files: DataFrame
) -> DataFrame:
    """One identity for each club, looked for in its league season, then in its league, then anywhere."""
    club_records = match_list.selectExpr(
        f"'{EVENTS}' AS provider",
        "league",
        f"{season_code('season')} AS season",
        "stack(2, string(home_team_id), home_team, string(away_team_id), away_team) AS (source_id, team)",
    )
    for provider, table in ((XG, xg_players), (STATS, stat_files)):
        provider_clubs = table.selectExpr(
            f"'{provider}' AS provider",
            *CLUB_SEASON_KEYS,
            "concat(league, '/', team) AS source_id",
        )
        club_records = club_records.unionByName(provider_clubs)
    return resolve_records(
        club_records.distinct().selectExpr(
            "*",
            "team AS name",
            "array(xxhash64(league, season), xxhash64(league), 0L) AS circles",
            "string(NULL) AS role",
            "double(NULL) AS minutes",
        )
    )


def _extract_event_players(events: DataFrame, match_list: DataFrame) -> DataFrame:
    """Return one record per squad, player and name variant in the event feed."""
    squad_player_keys = [*TEAM_SEASON_KEYS, "player_id"]
    squads = seasons.compute_season_totals(events, {}, squad_player_keys)
    name_variants = events.groupBy(*squad_player_keys).agg(
        *aliased_columns(team="min(team)", names="collect_set(player)")
    )
    role = """CASE WHEN position = 'Goalkeeper' THEN 'G' WHEN contains(position, 'Back') THEN 'D'
        WHEN contains(position, 'Midfield') THEN 'M' WHEN position IS NOT NULL THEN 'F' END"""
    return (
        squads.join(name_variants, squad_player_keys)
        .join(_build_provider_scope_lookup(match_list), SCOPE_KEYS, "left")
        .selectExpr(
            f"'{EVENTS}' AS provider",
            "string(player_id) AS source_id",
            *CLUB_SEASON_KEYS,
            "explode_outer(names) AS name",
            f"{role} AS role",
            f"{minutes('played_ms')} AS minutes",
            f"xxhash64('{EVENTS}', string(team_id)) AS club_id",
        )
    )


def _extract_sheet_players(sheets: DataFrame) -> DataFrame:
    """Extract player records from the stat sheets. They have no ids, so club, name and birth year form the key."""
    return (
        sheets.selectExpr(
            *CLUB_SEASON_KEYS, "headers.flat_name AS names", "explode(players) AS line"
        )
        .groupBy(
            *CLUB_SEASON_KEYS,
            *aliased_columns(
                name="get(line, 0)", born=get_cell_by_name("born", "string")
            ),
        )
        .agg(
            *aliased_columns(
                role=f"min(left({get_cell_by_name('pos', 'string')}, 1))",
                minutes=f"max({get_cell_by_name('playing_time_min', 'double')})",
            )
        )
        .selectExpr(
            f"'{STATS}' AS provider",
            "concat_ws('/', team, name, born) AS source_id",
            "*",
        )
    )


def _extract_xg_players(xg_players: DataFrame) -> DataFrame:
    return xg_players.selectExpr(
        f"'{XG}' AS provider",
        "string(xg_player_id) AS source_id",
        *CLUB_SEASON_KEYS,
        "player AS name",
        "left(position, 1) AS role",
        "double(minutes) AS minutes",
    ).distinct()


def _with_club_id(players: DataFrame, clubs: DataFrame) -> DataFrame:
    join_keys = ["provider", *CLUB_SEASON_KEYS]
    return players.join(
        clubs.selectExpr(*join_keys, "identity_id AS club_id"), join_keys
    )


def resolve_identities(
    events: DataFrame,
    match_list: DataFrame,
    xg_players: DataFrame,
    stat_files: DataFrame,
) -> DataFrame:
    """Resolve all providers' club and player records with :func:`resolve_records`, labelled by ``entity``.

    Clubs are resolved first, because a player is matched within their squad, then their club in any season, and
    finally their league season.
    """
    clubs, event_players, sheet_players = run_concurrently(
        events.sparkSession,
        lambda: materialize(resolve_clubs(match_list, xg_players, stat_files)),
        lambda: materialize(_extract_event_players(events, match_list)),
        lambda: materialize(
            _extract_sheet_players(get_latest_sheets(parse_sheets(stat_files)))
        ),
    )
    external_players = _with_club_id(
        _extract_xg_players(xg_players).unionByName(sheet_players.drop("born")), clubs
    )
    search_scopes = (
        "array(xxhash64(club_id, season), club_id, xxhash64(league, season)) AS circles"
    )
    players = resolve_records(
        event_players.unionByName(external_players).selectExpr("*", search_scopes)
    )
    return clubs.selectExpr("'club' AS entity", "*").unionByName(
        players.selectExpr("'player' AS entity", "*")
    )
