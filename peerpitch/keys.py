"""Key columns used for joins, grouping and deduplication across the library."""

# Identifies a scope: one competition in one season.
SCOPE_KEYS = ["competition_id", "season_id"]

# Identifies an event. Rows with the same values in these columns are duplicates.
EVENT_KEYS = ["match_id", "event_seq"]

PLAYER_SEASON_KEYS = [*SCOPE_KEYS, "player_id"]
TEAM_SEASON_KEYS = [*SCOPE_KEYS, "team_id"]

# Identifies a peer group of players who are compared with each other.
POOL_KEYS = [*SCOPE_KEYS, "position_group"]

# Natural keys that the site and external providers use for a scope, and for a club within it.
LEAGUE_SEASON_KEYS = ["league", "season"]
CLUB_SEASON_KEYS = [*LEAGUE_SEASON_KEYS, "team"]
