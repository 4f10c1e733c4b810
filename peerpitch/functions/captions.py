"""Caption formatting for the site's profiles. Numbers are rounded half up, and a null input gives a null caption."""

_SEPARATOR = "  ·  "


def round_half_up(value: str) -> str:
    return f"floor({value} + 0.5D)"


def format_fixed_point(value: str, decimals: int) -> str:
    scale = 10**decimals
    return f"format_string('%.{decimals}f', {round_half_up(f'{value} * {scale}')} / {scale}D)"


def ordinal(number: str) -> str:
    """Format a number as an ordinal: ``1st``, ``2nd``, ``3rd``, ``4th``, ``11th``, ``21st`` and so on."""
    return f"""concat(string({number}), CASE
        WHEN abs({number}) % 100 IN (11, 12, 13) THEN 'th'
        ELSE coalesce(get(array('th', 'st', 'nd', 'rd'), int(abs({number}) % 10)), 'th') END)"""


def value_text(metric: str, value: str) -> str:
    """Format a metric value: ``72.7%`` for pass completion and ``0.50 per 90`` for every other metric."""
    return f"""CASE WHEN {metric} = 'pass_completion_pct' THEN concat({format_fixed_point(value, 1)}, '%')
        ELSE concat({format_fixed_point(value, 2)}, ' per 90') END"""


def subtitle(league: str, season: str, group: str, minutes: str) -> str:
    minutes_text = f"format_number({round_half_up(minutes)}, 0)"
    return f"concat({league}, ' ', {season}, '{_SEPARATOR}', {group}, '{_SEPARATOR}', {minutes_text}, ' minutes')"


def peer_line(n_players: str, group: str, min_minutes: str) -> str:
    peers = f"concat(string({n_players}), ' ', {group}, if(endswith({group}, 's'), '', 's'))"
    return f"concat('Percentile rank vs ', {peers}, ' with ≥ ', string({min_minutes}), ' minutes')"
