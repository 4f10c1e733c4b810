"""Period clock parsing and unit conversion. Times are integer milliseconds, so sums are exact."""

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE

_CLOCK_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def is_valid_clock(text: str) -> str:
    """Check whether the text matches ``HH:MM:SS.mmm`` exactly."""
    return f"coalesce({text} RLIKE r'{_CLOCK_PATTERN}', false)"


def clock_ms(text: str) -> str:
    """Parse ``HH:MM:SS.mmm`` into milliseconds; null for any other format."""
    return (
        f"CASE WHEN {is_valid_clock(text)} THEN bigint(substr({text}, 1, 2)) * {MS_PER_HOUR}"
        f" + bigint(substr({text}, 4, 2)) * {MS_PER_MINUTE}"
        f" + bigint(substr({text}, 7, 2)) * {MS_PER_SECOND} + bigint(substr({text}, 10, 3)) END"
    )


def ms_to_seconds(ms: str) -> str:
    return f"({ms}) / {MS_PER_SECOND}D"


def minutes(ms: str) -> str:
    return f"({ms}) / {MS_PER_MINUTE}D"
