"""Null handling, exact sums and lenient number parsing. These expressions never raise, with ANSI mode on or off."""

_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def nan_to_null(value: str) -> str:
    """Convert NaN to null. Spark orders NaN above every number, so it must be removed before comparisons."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    return f"coalesce(abs({value}) < double('inf'), false)"


def to_decimal(value: str) -> str:
    """Cast a double to a decimal, so sums do not depend on row order. NaN and infinities become null."""
    return f"try_cast({value} AS DECIMAL(25, 15))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null unless the denominator is positive.

    With exact operands this rounds only once, so mathematically equal ratios are equal doubles and tie in a ranking.
    """
    return (
        f"CASE WHEN {denominator} > 0 THEN double(({numerator}) / ({denominator})) END"
    )


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse text such as ``12``, ``12.0`` or ``1.2e1`` as an integer; null for fractions, overflow and invalid input.

    Casting rounds, so the result is accepted only if its significant digits match those of the input.
    """
    number = f"try_cast({text} AS DECIMAL(38, 12))"
    digits, rounded_digits = (
        f"btrim(regexp_replace({expr}, '[eE].*|[^0-9]', ''), '0')"
        for expr in (text, f"string({number})")
    )
    return (
        f"CASE WHEN {text} RLIKE r'\\A[0-9]+(\\.0)?\\z' THEN try_cast(substring_index({text}, '.', 1) AS {data_type})"
        f" WHEN {number} % 1 = 0 AND {digits} = {rounded_digits} THEN try_cast({number} AS {data_type}) END"
    )


def parse_double(text: str) -> str:
    """Parse decimal or scientific notation; null otherwise, including ``NaN`` and ``1d``, which a cast accepts."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"


def typed(text: str, data_type: str) -> str:
    """Parse the text of a JSON value or sheet cell as ``data_type``; null if it cannot be converted."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "boolean":
            return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case "array<string>":
            return f"from_json({text}, 'array<string>')"
        case "array<double>":
            return f"transform(from_json({text}, 'array<string>'), item -> {parse_double('item')})"
    raise ValueError(f"text cannot be read as {data_type}")
