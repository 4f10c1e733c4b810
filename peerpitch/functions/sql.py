"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | int | float


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in an expression, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. ``$`` is escaped because Spark substitutes ``${...}`` even inside quotes."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"{float(value)!r}D" if isinstance(value, float) else str(int(value))


def literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def map_lookup(key: str, mapping: Mapping[str, Scalar]) -> str:
    """Look up ``key`` in a small constant mapping; null if the key is missing."""
    return f"try_element_at(map({literal_list(part for pair in mapping.items() for part in pair)}), {key})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one column per expression, aliased to its keyword, for ``agg``, ``select`` and ``observe``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def sum_exprs(names: Iterable[str], where: str | None = None) -> dict[str, str]:
    """Map each column name to its sum expression, optionally filtered by ``where``. Null sums become 0."""
    return {
        name: f"coalesce(sum({f'if({where}, {name}, NULL)' if where else name}), 0)"
        for name in names
    }
