"""Exact, skew-tolerant window operations on groups of any size.

A Spark window sorts each group in a single task, which fails when one pool or competition holds a large share of the
rows. :class:`Groups` checks the group sizes first. If all are small, it uses plain windows. Otherwise it
range-partitions the rows evenly, applies the window within each partition, and adds the totals of the preceding
partitions as an offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch import settings
from peerpitch.functions.sql import aliased_columns
from peerpitch.staging import lookup, materialize, materialize_with_metrics

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over_clause(
    keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause partitioned by ``keys``."""
    order_clause = f" ORDER BY {', '.join(order_by)} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For n < 1000, Spark applies the limit to each group before the shuffle.
    """
    return df.selectExpr(
        "*", f"row_number() {over_clause(keys, order_by)} AS {output_column}"
    ).filter(f"{output_column} <= {int(n)}")


@dataclass(frozen=True)
class Groups:
    """A DataFrame with its non-null grouping keys and a flag for whether any group is too large for one task.

    ``order_by`` arguments are lists of ascending sort expressions that together must be unique within a group. Use
    ``-x`` for descending order, and put ``x IS NULL`` first to sort nulls last.
    """

    rows: DataFrame
    keys: Sequence[str]
    oversized: bool

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        limit: settings.IntSetting = settings.GROUP_ROWS,
    ) -> "Groups":
        """Materialize ``df`` and check for oversized groups. Select the needed columns first, since all are stored."""
        max_rows = limit.of(df.sparkSession)
        materialized, stats = materialize_with_metrics(df, n_rows="count(1)")
        oversized = (
            stats["n_rows"] > max_rows
            and not materialized.groupBy(*keys)
            .count()
            .filter(f"count > {max_rows}")
            .isEmpty()
        )
        return cls(materialized, keys, oversized)

    def refine(self, df: DataFrame, *keys: str) -> "Groups":
        """Group a derived DataFrame by the current keys plus ``keys``. Its groups must be no larger than those measured."""
        return Groups(df, [*self.keys, *keys], self.oversized)

    def totals(self, **exprs: str) -> DataFrame:
        """Add the sum of each expression over the row's group."""
        if not self.oversized:
            return self.rows.selectExpr(
                "*",
                *(
                    f"sum({sql}) {over_clause(self.keys)} AS {name}"
                    for name, sql in exprs.items()
                ),
            )
        group_sums = self.rows.groupBy(*self.keys).agg(
            *aliased_columns(**{name: f"sum({sql})" for name, sql in exprs.items()})
        )
        return self.rows.join(lookup(group_sums), list(self.keys)).selectExpr(
            *self.rows.columns, *exprs
        )

    def running(self, order_by: Sequence[str], **exprs: str) -> DataFrame:
        """Add each non-null expression's cumulative sum through the current row, and its group sum as ``{name}_total``."""
        if self.oversized:
            return self._running_in_slices(order_by, exprs)
        return self.rows.selectExpr(
            "*",
            *(
                f"sum({sql}) {over_clause(self.keys, order_by, _CUMULATIVE_FRAME)} AS {name}"
                for name, sql in exprs.items()
            ),
            *(
                f"sum({sql}) {over_clause(self.keys, order_by, _UNBOUNDED_FRAME)} AS {name}_total"
                for name, sql in exprs.items()
            ),
        )

    def numbered(self, order_by: Sequence[str], output_column: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        if not self.oversized:
            return self.rows.selectExpr(
                "*",
                f"row_number() {over_clause(self.keys, order_by)} AS {output_column}",
            )
        return self.running(order_by, _place="1").selectExpr(
            "* EXCEPT (_place, _place_total)", f"int(_place) AS {output_column}"
        )

    def trailing(self, order_by: Sequence[str], n: int, **aggregates: str) -> DataFrame:
        """Add each aggregate over a rolling window of the current row and up to ``n - 1`` preceding rows."""
        frame = f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
        if not self.oversized:
            window = over_clause(self.keys, order_by, frame)
            return self.rows.selectExpr(
                "*", *(f"{sql} {window} AS {name}" for name, sql in aggregates.items())
            )
        # Split rows into overlapping blocks: the last rows of each block are copied into the next as its lookback.
        block_size = max(n, settings.GROUP_ROWS.of(self.rows.sparkSession))
        window = over_clause([*self.keys, "_block"], ["_row"], frame)
        return (
            self.numbered(order_by, "_row")
            .selectExpr(
                "*",
                f"explode(sequence(_row div {block_size}, (_row + {n - 1}) div {block_size})) AS _block",
            )
            .selectExpr(
                "*", *(f"{sql} {window} AS {name}" for name, sql in aggregates.items())
            )
            .filter(f"_block = _row div {block_size}")
            .drop("_row", "_block")
        )

    def standings(self, column: str) -> DataFrame:
        """Add rank statistics for ``column`` within each group.

        ``n_below`` counts the values less than the row's and ``n_up_to`` those less than or equal to it; both are
        undefined for a null value. ``n_ranked`` counts the group's non-null values and ``n_rows`` counts its rows.
        """
        if not self.oversized:
            order_by = [f"{column} NULLS LAST"]
            return self.rows.selectExpr(
                "*",
                f"bigint(rank() {over_clause(self.keys, order_by)}) - 1 AS n_below",
                f"count({column}) {over_clause(self.keys, order_by)} AS n_up_to",
                f"count({column}) {over_clause(self.keys, order_by, _UNBOUNDED_FRAME)} AS n_ranked",
                f"count(1) {over_clause(self.keys, order_by, _UNBOUNDED_FRAME)} AS n_rows",
            )
        # Pre-aggregate ties so that a very frequent value is a single row in the sort.
        value_counts = self.rows.groupBy(*self.keys, column).agg(
            *aliased_columns(n_equal="count(1)")
        )
        rank_stats = (
            self.refine(value_counts)
            .running(
                [column], n_up_to=f"if({column} IS NULL, 0, n_equal)", n_seen="n_equal"
            )
            .selectExpr(
                *(f"{key} AS _{key}" for key in [*self.keys, column]),
                "n_up_to - n_equal AS n_below",
                "n_up_to",
                "n_up_to_total AS n_ranked",
                "n_seen_total AS n_rows",
            )
        )
        join_condition = " AND ".join(
            [*(f"{key} = _{key}" for key in self.keys), f"{column} <=> _{column}"]
        )
        return self.rows.join(rank_stats, F.expr(join_condition)).drop(
            *(f"_{key}" for key in [*self.keys, column])
        )

    def _running_in_slices(
        self, order_by: Sequence[str], exprs: dict[str, str]
    ) -> DataFrame:
        spark = self.rows.sparkSession
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        # Range partition boundaries are sampled, so materialize the result to keep both reads consistent.
        partitioned = materialize(
            self.rows.repartitionByRange(
                n_partitions, *self.keys, *map(F.expr, order_by)
            ).selectExpr("*", "spark_partition_id() AS _slice")
        )
        partition_keys = [*self.keys, "_slice"]
        offsets = (
            partitioned.groupBy(*partition_keys)
            .agg(
                *aliased_columns(
                    **{f"_{name}": f"sum({sql})" for name, sql in exprs.items()}
                )
            )
            .selectExpr(
                *partition_keys,
                *(
                    f"sum(_{name}) {over_clause(self.keys, ['_slice'], _PRECEDING_FRAME)} AS _before_{name}"
                    for name in exprs
                ),
                *(
                    f"sum(_{name}) {over_clause(self.keys, ['_slice'], _UNBOUNDED_FRAME)} AS {name}_total"
                    for name in exprs
                ),
            )
        )
        cumulative_exprs = (
            f"coalesce(_before_{name}, 0) + sum({sql}) {over_clause(partition_keys, order_by, _CUMULATIVE_FRAME)} AS {name}"
            for name, sql in exprs.items()
        )
        total_columns = (f"{name}_total" for name in exprs)
        return partitioned.join(offsets, partition_keys).selectExpr(
            *self.rows.columns, *cumulative_exprs, *total_columns
        )
