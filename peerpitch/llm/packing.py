"""Best-fit bin packing of pieces into sequences, in bulk-synchronous passes.

Each pass range-sorts the pending pieces together with the gaps (free space) left in the sequences, largest first, and
sweeps over them with a stack: a gap pushes its slots and a piece pops one. The top of the stack is the smallest free gap
that fits the piece, and pieces competing for the same gap are assigned in rank order. Each gap is then reduced by the
size of the pieces placed in it, and the next pass begins.

The stack is never materialized. Its height at any row is derived from the row's rank and the counts of the preceding
runs of equal rows, and a piece pops the slot most recently pushed at the same height. Only those counts are collected to
the driver: at most two per size, plus one per partition.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.functions.sql import aliased_columns
from peerpitch.staging import materialize, spill

# Pieces that fit fewer than this many to a sequence leave large gaps, which the next smaller pieces should try first.
_FEW_PIECES_PER_SEQUENCE = 4

# Sentinel partition id for the sequences newly opened in a pass.
_OPENED = -1


@dataclass
class _Run:
    """A run of consecutive rows with the same partition, kind (piece or gap) and size.

    ``height`` is the stack height before the run, and each row changes it by ``step``. Slots at or below ``floor`` are
    not popped in the rest of this pass.
    """

    part: int
    is_piece: bool
    size: int
    first_row: int
    n_rows: int
    height: int = 0
    step: int = 0
    floor: int = 0


def _counts_by_size(runs: Sequence[_Run], capacity: int, is_piece: bool) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for run in runs:
        counts[run.size] += run.n_rows * (run.is_piece == is_piece)
    return counts


def _count_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound, by count or volume, on the new sequences needed for the largest pieces that do not fit."""
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)
    gap_sizes = np.flatnonzero(gap_counts)
    suffix_counts = np.cumsum(piece_counts[::-1])[::-1]
    excess_volume = np.cumsum(((piece_counts - gap_counts) * sizes)[::-1])[::-1]
    n_needed, min_size = 0, 1
    for size in np.flatnonzero(piece_counts)[::-1]:
        if size < min_size:
            break
        pieces_per_sequence = capacity // size
        excess_count = suffix_counts[size] - gap_counts[gap_sizes] @ (gap_sizes // size)
        lower_bound = max(
            -(-excess_count // pieces_per_sequence), -(-excess_volume[size] // capacity)
        )
        if (
            lower_bound > 0
            and not n_needed
            and pieces_per_sequence < _FEW_PIECES_PER_SEQUENCE
        ):
            min_size = capacity // (pieces_per_sequence + 1) + 1
        n_needed = max(n_needed, int(lower_bound))
    return n_needed


def _propagate_stack_heights(runs: Sequence[_Run], piece_counts: np.ndarray) -> int:
    """Set each run's ``height``, ``step`` and ``floor`` in place, and return the number of pieces left without a slot.

    A gap gets one slot for each multiple it can hold of the largest pending piece that fits it. This prevents overflow
    and lets very small pieces fill a gap in a single pass.
    """
    largest_fit_by_size = np.maximum.accumulate(
        np.where(piece_counts > 0, np.arange(len(piece_counts)), 0)
    ).tolist()
    height = n_unplaced = 0
    for run in runs:
        slot_size = largest_fit_by_size[run.size]
        run.height, run.step = height, (
            -1 if run.is_piece else slot_size and run.size // slot_size
        )
        height += run.step * run.n_rows
        n_unplaced = n_unplaced - min(height, 0)
        height = max(height, 0)
    for run in reversed(runs):
        run.floor = 0 if run.is_piece else height
        height = min(height, run.height)
    return n_unplaced


def _range_partition_and_sort(
    pieces_and_gaps: DataFrame,
) -> tuple[DataFrame, list[_Run]]:
    """Return the pieces and gaps in sweep order, along with their runs.

    Range partition bounds are sampled, so the result is materialized to keep it stable.
    """
    sort_keys = [F.desc("size"), "is_piece", "id"]
    sorted_df = materialize(
        pieces_and_gaps.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS row"
        )
    )
    runs = (
        sorted_df.groupBy("part", "is_piece", "size")
        .agg(*aliased_columns(first_row="min(row)", n_rows="count(1)"))
        .collect()
    )
    return sorted_df, sorted(
        (_Run(*run) for run in runs), key=lambda run: run.first_row
    )


def _with_slots(sorted_df: DataFrame, runs: Sequence[_Run]) -> DataFrame:
    """Add the stack heights, ``lowest`` to ``highest``, at which each row is matched. Drop gaps that no piece fits."""
    runs_df = sorted_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(run) for run in runs if run.step])
    )
    return (
        sorted_df.join(F.broadcast(runs_df), ["part", "is_piece", "size"])
        .selectExpr("*", "height + (row - first_row) * step AS before")
        .selectExpr(
            "is_piece",
            "id",
            "size",
            "greatest(least(before, before + step), floor) + 1 AS lowest",
            "greatest(before, before + step) AS highest",
        )
    )


def _match_pieces_to_slots(slots: DataFrame, capacity: int) -> DataFrame:
    """Return the sequence and offset of each matched piece, with the remaining gap on the last piece of each sequence.

    Window partitions stay small: a height has at most two rows per size, and a sequence at most ``capacity`` pieces.
    """
    height_window = "OVER (PARTITION BY height ORDER BY size DESC, is_piece)"
    sequence_window = "OVER (PARTITION BY sequence_id ORDER BY size DESC, id)"
    return (
        slots.filter("lowest <= highest")
        .selectExpr(
            "is_piece", "id", "size", "explode(sequence(lowest, highest)) AS height"
        )
        .selectExpr(
            "*",
            f"lag(id) {height_window} AS sequence_id",
            f"lag(size) {height_window} AS gap",
        )
        .filter("is_piece")
        .selectExpr(
            "id",
            "sequence_id",
            f"{capacity} - gap + sum(size) {sequence_window} - size AS offset",
            f"int(if(lead(id) {sequence_window} IS NULL, gap - sum(size) {sequence_window}, 0)) AS gap_left",
        )
    )


def _place(pending: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return a ``sequence_id`` and ``offset`` for each piece ``id`` in ``pending``, and the number of sequences."""
    spark, n_sequences = pending.sparkSession, 0
    placements = [spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")]
    has_unplaced = not pending.isEmpty()
    while has_unplaced:
        sorted_df, runs = _range_partition_and_sort(pending)
        piece_counts = _counts_by_size(runs, capacity, is_piece=True)
        n_new = _count_new_sequences(
            piece_counts, _counts_by_size(runs, capacity, is_piece=False)
        )
        new_sequences = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            "false AS is_piece",
            "id",
            f"{capacity} AS size",
            f"{_OPENED} AS part",
            "id AS row",
        )
        runs.insert(0, _Run(_OPENED, False, capacity, n_sequences, n_new))
        n_sequences += n_new

        has_unplaced = _propagate_stack_heights(runs, piece_counts) > 0
        slots = _with_slots(sorted_df.unionByName(new_sequences), runs)
        matched = spill(_match_pieces_to_slots(slots, capacity))
        placements.append(matched.drop("gap_left"))
        remaining_gaps = matched.filter("gap_left > 0").selectExpr(
            "false AS is_piece", "sequence_id AS id", "gap_left AS size"
        )
        pending = (
            slots.filter("lowest > highest")
            .select(*remaining_gaps.columns)
            .union(remaining_gaps)
        )
    return reduce(lambda acc, df: acc.union(df), placements), n_sequences


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces contiguously into few sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Every row is placed, including duplicates; ties between pieces of equal length are broken by row order. A piece of
    length ``capacity`` gets its own sequence and is not shuffled. Sequence ids are not consecutive. Rows whose length is
    null or outside the range 1 to ``capacity`` get nulls.
    """
    pieces_with_id = spill(
        pieces.drop("sequence_id", "offset").withColumn(
            "_piece", F.monotonically_increasing_id()
        )
    )
    is_short = F.expr(f"coalesce(length BETWEEN 1 AND {capacity - 1}, false)")
    short_pieces = pieces_with_id.filter(is_short)
    placements, n_sequences = _place(
        short_pieces.selectExpr(
            "true AS is_piece", "_piece AS id", "int(length) AS size"
        ),
        capacity,
    )
    full_or_invalid = pieces_with_id.filter(~is_short).selectExpr(
        "*",
        f"if(length = {capacity}, {n_sequences} + _piece, NULL) AS sequence_id",
        f"if(length = {capacity}, 0L, NULL) AS offset",
    )
    return (
        short_pieces.join(placements.withColumnRenamed("id", "_piece"), "_piece")
        .drop("_piece")
        .union(full_or_invalid.drop("_piece"))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` for attention masks."""
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            *aliased_columns(
                parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
            )
        )
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)) AS ids",
        )
    )
