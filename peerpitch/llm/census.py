"""Find the tokens shared between excerpts, with each token's excerpt count and earliest document.

Each *shard* of adjacent excerpts pre-aggregates its token counts, the partial counts are summed in hash buckets, and
the totals are shuffled back to the shards. A token therefore needs one record per shard, even if every excerpt has it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerpitch.llm.arrays import (
    to_list_array,
    flatten_strings,
    mix64,
    numbered,
    iter_row_slices,
    run_start_mask,
)
from peerpitch.llm.frames import SLICE_BYTES, Columns, flat_map_texts
from peerpitch.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    pack_records,
    unpack_records,
)
from peerpitch.llm.windows import PassageRule
from peerpitch.llm.words import Words

# Over the excerpts containing a token: ``n_holders`` is their count, ``earliest`` their minimum ``doc_id``, and
# ``roll`` their checksum.
_TOKEN_STATS_FIELDS = [("n_holders", "<i8"), ("earliest", "<i8"), ("roll", "<u4")]
_TOKEN_COUNT_DTYPE = np.dtype(
    [("token", "<u8"), ("shard", "<i8"), *_TOKEN_STATS_FIELDS]
)
TOKEN_STATS_DTYPE = np.dtype([("place", "<i4"), *_TOKEN_STATS_FIELDS])

_DENSE_EXCERPTS_SCHEMA = (
    "doc_id bigint, start int, end int, text string, shared array<bigint>, seen binary"
)


def _count_tokens_in_batch(
    batch: pa.RecordBatch, rule: PassageRule, n_buckets: int
) -> Columns:
    tokens, offsets = Words.of(batch["text"]).shingles(rule.shingle_words)
    doc_ids, starts, shards = (
        batch[name].to_numpy() for name in ("doc_id", "start", "shard")
    )
    order = np.argsort(tokens)
    is_run_start = run_start_mask(tokens[order])
    pairs = np.sort(
        (np.cumsum(is_run_start) - 1) * len(batch)
        + numbered(np.diff(offsets))[0][order]
    )
    token_idx, excerpt_idx = np.divmod(pairs[run_start_mask(pairs)], len(batch))
    group_starts = np.flatnonzero(run_start_mask(token_idx, shards[excerpt_idx]))
    group_tokens = tokens[order[is_run_start]][token_idx[group_starts]]
    checksums = mix64(mix64(doc_ids.view(np.uint64)) + starts.astype(np.uint64))
    return pack_records(
        group_tokens % n_buckets,
        _TOKEN_COUNT_DTYPE,
        token=group_tokens,
        shard=shards[excerpt_idx[group_starts]],
        n_holders=np.diff(group_starts, append=len(excerpt_idx)),
        earliest=np.minimum.reduceat(doc_ids[excerpt_idx], group_starts),
        roll=np.add.reduceat(checksums[excerpt_idx], group_starts),
    )


def _aggregate_token_counts(bucket: pa.Table) -> pa.Table:
    """Return, for each shard, the global totals of its tokens that occur in more than one excerpt."""
    counts = unpack_records(bucket["records"].to_pylist(), _TOKEN_COUNT_DTYPE, "token")
    is_run_start = run_start_mask(counts["token"])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1)) | (counts["n_holders"] > 1)
    counts, is_run_start = {
        name: values[is_shared] for name, values in counts.items()
    }, is_run_start[is_shared]
    group_starts = np.flatnonzero(is_run_start)
    group_idx = np.cumsum(is_run_start) - 1
    for name, reducer in (
        ("n_holders", np.add),
        ("earliest", np.minimum),
        ("roll", np.add),
    ):
        counts[name] = reducer.reduceat(counts[name], group_starts)[group_idx]
    return pa.table(pack_records(counts["shard"], _TOKEN_COUNT_DTYPE, **counts))


def _find_dense_excerpts(
    excerpt_idx: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the excerpts that could contain a passage or its source, given all their shared tokens in sorted order.

    A passage and its source each have at least n matching tokens and a bounded fraction of mismatches. When split into
    groups of n matching tokens, with fewer than n left over, some group stays within the mismatch budget of 2n tokens.
    """
    min_matches = rule.min_equal
    positions = (excerpt_idx << 32) + positions
    window_ends = positions[min_matches - 1 :]
    is_dense = (
        window_ends - positions[: len(window_ends)]
        < min_matches + 2 * min_matches * (1 - rule.threshold) / rule.threshold
    )
    return np.unique(excerpt_idx[: len(window_ends)][is_dense])


def _attach_token_stats(
    batch: pa.RecordBatch, totals: dict[str, np.ndarray], rule: PassageRule
) -> Columns:
    tokens, offsets = Words.of(batch["text"]).shingles(rule.shingle_words)
    totals_idx = np.searchsorted(totals["token"], tokens) % len(totals["token"])
    is_shared = totals["token"][totals_idx] == tokens
    excerpt_idx, positions = numbered(np.diff(offsets))
    dense_rows = _find_dense_excerpts(
        excerpt_idx[is_shared], positions[is_shared], rule
    )
    is_candidate = is_shared & np.isin(excerpt_idx, dense_rows)
    excerpt_idx, positions, totals_idx = (
        excerpt_idx[is_candidate],
        positions[is_candidate],
        totals_idx[is_candidate],
    )

    is_seen = totals["earliest"][totals_idx] < batch["doc_id"].to_numpy()[excerpt_idx]
    token_stats = {
        name: totals[name][totals_idx[is_seen]] for name, _ in _TOKEN_STATS_FIELDS
    }
    packed_stats = pack_records(
        excerpt_idx[is_seen], TOKEN_STATS_DTYPE, place=positions[is_seen], **token_stats
    )
    seen_by_row = dict(
        zip(packed_stats["address"].tolist(), packed_stats["records"].to_pylist())
    )
    pairs = np.sort(excerpt_idx << 32 | totals_idx)
    row_idx, totals_idx = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
    shared_tokens = to_list_array(
        totals["token"][totals_idx].view(np.int64),
        np.searchsorted(row_idx, np.append(dense_rows, len(batch))),
    )
    dense_columns = {name: batch[name].take(dense_rows) for name in batch.column_names}
    return dense_columns | {
        "shared": shared_tokens,
        "seen": [seen_by_row.get(row) for row in dense_rows.tolist()],
    }


def filter_dense_excerpts(excerpts: DataFrame, rule: PassageRule) -> DataFrame:
    """Keep the excerpts whose shared tokens are dense enough to form a passage.

    The input must be materialised and have a ``shard`` column. ``shared`` lists the tokens that also occur in other
    excerpts. ``seen`` holds packed records for the positions whose token occurs in an earlier document, or is null if
    there are none.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DENSE_EXCERPTS_SCHEMA))

    def filter_shard(shard: pa.Table, packed_totals: pa.Table) -> pa.Table:
        totals = unpack_records(
            packed_totals["records"].to_pylist(), _TOKEN_COUNT_DTYPE, "token"
        )
        batches = shard.to_batches() if packed_totals.num_rows else ()
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(flatten_strings(batch["text"])[1], SLICE_BYTES)
        )
        dense_batches = [
            pa.RecordBatch.from_pydict(_attach_token_stats(chunk, totals, rule), schema)
            for chunk in chunks
        ]
        return pa.Table.from_batches(dense_batches, schema)

    n_buckets = bucket_count(excerpts)
    partial_counts = flat_map_texts(
        excerpts,
        partial(_count_tokens_in_batch, rule=rule, n_buckets=n_buckets),
        PACKED_RECORDS_SCHEMA,
    )
    token_totals = partial_counts.groupBy("address").applyInArrow(
        _aggregate_token_counts, PACKED_RECORDS_SCHEMA
    )
    return (
        excerpts.groupBy("shard")
        .cogroup(token_totals.groupBy("address"))
        .applyInArrow(filter_shard, _DENSE_EXCERPTS_SCHEMA)
    )
