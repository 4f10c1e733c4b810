"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is already in the vocabulary is resolved by a minimal perfect hash. Any other is merged from its bytes,
using a linked list of parts and a heap of mergeable adjacent pairs. The operators are row-wise and need no shuffle.
"""

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerpitch.errors import PeerpitchError
from peerpitch.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    flatten_strings,
    lengths_to_offsets,
    iter_row_slices,
)
from peerpitch.llm.frames import SLICE_BYTES, map_text_column, with_text_results
from peerpitch.llm.perfect_hash import PerfectHash
from peerpitch.llm.segments import ID, SPLIT_PATTERN, SegmentEncoder


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, and return the ids. Runs in O(n log n).

    Each part is identified by its start offset. ``ends`` points to the next part, or is 0 once the part has been merged
    into its predecessor, and ``previous`` points to the previous part. Stale heap entries are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in zip(range(size), ends) if end]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their ranks, which are also their ids. ``slot_ranks`` maps each slot of ``table`` to its rank."""

    ranks: dict[bytes, int]
    table: PerfectHash
    slot_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise PeerpitchError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        table = PerfectHash.of(pa.array(list(ranks), pa.binary()))
        return cls(
            ranks, table, np.array([ranks[token] for token in table.keys.to_pylist()])
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Executors do not need access to the file."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of({b64decode(token): int(rank) for token, _, rank in lines})

    def encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed as binary."""
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        pre_tokens = pa.array(
            [pre_tokenize(text) for text in texts], pa.list_(pa.binary())
        )
        slots = self.table.find(pre_tokens.values)
        pre_token_ranks = np.where(slots < 0, -1, self.slot_ranks[slots]).tolist()
        ids, offsets = [], [0]
        for rank, piece in zip(
            pre_token_ranks, pre_tokens.values.to_numpy(zero_copy_only=False)
        ):
            ids += [rank] if rank >= 0 else merge_bytes(piece, self.ranks)
            offsets.append(len(ids))
        return to_binary_array(
            np.array(ids, ID), np.array(offsets)[pre_tokens.offsets.to_numpy()]
        )


class _Decoder:
    """Decodes lists of token ids to bytes. Out-of-range ids map to a null sentinel at the end of the lookup table."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = flatten_strings(tokens)
        n_unknown = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
        )
        return pc.if_else(
            pc.or_(id_lists.is_null(), n_unknown > 0),
            None,
            to_binary_array(data, byte_offsets[offsets]),
        )


def _encode_to_id_lists(encoder: SegmentEncoder, texts: pa.Array) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    return to_list_array(ids.astype(np.int32), offsets)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of each row's text. Empty or null text has none, and there are no special tokens."""
    encoder = SegmentEncoder(vocabulary.encode_segments)
    return docs.withColumn(
        "ids",
        map_text_column(
            docs, partial(_encode_to_id_lists, encoder), "array<int>", encoder.forget
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of each row's ``ids``, or null if the list is null or contains a null or unknown id."""
    decoder = _Decoder(vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in iter_row_slices(
                id_lists.offsets.to_numpy().astype(np.int64), SLICE_BYTES // ID.itemsize
            ):
                yield decoder.decode(id_lists[row_slice])

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` then :func:`decode` to verify an encoding, using one Python worker per task instead of two."""
    encoder = SegmentEncoder(vocabulary.encode_segments)
    decoder = _Decoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode_to_id_lists(encoder, texts)
        return to_struct_array(ids=ids, decoded=decoder.decode(ids))

    return with_text_results(
        docs, round_trip, "ids array<int>, decoded binary", encoder.forget
    )
