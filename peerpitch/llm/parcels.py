"""Pack many small records into a few binary rows for shuffling between NumPy stages.

Spark's overhead is mostly per row. Records from one input batch that share an ``address`` (the shuffle key, such as a
hash bucket) are therefore packed into a single binary payload, and the payloads are grouped by that address.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerpitch.llm.arrays import run_start_mask
from peerpitch.llm.frames import Columns
from peerpitch.staging import get_target_parallelism

PACKED_RECORDS_SCHEMA = "address bigint, records binary"

_BUCKETS_PER_PARTITION = 6


def bucket_count(source_df: DataFrame) -> int:
    """Return the number of shuffle buckets.

    Each bucket holds a fraction of one partition's output, so per-task memory does not grow with the corpus.
    """
    return _BUCKETS_PER_PARTITION * max(
        source_df.rdd.getNumPartitions(),
        get_target_parallelism(source_df.sparkSession) // 2,
        1,
    )


def pack_records(
    addresses: np.ndarray, record_dtype: np.dtype, **fields: np.ndarray
) -> Columns:
    """Pack records into one binary payload per distinct address.

    Payloads are byte-transposed (every record's first byte, then every second byte, and so on), which compresses well.
    """
    order = np.argsort(addresses)
    byte_planes = np.empty((record_dtype.itemsize, len(addresses)), np.uint8)
    for name, (field_dtype, offset) in record_dtype.fields.items():
        values = fields[name].take(order).astype(field_dtype, copy=False)
        byte_planes[offset : offset + field_dtype.itemsize] = (
            values.view(np.uint8).reshape(-1, field_dtype.itemsize).T
        )
    group_starts = np.flatnonzero(run_start_mask(addresses.take(order)))
    # Copy each slice to make it contiguous; otherwise NumPy converts it to bytes one element at a time.
    payloads = [
        byte_planes[:, start:stop].copy().tobytes()
        for start, stop in pairwise([*group_starts.tolist(), len(order)])
    ]
    return {
        "address": addresses[order[group_starts]].astype(np.int64),
        "records": pa.array(payloads, pa.binary()),
    }


def unpack_records(
    payloads: list[bytes], record_dtype: np.dtype, sort_by: str
) -> dict[str, np.ndarray]:
    """Unpack binary payloads into one array per field, sorted by the ``sort_by`` field."""
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(record_dtype.itemsize, -1)
        for payload in payloads or [b""]
    ]
    records = np.concatenate(byte_planes, axis=1).T.copy().view(record_dtype).ravel()
    order = np.argsort(records[sort_by].copy())
    return {name: records[name].copy().take(order) for name in record_dtype.names}
