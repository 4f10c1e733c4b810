"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from peerpitch.llm.arrays import (
    to_binary_array,
    flatten_strings,
    numbered,
    lengths_to_offsets,
)
from peerpitch.llm.frames import Columns, flat_map_texts
from peerpitch.llm.segments import ID, SegmentEncoder, word_start_mask

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer applies only byte-level regex pre-tokenization and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


class TextTokenizer:
    """A ``tokenizers`` wrapper that is serialized to executors. Special tokens in the input are encoded as plain text."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._token_bytes = None
        if _is_plain_byte_level_bpe(config):
            vocab = config["model"]["vocab"]
            self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
            self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._segment_encoder.encode(texts)
        )

    def forget(self) -> None:
        """Release the loaded tokenizer and the cache of encoded segments."""
        for name in ("_tokenizer", "_segment_encoder"):
            vars(self).pop(name, None)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _segment_encoder(self) -> SegmentEncoder:
        return SegmentEncoder(self._encode_segments)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID
        )
        return ids, lengths_to_offsets(list(map(len, encodings)))

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode words in concatenated runs to reduce per-call overhead, then split the ids by token byte length."""
        data, offsets = flatten_strings(segments)
        run_offsets = offsets[~word_start_mask(data, offsets)[offsets] | (offsets == 0)]
        ids, _ = self._encode_whole(
            to_binary_array(data, run_offsets).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: TextTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    The first piece holds any remainder and the rest are full. ``piece`` is zero-based, ``start`` is the piece's token
    offset in the document, and ``ids`` holds little-endian uint32 values. Every row is treated as a document, even if its
    id is null or duplicated, and an empty document yields only ``end_id``.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_index, piece_index = numbered(n_pieces)
        end = (
            doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
        }

    return flat_map_texts(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        tokenize_batch,
        PIECES_SCHEMA,
        tokenizer.forget,
    )
