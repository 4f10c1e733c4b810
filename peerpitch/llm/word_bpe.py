"""BPE encoding and decoding for vocabularies that use an end-of-word suffix and discard whitespace.

Texts are split into chunks on ASCII whitespace, and each task caches the encoding of each distinct chunk. The tokenizer
file's own normaliser and pre-tokenizer split a chunk into words, so that their Unicode tables apply, and
:mod:`~peerpitch.llm.rank_array` merges the words' bytes. The operators are row-wise and need no shuffle; duplicate rows
and null IDs get no special handling.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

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
from peerpitch.llm.rank_array import MergeTable

_ID = np.dtype(np.int32)

# A task clears its cache of encoded chunks once it uses about this much memory.
_MEMO_BYTES = 96 << 20
_BYTES_PER_MEMO_ENTRY = 130

# Batch size for normalising and pre-tokenizing chunks.
_CHUNKS_PER_CALL = 256

# In token strings these bytes map to themselves; all other bytes map to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _byte_to_unicode_table() -> list[str]:
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _VISIBLE_BYTES else next(substitutes))
        for byte in range(256)
    ]


def _check_supported(config: dict, tokenizer: Tokenizer) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", ())
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and config["normalizer"]
        and not config["decoder"]
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and not steps[1].get("use_regex", True)
        and [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a\tb\n")]
        == ["a", "b"]
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_flags
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise PeerpitchError(
            "the tokenizer must be a plain byte-level BPE that marks word ends and drops white space"
        )


@dataclass(frozen=True)
class WordVocabulary:
    """A BPE vocabulary: ``tokens`` indexed by ID, and ``byte_ids`` for non-final (row 0) and word-final (row 1) bytes."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[str, int]
    normalizer: Normalizer
    splitter: PreTokenizer

    @classmethod
    def read(cls, path: str | Path) -> "WordVocabulary":
        """Load a vocabulary from a ``tokenizers`` JSON file, ignoring its truncation and padding settings.

        Executors do not need access to the file. Unsupported tokenizers raise :class:`PeerpitchError`.
        """
        config = json.loads(Path(path).read_bytes())
        tokenizer = Tokenizer.from_file(str(path))
        _check_supported(config, tokenizer)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_ids).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        return cls(
            pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.string(),
            ),
            np.array(
                [
                    [vocab[char + suffix] for char in _byte_to_unicode_table()]
                    for suffix in ("", word_suffix)
                ],
                _ID,
            ),
            MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids,
            tokenizer.normalizer,
            tokenizer.pre_tokenizer[0],
        )

    def encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return the packed token IDs of each chunk. Chunks must not contain ASCII whitespace."""
        sorted_specials = sorted(self.special_ids, key=len, reverse=True)
        split_on_specials = re.compile(
            f"({'|'.join(map(re.escape, sorted_specials)) or '(?!)'})"
        ).split
        pieces = pa.array(
            [split_on_specials(chunk) for chunk in chunks], pa.list_(pa.string())
        )
        special_idx = pc.index_in(
            pieces.values, pa.array(list(self.special_ids), pa.string())
        )
        special_ids = np.array(list(self.special_ids.values()), _ID)
        ordinary = self._encode_ordinary(
            pc.if_else(special_idx.is_null(), pieces.values, "").to_pylist()
        )
        packed = pc.coalesce(
            to_binary_array(special_ids, np.arange(len(special_ids) + 1)).take(
                special_idx
            ),
            ordinary,
        )
        data, byte_offsets = flatten_strings(packed)
        return to_binary_array(data, byte_offsets[pieces.offsets.to_numpy()])

    def decode(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.if_else(
            lists.is_null(), None, pc.binary_join(to_list_array(tokens, offsets), " ")
        )

    def _encode_ordinary(self, chunks: list[str]) -> pa.Array:
        words, word_counts = [], []
        for batch_start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = [
                self.normalizer.normalize_str(chunk)
                for chunk in chunks[batch_start : batch_start + _CHUNKS_PER_CALL]
            ]
            word_spans = self.splitter.pre_tokenize_str(" ".join(batch))
            words += [word for word, _ in word_spans]
            chunk_offsets = lengths_to_offsets([len(chunk) + 1 for chunk in batch])
            word_counts += np.diff(
                np.searchsorted([start for _, (start, _) in word_spans], chunk_offsets)
            ).tolist()
        data, offsets = flatten_strings(pa.array(words, pa.string()))
        initial_ids = self.byte_ids[0][data]
        last_byte_idx = offsets[1:] - 1
        initial_ids[last_byte_idx] = self.byte_ids[1][data[last_byte_idx]]
        ids, offsets = self.merges.merge(initial_ids, offsets)
        return to_binary_array(ids, offsets[lengths_to_offsets(word_counts)])


class WordEncoder:
    """Encodes slices of texts, keeping encoded chunks in a size-bounded cache."""

    def __init__(self, vocabulary: WordVocabulary):
        self._vocabulary = vocabulary
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        chunk_lists = pc.ascii_split_whitespace(texts)
        chunks = chunk_lists.flatten().dictionary_encode()
        packed, byte_offsets = flatten_strings(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return to_list_array(
            packed.view(_ID),
            byte_offsets[chunk_lists.offsets.to_numpy()] // _ID.itemsize,
        )

    def forget(self) -> None:
        self._known, self._known_bytes = {}, 0

    def _packed_ids(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._known_bytes > _MEMO_BYTES:
            self.forget()
        chunks = distinct_chunks.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        if len(misses := np.flatnonzero(np.equal(packed, None))):
            encoded = self._vocabulary.encode_chunks(chunks[misses].tolist())
            packed[misses] = encoded.to_numpy(zero_copy_only=False)
            self._known.update(zip(chunks[misses], packed[misses]))
            self._known_bytes += (
                distinct_chunks.take(misses).nbytes
                + encoded.nbytes
                + _BYTES_PER_MEMO_ENTRY * len(misses)
            )
        return pa.array(packed, pa.large_binary())


def encode(docs: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Add an ``ids`` column with the token IDs of each row's text. Empty, blank or null text produces no tokens.

    No start or end token is added, but an exact match of a special token in the text is encoded as its ID.
    """
    encoder = WordEncoder(vocabulary)
    return docs.withColumn(
        "ids", map_text_column(docs, encoder.encode, "array<int>", encoder.forget)
    )


def decode(rows: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Add a ``decoded`` column with the vocabulary's token strings for each row's ``ids``, joined by spaces.

    Special tokens are kept, null and unknown IDs are skipped, and a null list decodes to null.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for row_slice in iter_row_slices(
                lists.offsets.to_numpy().astype(np.int64), SLICE_BYTES // _ID.itemsize
            ):
                yield vocabulary.decode(lists[row_slice])

    return rows.withColumn("decoded", F.arrow_udf(decode_batches, "string")("ids"))


def encode_and_decode(docs: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    encoder = WordEncoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return to_struct_array(ids=ids, decoded=vocabulary.decode(ids))

    return with_text_results(
        docs, round_trip, "ids array<int>, decoded string", encoder.forget
    )
