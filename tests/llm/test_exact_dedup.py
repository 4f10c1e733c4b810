"""Tests for exact deduplication using content-defined chunk fingerprints."""

from hashlib import sha256

import numpy as np
import pyarrow as pa

from peerpitch.llm import queries, queries_sql
from peerpitch.llm.arrays import flatten_strings
from peerpitch.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    prose,
    table,
    with_conflicting_columns,
)


def brute_force_exact_dedup(docs):
    normalized_docs = [(doc_id, (text or "").encode().lower()) for doc_id, text in docs]
    for doc_id, text in normalized_docs:
        group_ids = [
            other_id for other_id, other_text in normalized_docs if other_text == text
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256(
            text
        ).hexdigest()


def recipes(texts, chunker=Chunker(64)):
    return chunker.recipes(pa.array(texts)).field("recipe").to_pylist()


def test_sample_matches_reference_sql(corpus):
    expected = [row.values() for row in corpus.query(queries_sql.EXACT_DUPLICATES_SQL)]
    assert_same_rows(corpus.rows(queries.exact_duplicates), expected)


def test_chunk_fingerprints_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed) for seed in range(300))]
    assert recipes(texts) == [recipes([text])[0] for text in texts]


def test_chunk_boundaries_are_content_defined_and_chunk_size_is_bounded():
    text = prose(1, 3000)
    original, shifted = recipes([text, f"a few words before {text}"])
    assert len(original) > 100 and len(set(original) - set(shifted)) <= 2
    assert (
        np.diff(Chunker(64).bounds(*flatten_strings(pa.array(["a" * 10_000])))).max()
        == 512
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(cramped_spark):
    base_text = prose(2, 30)
    texts = [replace_words(base_text, [i % 30], "x") for i in range(45)] + list(
        "abcdefgABC"
    )
    docs = list(enumerate(texts))
    one_bit_chunker = Chunker(mean_bytes=64, fingerprint_bits=1)
    assert (
        len({tuple(fingerprints) for fingerprints in recipes(texts, one_bit_chunker)})
        < 25
    )
    assert_same_rows(
        exact_duplicate_groups(table(cramped_spark, docs), one_bit_chunker).collect(),
        brute_force_exact_dedup(docs),
    )


def test_handles_edge_cases(spark):
    long_text = prose(3, 300_000)
    docs = [
        (1, "Same"),
        (2, "sAME"),
        (2, "sAME"),
        (None, "same"),
        (None, "lone"),
        (3, "É"),
        (4, "é"),
        (5, None),
    ]
    docs += [
        (6, ""),
        (7, " "),
        (8, long_text),
        (9, long_text.upper()),
        (10, long_text + "."),
        (-(2**63), "low"),
        (2**63 - 1, "LOW"),
    ]
    input_df = with_conflicting_columns(table(spark, docs))
    assert_same_rows(
        exact_duplicate_groups(input_df).collect(), brute_force_exact_dedup(docs)
    )
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [[n] for n in (2, None, None, 3, 4, 6, 7, 9, 10, 2**63 - 1)],
    )
    assert exact_duplicate_groups(table(spark, [])).collect() == []
