"""Substring deduplication: find passages that are exact or near duplicates of text in an earlier document.

An interval join across the hash functions finds the subsequences with enough duplicate compact windows. Only those
*excerpts* are extracted from the texts. Exact duplicates are resolved immediately, and excerpts that share too few tokens
with any other to contain a passage, such as the context around a common line, are filtered out.

Each remaining window is first paired only with the earliest window that has the same signature, so the work stays linear
even for a passage shared by a third of the corpus. A second interval join finds the subsequences that have enough
collisions with a single source, and those candidate pairs are verified.

The earliest window may belong to a document that has only a part or a distant variant of the passage. Excerpts that could
still match more words are therefore compared with other excerpts containing their tokens, in tiles of bounded size. The
candidate limit starts small and grows until they are resolved. No run of ``min_words`` words remains in two documents.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerpitch.functions.sql import aliased_columns
from peerpitch.llm.census import filter_dense_excerpts
from peerpitch.llm.frames import (
    TEXT_EXPR,
    HotKeys,
    map_text_column,
    flat_map_documents,
    flat_map_texts,
    split_by_key_validity,
)
from peerpitch.llm.holders import PROBES_SCHEMA, SourceSearch
from peerpitch.llm.parcels import PACKED_RECORDS_SCHEMA, bucket_count
from peerpitch.llm.windows import (
    PASSAGES_SCHEMA,
    WINDOWS_SCHEMA,
    PassageRule,
    recurring_windows,
    pack_windows_by_bucket,
)
from peerpitch.llm.words import Words
from peerpitch.operators.groups import top_n_per_group, over_clause
from peerpitch.settings import IntSetting
from peerpitch.staging import lookup, share_out, spill

# Approximate bytes of text on each side of a tile. Does not affect results.
TILE_BYTES = IntSetting("spark.peerpitch.llm.tileBytes", 1 << 21)

_EXCERPTS_PER_SHARD = 256

# Approximate number of candidate sources per unresolved excerpt in the first pass, and the multiplier for each later pass.
_REACH_FACTOR = 64

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_EXCERPT_KEYS = ["doc_id", "start"]
_SOURCE_KEYS = ["source_id", "source_origin"]
_BLOCK_KEYS = ["family", "block"]


def _find_duplicate_windows(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the windows whose signature occurs more than once."""
    n_buckets = bucket_count(docs)
    windows = flat_map_texts(
        docs,
        lambda batch: pack_windows_by_bucket(rule.compact_windows(batch), n_buckets),
        PACKED_RECORDS_SCHEMA,
    )
    return spill(
        windows.groupBy("address").applyInArrow(recurring_windows, WINDOWS_SCHEMA)
    )


def _find_colliding_spans(
    windows: DataFrame, keys: Sequence[str], rule: PassageRule
) -> DataFrame:
    """Return the spans of each document, or excerpt pair, that collide under enough hash functions."""
    spans_schema = windows.drop("last_start").schema.toDDL()
    return spill(
        flat_map_documents(
            windows, partial(rule.colliding_stretches, keys=keys), spans_schema
        )
    )


def _excerpt_text_expr(prefix: str, origin: str) -> str:
    """Build the SQL to extract a span. Apply it right after a join to avoid shuffling the full text once per span."""
    start, end, text = (prefix + name for name in ("start", "end", "text"))
    return f"string(substring(binary({text}), {start} - {origin} + 1, {end} - {start})) AS {text}"


def _extract_excerpts(
    duplicate_windows: DataFrame, docs: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ``text``, ``digest`` and ``shard`` of each span that may be a duplicate or the source of one."""
    spans = lookup(
        _find_colliding_spans(duplicate_windows.drop("signature"), ["doc_id"], rule)
    )
    joined = spans.join(docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text"), "doc_id")
    extra_exprs = (
        "unhex(sha2(text, 256)) AS digest",
        f"monotonically_increasing_id() div {_EXCERPTS_PER_SHARD} AS shard",
    )
    return spill(
        joined.selectExpr(
            *_EXCERPT_KEYS, "end", _excerpt_text_expr("", "0")
        ).selectExpr("*", *extra_exprs)
    )


def _split_exact_duplicates(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split excerpts into originals and exact duplicates of an earlier document's, as passages citing the earliest."""
    earliest = excerpts.groupBy("digest").agg(
        *aliased_columns(first="min(struct(doc_id, start))", n_equal="count(1)")
    )
    occurrences = excerpts.select("digest", *_EXCERPT_KEYS)
    earliest = spill(earliest.where("n_equal > 1"))
    later = (
        HotKeys.of(earliest, ["digest"], "n_equal")
        .join(occurrences, earliest, "doc_id")
        .where("first.doc_id < doc_id")
    )
    flagged = excerpts.join(
        lookup(later.select(*_EXCERPT_KEYS, "first")), _EXCERPT_KEYS, "left"
    )
    n_words = map_text_column(
        excerpts,
        lambda texts: pa.array(np.diff(Words.of(texts).offsets), pa.int32()),
        "int",
    )
    duplicates = flagged.where("first IS NOT NULL").withColumn("n_words", n_words)
    duplicates = duplicates.selectExpr(
        *_EXCERPT_KEYS,
        "end",
        "n_words",
        "first.doc_id AS source_id",
        "first.start AS source_start",
        "first.start + end - start AS source_end",
        "1D AS similarity",
    )
    return (
        flagged.where("first IS NULL").select(*_EXCERPT_KEYS, "end", "text", "shard"),
        duplicates,
    )


def _match_earliest_sources(
    duplicate_windows: DataFrame, excerpts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the verified passages whose source has the earliest window for enough of their signatures."""
    spans = lookup(excerpts.selectExpr("doc_id", "start AS origin", "end AS bound"))
    windows = (
        duplicate_windows.join(spans, "doc_id")
        .where("start >= origin AND start < bound")
        .drop("bound")
    )
    first_expr = "min(struct(doc_id AS source_id, origin AS source_origin, start AS source_start, end AS source_end))"
    earliest = windows.groupBy("signature").agg(
        *aliased_columns(first=first_expr, n_windows="count(1)")
    )
    earliest = spill(
        earliest.where("n_windows > 1").select("signature", "first.*", "n_windows")
    )
    paired = HotKeys.of(earliest, ["signature"], "n_windows").join(
        windows, earliest, "doc_id"
    )
    later = paired.where("source_id < doc_id").drop("signature", "n_windows")
    candidates = _find_colliding_spans(later, ["doc_id", "origin", *_SOURCE_KEYS], rule)

    texts = excerpts.selectExpr("doc_id", "start AS origin", "text")
    pairs = (
        HotKeys.of(candidates, _SOURCE_KEYS)
        .join(candidates, texts.toDF(*_SOURCE_KEYS, "source_text"), "doc_id")
        .selectExpr(
            "* EXCEPT (source_text)", _excerpt_text_expr("source_", "source_origin")
        )
        .join(texts, ["doc_id", "origin"])
        .selectExpr(
            *_EXCERPT_KEYS,
            _excerpt_text_expr("", "origin"),
            "source_id",
            "source_start",
            "source_text",
        )
    )
    return spill(flat_map_texts(pairs, rule.verified_passages, PASSAGES_SCHEMA))


def _build_source_probes(
    excerpts: DataFrame, passages: DataFrame, search: SourceSearch, reach: int
) -> DataFrame:
    """Return excerpts that may match beyond their ``known`` passages, with the ``probes`` for looking up any source."""
    spans = excerpts.join(
        passages.selectExpr("doc_id", "struct(start, end) AS span"), "doc_id"
    )
    overlapping = spans.where("span.start < end AND span.end > start")
    excerpts = excerpts.join(
        overlapping.groupBy(*_EXCERPT_KEYS).agg(
            *aliased_columns(known="collect_set(span)")
        ),
        _EXCERPT_KEYS,
        "left",
    )
    output_ddl = f"{excerpts.schema.toNullable().toDDL()}, {PROBES_SCHEMA}"
    return spill(
        flat_map_texts(excerpts, partial(search.probes, reach=reach), output_ddl)
    )


def _tiles(queries: DataFrame, excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both sides of each tile: a ``block`` of a family's excerpts, and a ``part`` of their candidate sources."""
    n_splits_expr = f"ceil(sum(end - start) / {TILE_BYTES.of(queries.sparkSession)})"
    queries = queries.join(
        lookup(queries.groupBy("family").agg(*aliased_columns(n_blocks=n_splits_expr))),
        "family",
    )
    queries = queries.selectExpr(
        "*", "pmod(xxhash64(doc_id, start), n_blocks) AS block"
    )
    probes = queries.selectExpr(
        "struct(family, block) AS block", "until", "explode(probes) AS token"
    )
    blocks_by_token = lookup(
        probes.groupBy("token").agg(
            *aliased_columns(until="max(until)", blocks="collect_set(block)")
        )
    )
    candidates = excerpts.selectExpr(
        *_EXCERPT_KEYS, "end", "explode_outer(shared) AS token"
    ).join(blocks_by_token, "token")
    candidates = spill(
        candidates.where("doc_id < until")
        .selectExpr("inline(blocks)", *_EXCERPT_KEYS, "end")
        .distinct()
    )
    part_counts = lookup(
        candidates.groupBy(*_BLOCK_KEYS).agg(*aliased_columns(n_parts=n_splits_expr))
    )
    tiled_queries = queries.join(part_counts, _BLOCK_KEYS).selectExpr(
        *_BLOCK_KEYS,
        "explode(sequence(0, n_parts - 1)) AS part",
        *_EXCERPT_KEYS,
        "text",
        "known",
        "until",
    )
    sources = candidates.join(part_counts, _BLOCK_KEYS).join(
        excerpts.select(*_EXCERPT_KEYS, "text"), _EXCERPT_KEYS
    )
    sources = sources.selectExpr(
        *_BLOCK_KEYS, "pmod(xxhash64(doc_id, start), n_parts)", *_EXCERPT_KEYS, "text"
    )
    return tiled_queries.toDF(*tiled_queries.columns), sources.toDF(
        *_BLOCK_KEYS, "part", "source_id", "source_start", "source_text"
    )


def _merge_tile_matches(
    sides: tuple[DataFrame, DataFrame], search: SourceSearch
) -> DataFrame:
    """Match each tile and assign each word to its earliest source across tiles, so tiling does not affect the result."""
    output_ddl = f"{PASSAGES_SCHEMA}, taken array<bigint>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def match_tile(queries: pa.Table, sources: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(search.passages(queries, sources)), arrow_schema
        )

    queries, sources = (
        share_out(side, *_BLOCK_KEYS, "part").groupBy(*_BLOCK_KEYS, "part")
        for side in sides
    )
    word_matches = (
        queries.cogroup(sources)
        .applyInArrow(match_tile, output_ddl)
        .selectExpr("* EXCEPT (taken)", "explode(taken) AS word")
    )
    earliest_matches = top_n_per_group(
        word_matches, ["doc_id", "word"], ["source_id", "source_start"], 1, "place"
    )
    return spill(earliest_matches.drop("word", "place").distinct())


def _add_remaining_passages(
    passages: DataFrame, excerpts: DataFrame, search: SourceSearch
) -> DataFrame:
    """Extend ``passages`` with the remaining matches against earlier excerpts, widening the search on each pass."""
    unresolved = excerpts.where("seen IS NOT NULL").drop("shared")
    reach = _REACH_FACTOR
    while True:
        queries = _build_source_probes(unresolved, passages, search, reach)
        if not queries.isEmpty():
            passages = passages.union(
                _merge_tile_matches(_tiles(queries, excerpts), search)
            )
        unresolved = queries.where("until < doc_id").select(*unresolved.columns)
        reach = reach * _REACH_FACTOR
        if unresolved.isEmpty():
            return passages


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another, and add ``reached``, the maximum end offset of the preceding passages."""
    over_preceding = over_clause(
        ["doc_id"],
        ["start", "end DESC", "source_id", "source_start"],
        _PRECEDING_ROWS_FRAME,
    )
    return passages.selectExpr(
        "*", f"coalesce(max(end) {over_preceding}, 0) AS reached"
    ).where("end > reached")


def _passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    duplicate_windows = _find_duplicate_windows(docs, rule)
    distinct_excerpts, exact_duplicates = _split_exact_duplicates(
        _extract_excerpts(duplicate_windows, docs, rule)
    )
    excerpts = spill(filter_dense_excerpts(distinct_excerpts, rule))
    passages = _add_remaining_passages(
        _match_earliest_sources(duplicate_windows, excerpts, rule),
        excerpts,
        SourceSearch(rule),
    )
    return _drop_nested_passages(passages.union(exact_duplicates))


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return each passage that duplicates text in ``source_id``, a document with a smaller id.

    ``start``, ``end`` and their source equivalents are UTF-8 byte offsets, end exclusive. Passages with different sources
    may overlap. Matching ignores whitespace, ASCII case and repeats within a single document. Duplicate rows count as one
    document, and rows whose id is null or maps to several texts are skipped.

    When several sources match, the earliest identical excerpt is preferred, then the earliest excerpts containing the
    passage's min-hashes, then the smallest id for each remaining word. This is independent of partitioning and table size.
    """
    valid_docs, _ = split_by_key_validity(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    return _passages(valid_docs, rule).drop("reached")


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return each ``doc_id`` and its ``text`` with the passages from :func:`find_repeated_passages` removed.

    ``n_passages``, ``n_removed_bytes``, ``source_doc_ids`` and ``passages`` describe what was removed. The earliest
    document keeps each passage. Null texts become empty strings, and skipped rows have nothing removed.
    """
    valid_docs, invalid_docs = split_by_key_validity(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    passage_expr = (
        "struct(start, end, n_words, source_id, source_start, source_end, similarity)"
    )
    removals = (
        _passages(valid_docs, rule)
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                passages=f"sort_array(collect_list({passage_expr}))",
                between="sort_array(collect_list(if(start > reached, struct(reached, start), NULL)))",
                tail="max(end)",
            )
        )
    )
    retained_parts_expr = "transform(between, part -> string(substring(bytes, part.reached + 1, part.start - part.reached)))"
    return (
        valid_docs.union(invalid_docs)
        .selectExpr("doc_id", f"binary({TEXT_EXPR}) AS bytes")
        .join(lookup(removals), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "length(bytes) AS n_bytes",
            f"concat_ws('', {retained_parts_expr}, string(substring(bytes, coalesce(tail, 0) + 1))) AS text",
            "coalesce(passages, array()) AS passages",
        )
        .selectExpr(
            "doc_id",
            "size(passages) AS n_passages",
            "n_bytes - octet_length(text) AS n_removed_bytes",
            "sort_array(array_distinct(passages.source_id)) AS source_doc_ids",
            "passages",
            "text",
        )
    )
