"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "ids",
        "decoded",
        "pii",
        "lang_pred",
        "host",
        "page",
        "doc",
        "line",
        "lines",
        "kept",
        "n_lines",
    ),
    *(
        "bucket",
        "pivot",
        "component",
        "digest",
        "recipe",
        "start",
        "end",
        "length",
        "offset",
        "sequence_id",
        "count",
    ),
    *("quality", "rank", "_size", "_piece", "_rows", "a.b c"),
)

# Whitespace, scripts and punctuation that pre-tokenizer split patterns treat specially.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "trailing  ",
    "next",
    "  two  spaces \n\n\tand\r\nbreaks \n",
    "it's we'll I'M 'd ''s",
    "né à 東京 🙂🙂 x\u00a0 \u00a0y \u2003z\u3000 \u0085 \x1c\x1f \x00",
    "<|endoftext|> 12345 ½ ٣ e\u0301",
    "!" * 300 + " " * 300 + "a" * 3000,
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po de fu"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with the prefix followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def words_of(text: str | bytes | None) -> list[bytes]:
    return re.findall(
        rb"[^\x20\x09-\x0D]+",
        (text.encode() if isinstance(text, str) else text or b"").lower(),
    )


def get_shingles(text: str | bytes | None, size: int) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
