"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input folder. All but the last preserve their input
columns, including any extra ones, and return an empty DataFrame for empty input.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerpitch.functions.sql import aliased_columns
from peerpitch.llm.boilerplate import drop_boilerplate
from peerpitch.llm.language import keep_languages, train_language_model
from peerpitch.llm.near_dedup import drop_near_duplicates
from peerpitch.llm.packing import pack_best_fit
from peerpitch.llm.pieces import TextTokenizer, tokenize_into_pieces
from peerpitch.llm.pii import redact_pii, train_tagger
from peerpitch.llm.pii_examples import generate_synthetic_examples
from peerpitch.llm.queries import END_ID, SEQUENCE_TOKENS, TOKENIZER_FILE
from peerpitch.llm.segments import tokenizer_file
from peerpitch.sources.tables import Tables
from peerpitch.staging import spill, spread

log = logging.getLogger("peerpitch.corpus_pipeline")


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels, and drop texts that match no language or have no letters.

    Rows are classified by text alone, ignoring their own label, so duplicates are kept or dropped together. A text is
    kept if it scores over 40% of the typical score for its best-matching language, with ties broken by language name.
    If no row has a label, there are no languages to match against, and every text containing a letter is kept.
    """
    model = train_language_model(docs)
    return (
        keep_languages(spread(docs), model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by too many documents from the same source. Rows are kept even if their text becomes empty.

    Exact duplicates count as one document, so a widely copied text reaches the next stage, which deduplicates it.
    """
    cleaned = drop_boilerplate(
        docs.select(F.struct("*").alias("doc"), "source", "text"),
        count_copies_once=True,
    )
    return _refresh_char_count(
        cleaned.select(
            F.col("doc").withField("text", F.col("text")).alias("doc")
        ).select("doc.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate repeated rows.

    Texts without words are kept, as are rows whose id is null or maps to multiple texts.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a type placeholder such as ``<EMAIL>``. All rows are kept, and null text stays null."""
    return _refresh_char_count(
        redact_pii(spread(docs), train_tagger(generate_synthetic_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its token ``ids`` and sequence position.

    An empty text becomes a single end token. Duplicate rows and rows with a null id are all packed. Pieces of equal
    length are interchangeable, so tie-breaking affects neither the number of sequences nor how full they are.
    """
    pieces = tokenize_into_pieces(
        spread(docs),
        TextTokenizer(tokenizer_file(TOKENIZER_FILE)),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_best_fit(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on ``documents``. Each stage's output is written to the shared folder as Parquet and read back.

    Logs each stage's input and output row counts, and the number of output rows with empty text.
    """
    docs = spark.read.parquet(Tables(spark, sf_dir).path("documents"))
    n_rows = docs.count()
    for name, stage in STAGES:
        n_input = n_rows
        result = stage(spark, docs, sf_dir)
        counts = Observation()
        is_empty = "octet_length(text) = 0" if "text" in result.columns else "false"
        docs = spill(
            result.observe(
                counts,
                *aliased_columns(n_rows="count(1)", n_empty=f"count_if({is_empty})"),
            )
        )
        n_rows = counts.get["n_rows"]
        log.info(
            "%s: %d rows in, %d out, of which %d have an empty text",
            name,
            n_input,
            n_rows,
            counts.get["n_empty"],
        )
    return docs
