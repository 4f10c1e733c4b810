"""Entry points that run each corpus operator on a full input table, given a Spark session and the input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerpitch.llm import bpe, word_bpe
from peerpitch.llm.boilerplate import drop_boilerplate
from peerpitch.llm.exact_dedup import exact_duplicate_groups
from peerpitch.llm.language import identify_language, train_language_model
from peerpitch.llm.minhash import MinHash
from peerpitch.llm.near_dedup import near_duplicate_groups
from peerpitch.llm.neighbours import nearest_neighbours
from peerpitch.llm.packing import pack_best_fit
from peerpitch.llm.passages import remove_repeated_passages
from peerpitch.llm.pieces import TextTokenizer, tokenize_into_pieces
from peerpitch.llm.pii import PATTERNS, find_pii, train_tagger
from peerpitch.llm.pii_examples import generate_synthetic_examples
from peerpitch.llm.quality import score_quality, train_quality_model
from peerpitch.llm.segments import tokenizer_file
from peerpitch.sources.tables import Tables
from peerpitch.staging import spread

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

MIN_QUALITY = 0.7
N_NEIGHBOURS = 20
IS_QUERY = "vec_id % 20 = 0"

# Hold out 25% of the documents from training so that models can be evaluated on them.
IS_HOLDOUT = "crc32(binary(string(doc_id))) % 4 = 2"


def _table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(Tables(spark, folder).path(table_name))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(_table(spark, folder, "documents").select("doc_id", "text"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token ID checksum."""
    pieces_df = tokenize_into_pieces(
        _read_documents(spark, folder),
        TextTokenizer(tokenizer_file(TOKENIZER_FILE)),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_best_fit(
        pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
        SEQUENCE_TOKENS,
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and hash of pattern-matched PII spans, plus all spans as ``kind:start:end``."""

    def format_spans_expr(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = find_pii(
        _read_documents(spark, folder), train_tagger(generate_synthetic_examples(spark))
    )
    return pii_df.selectExpr(
        "doc_id", "pii", "filter(pii, span -> span.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_expr('base')}, 256) AS base_sha256",
        f"{format_spans_expr('pii')} AS spans",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ words that duplicate an earlier one, returning each document and its removed passages."""
    return remove_repeated_passages(_read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, folder), MinHash(shingle_words=3, threshold=0.85)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on labels outside the holdout set."""
    train_labels_df = _table(spark, folder, "labels").filter(f"NOT {IS_HOLDOUT}")
    model = train_quality_model(_table(spark, folder, "documents"), train_labels_df)
    return score_quality(_read_documents(spark, folder), model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and mark the largest ID in each group as kept."""
    return exact_duplicate_groups(_read_documents(spark, folder))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings_df = _table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(IS_QUERY), N_NEIGHBOURS
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on documents outside the holdout set."""
    model = train_language_model(
        _table(spark, folder, "documents").filter(f"NOT {IS_HOLDOUT}")
    )
    predictions_df = identify_language(_read_documents(spark, folder), model)
    return predictions_df.selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token IDs and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(tokenizer_file(RANKS_FILE))
    return bpe.encode_and_decode(_read_documents(spark, folder), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the lines dropped."""
    return drop_boilerplate(
        _table(spark, folder, "documents").select("doc_id", "source", "text")
    )


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's end-of-word BPE token count and hashes of its token IDs and decoded text."""
    vocabulary = word_bpe.WordVocabulary.read(tokenizer_file(WORD_TOKENIZER_FILE))
    return word_bpe.encode_and_decode(
        _read_documents(spark, folder), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
