"""Fixtures for running the corpus queries on the sample tables and for forcing the large-input code paths."""

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from peerpitch import settings
from peerpitch.llm import near_dedup, neighbours, passages, queries
from tests.conftest import SampleDataset

QUERIES = [
    corpus_pipeline.run,
    queries.deduplicated_lines,
    queries.bpe_round_trip,
    queries.exact_duplicates,
    queries.languages,
    queries.near_duplicates,
    queries.embedding_neighbours,
    queries.packed_pieces,
    queries.deduplicated_passages,
    queries.personal_data,
    queries.quality_scores,
    queries.word_bpe_round_trip,
]


@pytest.fixture(scope="session")
def corpus(spark, data_dir) -> SampleDataset:
    dataset = SampleDataset(spark.newSession(), data_dir / "sf0.01")
    dataset.start(QUERIES)
    return dataset


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    return {doc["doc_id"]: doc["text"] for doc in corpus.table("documents")}


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session with size-based broadcasts and partition coalescing disabled, and very small tiles and cells."""
    session = spark.newSession()
    for key, value in {
        settings.BROADCAST_BYTES.key: 0,
        near_dedup.TILE_SHINGLES.key: 8000,
        neighbours.CELL_VECTORS.key: 40,
        passages.TILE_BYTES.key: 1500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }.items():
        session.conf.set(key, str(value))
    return session
