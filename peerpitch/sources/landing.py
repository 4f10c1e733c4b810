"""Readers that load folders of raw files with the same schemas as the input tables."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from peerpitch.sources import schemas
from peerpitch.sources.paths import HadoopPath

_FETCHED_AT = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS fetched_at"


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read one row per file under ``folder``, with its relative ``file_path``, UTC ``fetched_at`` and text ``body``."""
    root = urlsplit(HadoopPath(spark, folder).qualified()).path
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    abs_path = r"regexp_replace(path, r'\A[^/]*:(//[^/]*)?', '')"
    return files.selectExpr(
        f"substr({abs_path}, {len(root) + 2}) AS file_path",
        _FETCHED_AT,
        "string(content) AS body",
    )


def read_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read event files named ``{match_id}.json``, or ``{match_id}.{anything}.json`` if refetched."""
    return (
        read_files(spark, folder, "*.json")
        .selectExpr(
            "xxhash64(file_path) AS file_id",
            r"try_cast(regexp_extract(file_path, r'(?:\A|/)([0-9]+)\.[^/]*\z') AS bigint) AS match_id",
            "fetched_at",
            "body",
        )
        .filter("match_id IS NOT NULL")
    )


def read_stat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read stat sheets at ``{league}/{season}/{team}/{stat_type}.csv`` (``{stat_type}.{anything}.csv`` if refetched)."""
    return (
        read_files(spark, folder, "*.csv")
        .filter("size(split(file_path, '/')) = 4")
        .selectExpr(
            "xxhash64(file_path) AS sheet_id",
            "split_part(file_path, '/', 1) AS league",
            "split_part(file_path, '/', 2) AS season",
            "split_part(file_path, '/', 3) AS team",
            "split_part(split_part(file_path, '/', 4), '.', 1) AS stat_type",
            "fetched_at",
            "body",
        )
    )


def read_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the profiles and manifests in a site folder."""
    return read_files(spark, folder, "*.json").select("file_path", "body")


def read_match_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the match catalogue from JSON files that each contain an array of matches."""
    return spark.read.json(
        folder,
        schemas.MATCH_LIST,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
