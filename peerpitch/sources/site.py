"""The published site: a folder of named JSON files that executors read and write directly."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from peerpitch.sources.landing import read_published_files
from peerpitch.sources.paths import HadoopPath
from peerpitch.staging import share_out

_INDENT = 2

# Maps a partition's rows to (relative path, text chunks) pairs, one per output file.
Renderer = Callable[[Iterator[dict]], Iterator[tuple[str, Iterable[str]]]]


def is_inside_site(path: str) -> str:
    """Return a SQL predicate that checks a relative path is inside the site: no empty, ``.`` or ``..`` segments."""
    return rf"NOT {path} RLIKE r'(\A|/)\.{{0,2}}(/|\z)'"


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    url = urlsplit(location)
    scheme = "s3" if url.scheme == "s3a" else url.scheme
    return fs.FileSystem.from_uri(f"{scheme}://{url.netloc}{quote(url.path)}")


def _resolve_path(root: str, rel_path: str) -> str:
    if {"", ".", ".."} & set(rel_path.split("/")):
        raise ValueError(f"{rel_path!r} is not a path inside the site")
    return f"{root}/{rel_path}"


def _write_atomically(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[str]
) -> None:
    """Write to a temporary file and rename it, so that readers and retried tasks never see a partial file."""
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    tmp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk.encode())
        filesystem.move(tmp_path, path)
    except BaseException:
        filesystem.delete_file(tmp_path)
        raise


def _read_text(filesystem: fs.FileSystem, path: str) -> str | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read().decode(errors="replace")
    except FileNotFoundError:
        return None


def _format_json(document: str) -> str:
    return json.dumps(json.loads(document), indent=_INDENT, ensure_ascii=False)


def _stream_json_with_items(document: str, items: Iterable[str]) -> Iterator[str]:
    """Yield ``document`` as indented JSON, streaming ``items`` into its last field, which must be an empty array."""
    head, _, tail = _format_json(document).rpartition("[]")
    yield head + "["
    has_items = False
    for item in items:
        yield ",\n" if has_items else "\n"
        yield "\n".join(
            " " * 2 * _INDENT + line for line in _format_json(item).split("\n")
        )
        has_items = True
    yield ("\n" + " " * _INDENT if has_items else "") + "]" + tail + "\n"


class Site:
    """A site folder on storage shared by all executors. Paths in DataFrames are relative to this folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = HadoopPath(spark, folder).qualified()

    def scan(self) -> DataFrame:
        """Read every JSON file as a row of ``file_path`` and ``body``."""
        return read_published_files(self.spark, self.location)

    def with_bodies(self, df: DataFrame) -> DataFrame:
        """Add a ``body`` column with the text at each ``file_path`` (null if missing), without listing the folder."""
        location = self.location

        def read_bodies(paths: pa.Array) -> pa.Array:
            filesystem, root = _resolve_filesystem(location)
            return pa.array(
                [
                    _read_text(filesystem, _resolve_path(root, path))
                    for path in paths.to_pylist()
                ],
                paths.type,
            )

        read_udf = F.arrow_udf(read_bodies, StringType()).asNondeterministic()
        return share_out(df, "file_path").withColumn("body", read_udf("file_path"))

    def restore(self, archive: DataFrame) -> None:
        """Restore an archived site from its ``file_path`` and ``body`` rows, without overwriting existing files."""
        self._write(
            share_out(
                archive.filter(is_inside_site("file_path")).select("file_path", "body"),
                "file_path",
            ),
            lambda rows: ((row["file_path"], [row["body"]]) for row in rows),
            replace=False,
        )

    def write_documents(self, documents: DataFrame, replace: bool = True) -> None:
        """Write each JSON ``document`` to its ``file_path`` as UTF-8, with a two-space indent and a trailing newline."""
        self._write(
            share_out(documents.select("file_path", "document"), "file_path"),
            lambda rows: (
                (row["file_path"], [_format_json(row["document"]), "\n"])
                for row in rows
            ),
            replace,
        )

    def write_listings(self, items: DataFrame) -> None:
        """Write documents that end in an array of any length, in the same format as :meth:`write_documents`.

        Each row has a ``file_path``, a ``sort_key`` and a JSON ``item``. For each file, the item with a null sort key
        is the enclosing document with an empty array. The other items are streamed into that array in sort order,
        without being collected in memory.
        """

        def render(rows: Iterator[dict]) -> Iterator[tuple[str, Iterable[str]]]:
            for path, file_rows in groupby(rows, itemgetter("file_path")):
                json_items = map(itemgetter("item"), file_rows)
                yield path, _stream_json_with_items(next(json_items), json_items)

        self._write(
            share_out(items, "file_path").sortWithinPartitions("file_path", "sort_key"),
            render,
            replace=True,
        )

    def _write(self, df: DataFrame, render: Renderer, replace: bool) -> None:
        location = self.location

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = _resolve_filesystem(location)
            for rel_path, chunks in render(
                row for batch in batches for row in batch.to_pylist()
            ):
                path = _resolve_path(root, rel_path)
                if (
                    replace
                    or filesystem.get_file_info(path).type == fs.FileType.NotFound
                ):
                    _write_atomically(filesystem, path, chunks)
            return iter(())

        df.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
            "append"
        ).save()
