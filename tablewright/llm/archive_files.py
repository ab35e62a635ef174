"""Read and write files of framed records using Spark's built-in readers and writers.

This supports every file system that Spark does, and Spark's commit protocol discards the output of failed tasks.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Generator, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.runtime.arrays import Batches, map_arrow_batches
from tablewright.runtime.ragged import get_bytes_and_offsets
from tablewright.runtime.reuse import run_concurrently
from tablewright.sources.files import list_names, rename
from tablewright.sources.store import new_version

BATCH_BYTES = 2 << 20
MAX_LOADED_GZIP_BYTES = 256 << 20
DECOMPRESS_CHUNK_BYTES = 1 << 14
GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")

# Parses a file into rows, given its path and one stream per readable segment between corrupt gzip members.
RecordParser = Callable[[str, Iterator[BinaryIO]], Iterator[dict]]


def read_records(
    spark: SparkSession, path: str, extension: str, parse: RecordParser, schema: str
) -> DataFrame:
    """Read the `*.<extension>` and `*.<extension>.gz` files under `path` into a DataFrame using `parse`.

    Each file is loaded by a single task, up to Spark's 2 GB limit, and decompressed one gzip member at a time.
    Compressed files larger than `MAX_LOADED_GZIP_BYTES` are streamed instead. Streamed files have no size limit, but
    a corrupt one fails the job.
    """

    def load_files(file_format: str, pattern: str) -> DataFrame:
        return spark.read.load(
            path,
            file_format,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            lineSep="\n",
        )

    path_col = col("_metadata.file_path").alias("file")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    is_streamed = is_gzipped & (col("_metadata.file_size") > MAX_LOADED_GZIP_BYTES)
    files_df = load_files("binaryFile", f"*.{{{extension},{extension}.gz}}").where(
        ~is_streamed
    )
    lines_df = load_files("text", f"*.{extension}.gz").where(is_streamed)
    chunks_df = files_df.select(
        path_col, when(is_gzipped, "gzip").otherwise("plain").alias("form"), "content"
    )
    chunks_df = chunks_df.union(
        lines_df.select(
            path_col, lit("lines"), concat(lit(b"\n"), col("value").cast("binary"))
        )
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_records(batches: Batches) -> Iterator[dict]:
        for (file_path, chunk_format), chunks in groupby(
            _iter_file_chunks(batches), itemgetter(0, 1)
        ):
            yield from parse(
                file_path, _iter_streams(chunk_format, map(itemgetter(2), chunks))
            )

    return chunks_df.mapInArrow(
        lambda batches: _rows_to_batches(parse_records(batches), arrow_schema), schema
    )


def write_records(
    rows: DataFrame,
    folder: str,
    extension: str,
    serialize: Callable[[Iterator[dict]], Iterator[bytes]],
    level: int = 4,
) -> str:
    """Serialize each partition to one `*.<extension>.gz` file, with one gzip member per record.

    The files are written as a new version of `folder`. Returns the path of that version.
    """

    def compress_batches(batches: Batches) -> Batches:
        records = serialize(
            row
            for batch in batches
            for chunk in _split_batch(batch)
            for row in chunk.to_pylist()
        )
        return _rows_to_batches(
            ({"value": _compress_record(record, level)} for record in records),
            pa.schema({"value": "binary"}),
        )

    spark = rows.sparkSession
    with new_version(spark, folder) as path:
        compressed_df = map_arrow_batches(
            rows, compress_batches, "value binary"
        ).select(col("value").cast("string"))
        compressed_df.write.option("maxRecordsPerFile", 0).text(
            path, compression="none", lineSep="\0"
        )
        part_files = [f"{path}/{name}" for name in list_names(spark, path)]
        run_concurrently(
            spark,
            lambda part: rename(
                spark, part, f"{part.removesuffix('.txt')}.{extension}.gz"
            ),
            part_files,
        )
    return path


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a length beyond the end of the file does not over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer adds back as the line separator."""
    member = gzip.compress(record, level, mtime=0)
    # A gzip member ends with the high byte of its uncompressed size. That byte is nonzero for records of 16 MiB or
    # more, so append an empty member in that case.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return pa.Table.from_batches([batch]).to_batches(max_chunksize=256)


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (bytes, str))
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, str, memoryview]]:
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        data, offsets = get_bytes_and_offsets(batch["content"])
        run_ends = file_runs.run_ends.to_pylist()
        for file_path, start, end in zip(
            file_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield file_path, batch["form"][start].as_py(), data[
                offsets[start] : offsets[end]
            ].data


def _iter_streams(chunk_format: str, parts: Iterator[memoryview]) -> Iterator[BinaryIO]:
    if chunk_format == "gzip":
        reader = _GzipMemberReader(next(parts))
        while not reader.are_over:
            yield io.BufferedReader(_ChunkedStream(reader.until_damage()))
        return
    stream = io.BufferedReader(_ChunkedStream(parts))
    # Newlines are prepended to each line to avoid adding a spurious one at EOF. Skip the one before the first line.
    stream.read(int(chunk_format == "lines"))
    yield stream


class _GzipMemberReader:
    """Reader for gzip members that recovers from a truncated or corrupt one by scanning for the next magic number."""

    def __init__(self, content: memoryview):
        self._content = content
        self._position = 0
        self.are_over = False

    def until_damage(self) -> Iterator[bytes]:
        while (start := self._position) < len(self._content):
            if not (yield from self._inflate_one()):
                next_header = GZIP_MAGIC.search(self._content, start + 1)
                self._position = (
                    next_header.start() if next_header else len(self._content)
                )
                return
        self.are_over = True

    def _inflate_one(self) -> Generator[bytes, None, bool]:
        """Decompress one member and return whether it is complete. Its tail is buffered until the CRC passes or EOF."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        buffer = b""
        while not decompressor.eof and (
            chunk := self._content[
                self._position : self._position + DECOMPRESS_CHUNK_BYTES
            ]
        ):
            try:
                buffer += decompressor.decompress(chunk)
            except zlib.error:
                return False
            self._position += len(chunk) - len(decompressor.unused_data)
            yield buffer[:-DECOMPRESS_CHUNK_BYTES]
            buffer = buffer[-DECOMPRESS_CHUNK_BYTES:]
        yield buffer
        return decompressor.eof


class _ChunkedStream(io.RawIOBase):
    """Read-only stream over consecutive chunks of a file."""

    def __init__(self, parts: Iterator[memoryview]):
        self._parts, self._rest = filter(len, parts), b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._rest or next(self._parts, b"")
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size
