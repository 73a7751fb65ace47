"""Check and archive delivered files one by one, so that a damaged one doesn't hold up the others."""

from __future__ import annotations

import csv
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.times import file_date

STATUS = "path string, bytes long, sha256 string, header array<string>, problem string"


def _plain(name: str, content: bytes) -> bytes:
    if not name.endswith(".gz"):
        return content
    text = b""
    while content:
        member = zlib.decompressobj(wbits=31)
        text += member.decompress(content)
        if not member.eof:
            raise ValueError("the compressed file ends too early")
        content = member.unused_data
    return text


def csv_header(name: str, content: bytes) -> list[str]:
    """The column names of a whole CSV file; an error tells what is wrong with it."""
    text = _plain(name, content).decode("utf-8-sig")
    if not text.strip():
        raise ValueError("the file is empty")
    if text.count('"') % 2:
        raise ValueError("a quoted value never ends")
    header = next(csv.reader(io.StringIO(text, newline="")))
    start = text.rfind("\n") + 1
    if start and '"' not in text[start:] and 0 < len(text[start:]) and text.count(",", start) + 1 < len(header):
        raise ValueError("the last line ends too early")
    return header


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            content = content.as_py()
            header, problem = None, None
            try:
                header = csv_header(path, content)
            except (ValueError, csv.Error, zlib.error) as error:
                problem = str(error)
            row = [[path], [len(content)], [hashlib.sha256(content).hexdigest()], [header], [problem]]
            types = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], ["path", "bytes", "sha256", "header", "problem"])


def files_under(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Path, size and content of each file; those that storage can't deliver have no row once the content is read.

    Files of no bytes at all are passed over.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return reader.option("ignoreCorruptFiles", "true").load(root)


def check_csv_files(spark: SparkSession, root: str, glob: str = "*.csv*") -> DataFrame:
    """A row per CSV file (plain or gzip) with its checksum and header, and its ``problem`` if it can't be used.

    Executors read each file whole, so a file must fit in a task's memory. Cut off and
    wrongly encoded files are found, as are those that can't be read at all.
    """
    files = files_under(spark, root, glob)
    checked = files.select("path", "content").mapInArrow(_check, STATUS)
    listed = files.select("path", F.col("length").alias("size"))
    problem = F.when(F.col("sha256").isNull(), F.lit("the file can't be read")).otherwise(F.col("problem"))
    return listed.join(checked, "path", "left").select("path", F.coalesce("bytes", "size").alias("bytes"), "sha256", "header", problem.alias("problem"))


def archive_files(spark: SparkSession, root: str, archive: str, glob: str = "*.csv*") -> DataFrame:
    """Keep every file byte for byte, under the date in its name, and return name, date, size and checksum of the copies.

    The archive is a table whose column ``content`` holds each file as it came. Archiving
    again replaces only the dates delivered.
    """
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    files = files_under(spark, root, glob).select(name.alias("source_file"), F.coalesce(file_date(name).cast("string"), F.lit("undated")).alias("delivered"), "content")
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivered").parquet(archive)
    copies = spark.read.schema("source_file string, content binary, delivered string").parquet(archive)
    return copies.select("source_file", "delivered", F.octet_length("content").cast("long").alias("bytes"), F.sha2("content", 256).alias("sha256"))
