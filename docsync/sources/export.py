"""The export archive as rows: one row per member, one row per JSON document.

A registry export is a zip of JSON files.  :func:`read_zip` spreads the members of
real archives over the cluster; :func:`zip_json_scan` and :func:`export_documents` take
the member listing (``member_path``, ``content`` ...) as a DataFrame, however it was
produced.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docsync.session import distinct_rows

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("member_path", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

#: Bytes of text that a task unpacks before it hands them on; a longer member makes a portion of its own.
PORTION = 8 << 20


def is_document(path_col: str = "member_path", content_col: str = "content"):
    """A member is a JSON document when its path ends in ``.json`` and it has content."""
    return F.col(path_col).endswith(".json") & F.col(content_col).isNotNull()


def zip_json_scan(members: DataFrame) -> DataFrame:
    """``(source_file, text)`` per JSON member; identical listing rows count once."""
    docs = distinct_rows(members.filter(is_document()))
    return docs.select(F.col("member_path").alias("source_file"), F.col("content").alias("text"))


def export_documents(members: DataFrame) -> DataFrame:
    """The distinct JSON documents of an export: ``member_path, modified_at, content``."""
    return distinct_rows(members.filter(is_document()))


def _open_zip(uri: str) -> zipfile.ZipFile:
    """An archive on any file system that Arrow reads; only the parts asked for are fetched."""
    store, path = pafs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return zipfile.ZipFile(store.open_input_file(path))


def _list_members(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in paths:
        for archive in batch["path"]:
            with _open_zip(archive) as zf:
                rows = [(archive, info.header_offset, info.compress_size) for info in zf.infolist()]
            yield pd.DataFrame(rows, columns=["archive", "begin", "size"])


def _read_members(items: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The members that begin at the given places, handed on in portions of about ``PORTION`` bytes."""
    import datetime as dt

    columns = [field.name for field in MEMBER_SCHEMA]
    out, size = [], 0
    for batch in items:
        for archive, begins in batch.groupby("archive", sort=False)["begin"]:
            wanted = set(begins)
            with _open_zip(archive) as zf:
                # Members are told apart by their place, as several may have the same name.
                for info in (i for i in zf.infolist() if i.header_offset in wanted):
                    # Only documents must be text.
                    content = None if info.is_dir() else zf.read(info).decode("utf-8", "strict" if info.filename.endswith(".json") else "replace")
                    out.append((info.filename, info.file_size, dt.datetime(*info.date_time), content))
                    size += info.file_size
                    if size >= PORTION:
                        yield pd.DataFrame(out, columns=columns)
                        out, size = [], 0
    yield pd.DataFrame(out, columns=columns)


def read_zip(spark: SparkSession, path: str, task_bytes: int = 64 << 20) -> DataFrame:
    """Read zip archives (a file, folder or glob) as one row per member.

    The first pass lists where each member begins and how many bytes it takes.  Tasks then get
    neighbouring members of ``task_bytes`` at most on average (fewer where that leaves cores idle),
    and fetch only their own part of an archive, so one large archive is read by many executors.
    The path must be on storage that every executor can open through Arrow.
    """
    archives = spark.read.format("binaryFile").load(path).select("path")
    listing = archives.mapInPandas(_list_members, "archive string, begin long, size long")
    total = listing.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // task_bytes))
    dealt = listing.repartitionByRange(tasks, "archive", "begin").sortWithinPartitions("archive", "begin")
    return dealt.select("archive", "begin").mapInPandas(_read_members, MEMBER_SCHEMA)
