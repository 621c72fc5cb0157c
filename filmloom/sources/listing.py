"""Distributed file listing for folders of any size, and batching of the listed files.

Each task lists its assigned folders, traverses their subfolders until a time limit, and returns the
unvisited ones. These are repartitioned across all cores in the next pass, so a small tree uses one
task and a large one uses the whole cluster. Executors access the folder through the operating
system or pyarrow. File systems that only Hadoop can open are listed on the driver, page by page.
"""

import os
import re
import sys
import time
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, isnull, least, lit

from filmloom.filesystem import Location
from filmloom.operators.layout import range_partition_by
from filmloom.operators.reshape import union_all
from filmloom.operators.running import with_running_aggregates
from filmloom.workspace import scratch_folder, stage

# Pickle this module by value so that executors do not need filmloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_PAGE = 10_000

# (path, size in bytes). The size is None for a folder.
_Entry = tuple[str, int | None]
_LISTING_SCHEMA = "path string, n_bytes bigint"
_URI_UNSAFE_CHARS = re.compile(r"[\x00-\x20\"#%<>?\[\\\]^`{|}\x7f-\x9f\s]")


def list_files(
    spark: SparkSession, path: str, seconds_per_task: float = 2.0
) -> DataFrame:
    """Recursively list files, returning ``path`` (encoded as in Spark's scans) and ``n_bytes``.

    The listing is materialized eagerly. Hidden and temporary entries are excluded: names starting
    with a dot, folders starting with an underscore, success markers and incomplete copies.
    """
    roots = Location(spark, path).matches()
    folders = [root for root, n_bytes in roots if n_bytes is None]
    if len(roots) != 1 or not folders or not _is_listable_by_executors(folders[0]):
        return _materialize_listing(spark, _walk_with_hadoop(spark, roots))

    def list_partition(batches):
        paths = (folder for batch in batches for folder in batch["path"].to_pylist())
        return _paginate_entries(
            _walk_until_deadline(paths, time.monotonic() + seconds_per_task)
        )

    pending = spark.range(0, 1, 1, 1).select(lit(folders[0]).alias("path"))
    file_dfs = []
    while True:
        unvisited = Observation()
        entries = pending.mapInArrow(list_partition, _LISTING_SCHEMA)
        entries = stage(
            entries.observe(unvisited, count_if(isnull("n_bytes")).alias("n"))
        )
        file_dfs.append(entries.filter("n_bytes IS NOT NULL"))
        if not unvisited.get["n"]:
            return union_all(*file_dfs)
        n_tasks = min(unvisited.get["n"], spark.sparkContext.defaultParallelism)
        pending = entries.filter("n_bytes IS NULL").repartition(n_tasks, "path")


def batch_files(files: DataFrame, max_files: int, max_bytes: int) -> Iterator[pa.Table]:
    """Group files (file_no, file_name, n_bytes) into ordered batches, collected one at a time.

    Each batch has at most ``max_files`` files and, excluding its last file, is under ``max_bytes``.
    """
    head = files.limit(max_files + 1).toArrow()
    if (
        len(head) <= max_files
        and pc.sum(head["n_bytes"], min_count=0).as_py() <= max_bytes
    ):
        yield from filter(len, [head])
        return

    # A minimum weight of ceil(max_bytes / max_files) lets one running sum enforce both limits.
    weight = greatest("n_bytes", lit(-(-max_bytes // max_files)))
    weighted = files.withColumn("weight", least(weight, lit(max_bytes)))
    cumulative = with_running_aggregates(
        weighted, [], ["file_no", "file_name"], sums=["weight"]
    )
    batch_no = expr(f"weight_before DIV {max_bytes:d}").alias("batch_no")
    batched = stage(
        range_partition_by("batch_no", cumulative.select(*files.columns, batch_no))
    )
    for batch_index in range(batched.agg(F.max("batch_no")).first()[0] + 1):
        yield batched.filter(col("batch_no") == batch_index).drop("batch_no").toArrow()


def as_scan_path(listed_path: str) -> str:
    """Decode a listed path and escape glob characters so that a reader opens only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(listed_path))


def _encode_path(path: str) -> str:
    return _URI_UNSAFE_CHARS.sub(lambda match: quote(match[0]), path)


def _filter_visible_entries(entries: Iterable[_Entry]) -> Iterator[_Entry]:
    for path, n_bytes in entries:
        name = path.rpartition("/")[2]
        is_internal = name.startswith("_") if n_bytes is None else name == "_SUCCESS"
        if not (is_internal or name.startswith(".") or name.endswith("._COPYING_")):
            yield path, n_bytes


def _walk_until_deadline(folders: Iterable[str], deadline: float) -> Iterator[_Entry]:
    """Yield each folder's files, recursing until the deadline, plus any unvisited subfolders."""
    for root in folders:
        pending = deque([root])
        while pending and (pending[0] == root or time.monotonic() < deadline):
            for path, n_bytes in _filter_visible_entries(
                _list_children(pending.popleft())
            ):
                if n_bytes is not None:
                    yield _encode_path(path), n_bytes
                elif len(pending) < ENTRIES_PER_PAGE:
                    pending.append(path)
                else:
                    yield path, None
        yield from ((path, None) for path in pending)


def _list_children(folder: str) -> Iterator[_Entry]:
    parent = folder.rstrip("/")
    if folder.startswith("file:"):
        with os.scandir(folder.removeprefix("file:")) as children:
            for child in children:
                if child.is_dir() or child.is_file():
                    yield f"{parent}/{child.name}", (
                        None if child.is_dir() else child.stat().st_size
                    )
    else:
        filesystem, fs_path = _in_pyarrow(folder)
        for child in filesystem.get_file_info(fs.FileSelector(fs_path)):
            yield f"{parent}/{child.base_name}", child.size if child.is_file else None


def _in_pyarrow(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", _encode_path(folder)))


def _is_listable_by_executors(folder: str) -> bool:
    """Return False if pyarrow lacks support for the scheme, its client library or credentials."""
    try:
        filesystem, fs_path = _in_pyarrow(folder)
        return filesystem.get_file_info(fs_path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _walk_with_hadoop(
    spark: SparkSession, entries: Iterable[_Entry]
) -> Iterator[_Entry]:
    for path, n_bytes in entries:
        if n_bytes is None:
            yield from _walk_with_hadoop(
                spark, _filter_visible_entries(Location(spark, path).children())
            )
        else:
            yield from _filter_visible_entries([(_encode_path(path), n_bytes)])


def _paginate_entries(entries: Iterator[_Entry]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(entries, ENTRIES_PER_PAGE)):
        paths, sizes = zip(*page)
        yield pa.record_batch(
            {"path": pa.array(paths), "n_bytes": pa.array(sizes, pa.int64())}
        )


def _materialize_listing(spark: SparkSession, entries: Iterator[_Entry]) -> DataFrame:
    """Build a DataFrame of entries, keeping the first page in memory and spilling the rest."""
    pages = (
        spark.createDataFrame(pa.table(page)) for page in _paginate_entries(entries)
    )
    first, folder = next(pages, None), None
    if first is None:
        return spark.createDataFrame([], _LISTING_SCHEMA).limit(0)
    for page in pages:
        folder = folder or scratch_folder(spark, "listing")
        page.coalesce(1).write.mode("append").parquet(folder)
    return (
        first.union(spark.read.schema(_LISTING_SCHEMA).parquet(folder))
        if folder
        else first
    )
