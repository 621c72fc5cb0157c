"""Write ordered lines to a single file, for consumers that cannot read a folder of part files.

Each task sorts and formats its own range partition. On a mounted file system, tasks also copy the
part files into the output in parallel, at offsets computed from the preceding parts' sizes. Other
file systems allow only one writer per file, so the parts are concatenated there as raw bytes.
"""

import re
import shutil
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filmloom.filesystem import Location
from filmloom.workspace import scratch_folder, scratch_scope

_PART_NAME = re.compile(r"/part-(\d+)-[^/]*-c(\d+)\.txt$")


def write_single_file(
    lines: DataFrame, path: str, head: str = "", tail: str = "", line_end: str = "\n"
) -> None:
    """Atomically write ``head``, ``lines`` (one sorted text column) and ``tail`` to a new file."""
    spark = lines.sparkSession
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(path)
    with scratch_scope(spark):
        folder = scratch_folder(spark, "parts")
        lines.write.text(folder, compression="none", lineSep=line_end)
        files = (
            (_PART_NAME.search(part[0]), part)
            for part in Location(spark, folder).children()
        )
        indexed_parts = [
            (tuple(map(int, match.groups())), part) for match, part in files if match
        ]
        parts = [part for _, part in sorted(indexed_parts)]

        temp = target.draft()
        if temp.mounted_path and Location(spark, folder).mounted_path:
            _copy_parts_at_offsets(
                spark, temp.mounted_path, head.encode(), parts, tail.encode()
            )
        else:
            temp.write(
                head.encode(),
                *(Location(spark, part) for part, _ in parts),
                tail.encode()
            )
        target.publish(temp)


def _copy_parts_at_offsets(
    spark: SparkSession,
    path: str,
    head: bytes,
    parts: list[tuple[str, int]],
    tail: bytes,
) -> None:
    """Copy part files into the output in parallel. Fixed offsets make task retries idempotent."""
    *offsets, tail_offset = accumulate(
        (n_bytes for _, n_bytes in parts), initial=len(head)
    )
    with open(path, "xb") as output:
        output.write(head)
        output.seek(tail_offset)
        output.write(tail)

    def copy_parts(batches):
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["file"], "rb") as source, open(path, "r+b") as output:
                    output.seek(part["offset"])
                    shutil.copyfileobj(source, output)
            yield batch

    part_paths = pa.array(
        [part.removeprefix("file:") for part, _ in parts], pa.string()
    )
    part_offsets = pa.table(
        {"file": part_paths, "offset": pa.array(offsets, pa.int64())}
    )
    parts_df = spark.createDataFrame(part_offsets).repartition(max(len(parts), 1))
    parts_df.mapInArrow(copy_parts, parts_df.schema).write.format("noop").mode(
        "overwrite"
    ).save()
