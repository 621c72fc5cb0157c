"""Parquet tables in a directory, updated through atomic commits.

Spark writes every change to a new subdirectory. A small numbered JSON manifest in ``_commits`` then
commits it by listing the subdirectories that make up each table. A job that fails before the
manifest is written has no visible effect, and no file is ever overwritten or deleted.

A merge writes only the changed rows, as a delta layer that supersedes the same keys in older
layers. Writing rows with ``range_partition_by`` lets Spark skip most files on key lookups.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, desc, inline, lit

from filmloom.filesystem import Location
from filmloom.operators.dedup import keep_first
from filmloom.operators.layout import build_pushdown_filter
from filmloom.operators.reshape import union_all
from filmloom.operators.skew import anti_join, estimate_input_bytes, lookup_join
from filmloom.schemas import SchemaError, quoted
from filmloom.sinks.loading import (
    LoadReport,
    NoSuchTableError,
    TableExistsError,
    timed_load,
)
from filmloom.sinks.progress import ProgressTracker, ProgressCallback
from filmloom.workspace import side_by_side

MAX_LAYERS = 8
MAX_FOLDERS = 16

_SUBFOLDER = re.compile(r"\d{12}-[0-9a-f]{32}")


@dataclass
class _Layer:
    """Data subdirectories, plus the subdirectory of keys to exclude from older layers."""

    folders: list[str] = field(default_factory=list)
    hides: str | None = None


@dataclass
class _TableMetadata:
    types: dict[str, str]
    keys: list[str] = field(default_factory=list)
    layers: list[_Layer] = field(default_factory=lambda: [_Layer()])
    ranking: list[str] = field(default_factory=list)
    keys_repeat: bool = False


class Snapshot:
    """A view of the tables as of a single commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._commit_no = self._last_commit_no()
        manifest = {"tables": {}, "batches": {}}
        if self._commit_no:
            manifest = json.loads(self._commit_file(self._commit_no).read_text())
        self._batches: dict[str, int] = manifest["batches"]
        self._tables = {
            name: _TableMetadata(
                **table | {"layers": [_Layer(**layer) for layer in table["layers"]]}
            )
            for name, table in manifest["tables"].items()
        }

    def has_table(self, name: str) -> bool:
        return name in self._tables

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Return whether this micro-batch of the stream has already been applied."""
        return batch_id <= self._batches.get(stream, -1)

    def read(self, name: str) -> DataFrame:
        """Read a table. Later commits do not affect the returned DataFrame."""
        if not self.has_table(name):
            raise NoSuchTableError(f"no table {name} in {self._root}")
        return self._visible_rows(name, self._tables[name].layers)

    def look_up(self, name: str, keys: DataFrame) -> DataFrame:
        """Return rows matching ``keys``, a single-column DataFrame that is read more than once."""
        [key] = keys.columns
        candidates_df = self.read(name).filter(build_pushdown_filter(keys))
        return lookup_join(
            candidates_df, keys.distinct(), key, "left_semi", spread_by=["*"]
        )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted subdirectories for a retention job to delete."""
        unused = []
        for name in Location(self._spark, self._root).child_names():
            layers = self._tables[name].layers if self.has_table(name) else []
            used = {
                folder for layer in layers for folder in (*layer.folders, layer.hides)
            }
            children = Location(self._spark, f"{self._root}/{name}").child_names()
            data_folders = [
                folder for folder in children if _SUBFOLDER.fullmatch(folder)
            ]
            unused += [
                f"{self._root}/{name}/{folder}"
                for folder in data_folders
                if folder not in used
            ]
        return unused

    def _commit_file(self, commit_no: int) -> Location:
        return Location(self._spark, f"{self._root}/_commits/{commit_no:012d}.json")

    def _last_commit_no(self) -> int:
        """Find the latest commit. Numbers have no gaps, so exponential search avoids a listing."""
        last, step = 0, 1
        while step:
            if self._commit_file(last + step).exists():
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = ", ".join(
            f"{quoted(c)} {dtype}" for c, dtype in self._tables[name].types.items()
        )
        paths = [f"{self._root}/{name}/{folder}" for folder in folders]
        return self._spark.read.schema(schema).parquet(*paths)

    def _hidden_keys(self, name: str, layers: Sequence[_Layer]) -> DataFrame:
        keys = self._tables[name].keys
        return union_all(
            *(
                self._scan(name, [layer.hides]).select(
                    *keys, lit(level).alias("_level")
                )
                for level, layer in enumerate(layers)
                if layer.hides
            )
        )

    def _visible_rows(self, name: str, layers: Sequence[_Layer]) -> DataFrame:
        table = self._tables[name]
        *older_dfs, latest_df = (self._scan(name, layer.folders) for layer in layers)
        if table.ranking and len(layers[-1].folders) > 1:
            return keep_first(
                latest_df, table.keys, [desc(column) for column in table.ranking]
            )
        if not older_dfs:
            return latest_df
        combined_df = union_all(
            *(df.withColumn("_level", lit(i)) for i, df in enumerate(older_dfs))
        )
        tombstones_df = self._hidden_keys(name, layers)
        is_older = "facts._level < other._level"
        live_df = anti_join(
            combined_df,
            tombstones_df,
            table.keys,
            is_older,
            may_be_hot=table.keys_repeat,
        )
        return live_df.drop("_level").unionByName(latest_df)


class Transaction(Snapshot):
    """A set of changes committed atomically. Writes start immediately and run concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: Callable[..., Future],
        on_progress: ProgressCallback,
    ):
        super().__init__(spark, root)
        self._start = start
        self._on_progress = on_progress
        self._writes: list[tuple[str, Future]] = []

    @property
    def reports(self) -> list[LoadReport]:
        """Return one report per write, blocking until all writes finish."""
        return [future.result() for _, future in self._writes]

    def create(self, name: str, df: DataFrame) -> None:
        """Create a table, raising ``TableExistsError`` if it already exists."""
        if self.has_table(name):
            raise TableExistsError(f"table {name} exists in {self._root}")
        self.append(name, df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. Like the write methods below, this creates the table if it is missing."""
        folder = self._write(name, self._fitted(name, df))
        latest_layer = self._tables[name].layers[-1]
        if len(latest_layer.folders) >= MAX_FOLDERS:
            self._fold_folders(name, latest_layer)
        latest_layer.folders.append(folder)

    def replace(self, name: str, df: DataFrame, new_columns: bool = False) -> None:
        """Overwrite all rows. The schema must match, unless ``new_columns`` replaces it too."""
        if new_columns:
            self._tables.pop(name, None)
        folder = self._write(name, self._fitted(name, df))
        self._tables[name].layers = [_Layer([folder])]

    def clear(self, name: str) -> None:
        """Truncate the table."""
        self.replace(name, self.read(name).filter(lit(False)))

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing those with the same keys. ``df`` must be unique by ``keys``."""
        folder = self._write(name, self._fitted(name, df))
        self._add_layer(name, keys, _Layer([folder], hides=folder))

    def keep_greatest(
        self, name: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Merge rows that are unique by ``keys``, keeping the greatest per key by ``order_by``.

        The merge reads no existing rows. Deduplication is deferred until a read or compaction.
        """
        table = self._tables.setdefault(
            name, _TableMetadata(dict(df.dtypes), list(keys))
        )
        if table.keys != list(keys) or any(layer.hides for layer in table.layers):
            raise SchemaError(f"table {name} is not ranked within {list(keys)}")
        table.ranking = list(order_by)
        self.append(name, df)

    def replace_groups(
        self, name: str, keys: DataFrame, df: DataFrame, keys_repeat: bool = True
    ) -> None:
        """Delete all existing rows that match a row of ``keys``, and insert ``df``.

        ``keys_repeat`` marks the table's keys as non-unique, so reads check for hot keys first.
        """
        folder = self._write(name, self._fitted(name, df))
        self._tables[name].keys_repeat |= keys_repeat
        tombstone_folder = self._write(
            name, keys.distinct(), label=f"{name} (replaced keys)"
        )
        self._add_layer(name, keys.columns, _Layer([folder], tombstone_folder))

    def mark_batch(self, stream: str, batch_id: int) -> None:
        """Mark a stream's micro-batch as applied, in the same commit as its rows."""
        self._batches[stream] = batch_id

    def commit(self) -> None:
        """Wait for the writes and commit them. Fail if another writer has committed first."""
        manifest = {
            "commit_no": self._commit_no + 1,
            "loads": [asdict(report) for report in self.reports],
            "batches": self._batches,
            "tables": {name: asdict(table) for name, table in self._tables.items()},
        }
        self._commit_file(manifest["commit_no"]).publish_text(json.dumps(manifest))

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        for folder, future in self._writes:
            if folder in folders:
                future.result()
        return super()._scan(name, folders)

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        actual_types = dict(df.dtypes)
        expected_types = self._tables.setdefault(
            name, _TableMetadata(actual_types)
        ).types
        if actual_types != expected_types:
            mismatched = sorted(
                {column for column, _ in actual_types.items() ^ expected_types.items()}
            )
            raise SchemaError(
                f"columns do not fit table {name}: {', '.join(mismatched)}"
            )
        return df.select(*map(quoted, expected_types))

    def _write(self, name: str, df: DataFrame, label: str | None = None) -> str:
        folder = f"{self._commit_no + 1:012d}-{uuid.uuid4().hex}"

        def write_parquet(tracker: ProgressTracker) -> int:
            observation = Observation()
            observed_df = tracker.watch(df).observe(
                observation, count("*").alias("rows")
            )
            observed_df.write.parquet(f"{self._root}/{name}/{folder}")
            return observation.get["rows"]

        future = self._start(
            timed_load, label or name, write_parquet, self._on_progress
        )
        self._writes.append((folder, future))
        return folder

    def _add_layer(self, name: str, keys: Sequence[str], layer: _Layer) -> None:
        table = self._tables[name]
        if table.ranking:
            raise SchemaError(
                f"table {name} keeps the greatest rows by {table.ranking}"
            )
        if table.keys and set(table.keys) != set(keys):
            raise SchemaError(
                f"table {name} is merged by {table.keys}, not by {list(keys)}"
            )
        table.keys = list(keys)
        table.layers = [
            *(existing for existing in table.layers if existing.folders),
            layer,
        ]
        if len(table.layers) > MAX_LAYERS:
            self._fold_layers(name)

    def _fold_folders(self, name: str, layer: _Layer) -> None:
        """Compact small subdirectories, skipping any larger than all smaller ones combined."""
        sizes = {
            folder: estimate_input_bytes(self._scan(name, [folder]))
            for folder in layer.folders
        }
        by_size, n_small = sorted(sizes, key=sizes.get), 2
        for folder in by_size[n_small:]:
            n_small += sizes[folder] <= sum(map(sizes.get, by_size[:n_small]))
        compacted_df = self._visible_rows(name, [_Layer(by_size[:n_small])])
        layer.folders = [
            *by_size[n_small:],
            self._write(name, compacted_df, label=f"{name} (folded)"),
        ]

    def _fold_layers(self, name: str) -> None:
        """Compact layers to keep reads cheap. Rewrite the base only once deltas reach its size."""
        table = self._tables[name]
        base, *deltas = table.layers
        delta_df = self._visible_rows(name, deltas)
        if estimate_input_bytes(delta_df) >= estimate_input_bytes(
            self._scan(name, base.folders)
        ):
            self.replace(name, self.read(name))
        else:
            table.layers = [base]
            tombstones_df = self._hidden_keys(name, deltas).drop("_level")
            self.replace_groups(name, tombstones_df, delta_df, table.keys_repeat)


class Warehouse:
    """The tables under a root directory. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read the current table. Spark splits files, so only a Database needs ``split_by``."""
        return self.snapshot().read(name)

    def count_by(self, name: str, column: str) -> DataFrame:
        """Return the row count, ``n_rows``, for each distinct value of a column."""
        return self.read(name).groupBy(column).agg(count("*").alias("n_rows"))

    @contextmanager
    def transaction(
        self, on_progress: ProgressCallback = None
    ) -> Iterator[Transaction]:
        """Open a transaction that commits if the block and all its writes succeed."""
        with side_by_side(self.spark) as submit:
            txn = Transaction(self.spark, self.root, submit, on_progress)
            yield txn
            txn.commit()

    def load_history(self) -> DataFrame:
        """Return the row count and duration in seconds of every write in every commit."""
        loads_type = (
            "array<struct<table_name string, rows_loaded bigint, seconds double>>"
        )
        reader = self.spark.read.schema(f"commit_no bigint, loads {loads_type}")
        return reader.json(f"{self.root}/_commits/*.json").select(
            "commit_no", inline("loads")
        )
