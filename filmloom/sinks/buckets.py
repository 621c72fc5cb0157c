"""Store two tables bucketed by the same join key so that later joins need no shuffle.

The shuffle happens once, at write time. With plain bucketing, a key holding a third of the rows
would permanently skew one bucket. The tables are therefore bucketed by key and salt: a hot key's
fact rows are spread across all buckets, and its rows in the other table are replicated per salt.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if

from filmloom.filesystem import Location
from filmloom.operators.skew import (
    SALT,
    find_hot_keys,
    estimate_input_bytes,
    is_hot_key,
    salt_join_sides,
)
from filmloom.workspace import side_by_side

BYTES_PER_BUCKET = 2**28

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000
_IS_HOT_KEY = "_is_hot"


class BucketedPair:
    """Co-bucketed ``facts`` and ``table``, read from a folder ``create`` wrote in any session."""

    def __init__(self, spark: SparkSession, folder: str):
        layout = json.loads(_layout_file(spark, folder).read_text())
        self._key = layout["key"]
        self._has_hot_keys = layout["has_hot_keys"]
        self._sides = {}
        for side in layout["columns"]:
            with _temporary_external_table(spark, folder, side, layout) as name:
                self._sides[side] = spark.table(name)

    @classmethod
    def create(
        cls,
        folder: str,
        facts: DataFrame,
        table: DataFrame,
        key: str,
        *,
        spread_by: Sequence[str],
        n_buckets: int | None = None,
    ) -> "BucketedPair":
        """Write both tables to a new folder, which cannot be opened until both writes finish.

        ``spread_by`` names the columns that distinguish a hot key's fact rows for salting. By
        default there is at least one bucket per core, and enough buckets that none receives much
        more than BYTES_PER_BUCKET of input.
        """
        spark = facts.sparkSession
        if Location(spark, folder).exists():
            raise FileExistsError(folder)
        buckets_by_size = min(
            estimate_input_bytes(facts) // BYTES_PER_BUCKET, _MAX_BUCKETS
        )
        n_buckets = n_buckets or max(
            buckets_by_size, spark.sparkContext.defaultParallelism
        )
        hot_keys = find_hot_keys(facts, key)
        is_hot = is_hot_key(key, hot_keys).eqNullSafe(True)
        salted = zip(
            ("facts", "table"), salt_join_sides(facts, table, key, spread_by, hot_keys)
        )
        sides = {side: df.withColumn(_IS_HOT_KEY, is_hot) for side, df in salted}
        ddl = {side: df.schema.toNullable().toDDL() for side, df in sides.items()}
        layout = {
            "key": key,
            "n_buckets": n_buckets,
            "has_hot_keys": bool(hot_keys),
            "columns": ddl,
        }

        def write_side(side: str) -> None:
            with _temporary_external_table(spark, folder, side, layout) as name:
                # Partitions and buckets use the same hash, so each bucket becomes one file.
                sides[side].repartition(n_buckets, key, SALT).write.insertInto(name)

        with side_by_side(spark) as submit:
            for side in sides:
                submit(write_side, side)
        _layout_file(spark, folder).publish_text(json.dumps(layout))
        return cls(spark, folder)

    @property
    def facts(self) -> DataFrame:
        return self._sides["facts"].drop(SALT, _IS_HOT_KEY)

    @property
    def table(self) -> DataFrame:
        return self._sides["table"].filter(col(SALT) == 0).drop(SALT, _IS_HOT_KEY)

    def join(self, how: str = "inner") -> DataFrame:
        """Join the facts to the table with a bucketed sort-merge join. Null keys never match."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a join keeps or drops facts, so it cannot be a {how} join"
            )
        facts, table = (
            self._sides[side].drop(_IS_HOT_KEY) for side in ("facts", "table")
        )
        return facts.join(table.hint("merge"), [self._key, SALT], how).drop(SALT)

    def with_counts(self, conditions: Mapping[str, Column]) -> DataFrame:
        """Return each table row with its count of matching facts per condition, or 0 if none.

        Only the partial counts for hot keys are shuffled, one row per salt.
        """
        facts = self._sides["facts"]
        table = self._sides["table"]
        keys = [self._key, SALT]
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        is_hot = col(_IS_HOT_KEY)
        counts = facts.filter(~is_hot).groupBy(*keys).agg(*count_exprs)
        result = table.filter(~is_hot).join(counts.hint("merge"), keys, "left")
        if self._has_hot_keys:
            # Safe to broadcast: there are at most skew.MAX_HOT_KEYS rows.
            hot_counts = broadcast(
                facts.filter(is_hot).groupBy(self._key).agg(*count_exprs)
            )
            hot_rows = table.filter(is_hot & (col(SALT) == 0))
            result = result.unionByName(hot_rows.join(hot_counts, self._key, "left"))
        return result.select(*self.table.columns, *conditions).fillna(
            0, list(conditions)
        )


def _layout_file(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/layout.json")


@contextmanager
def _temporary_external_table(
    spark: SparkSession, folder: str, side: str, layout: dict
) -> Iterator[str]:
    """Temporarily register one side as a bucketed external table and yield its name.

    Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
    """
    name = f"filmloom_buckets_{uuid.uuid4().hex}"
    keys = f"`{layout['key']}`, {SALT}"
    location = f"{folder}/{side}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({layout['columns'][side]}) USING parquet"
        f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout['n_buckets']} BUCKETS"
        f" LOCATION '{location}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
