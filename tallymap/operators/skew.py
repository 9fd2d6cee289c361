"""Skew handling for data concentrated in a single key or file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from tallymap.functions.columns import quoted
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize

SALT = "_salt"
ROWS_PER_PART = 100_000
MAX_BROADCAST_BYTES = 32 << 20

_SAMPLED_ROWS_PER_PART = 40
_MAX_IN_MEMORY_HOT_KEYS = 1_000
_HOT_KEY_BYTES = 32


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets for each hot key of a table. All other keys have one bucket.

    ``parts`` has one row per hot key, with no limit on their number, or is None if there are none.
    """

    keys: Sequence[str]
    key_hash: str
    parts: DataFrame | None
    salt: str = SALT

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART
    ) -> SaltingPlan:
        """Detect hot keys from a sample of the key columns.

        Sampling affects only how rows are partitioned, never which rows are used.
        """
        key_hash = key_hash_sql(rows, keys)
        samples_per_bucket = min(_SAMPLED_ROWS_PER_PART, rows_per_part)
        hot_keys_df = (
            rows.select(*keys)
            .sample(samples_per_bucket / rows_per_part, seed=0)
            .groupBy(expr(key_hash).alias("_hot_key"))
            .agg(expr(f"int(count(*) div {samples_per_bucket}) AS _n_parts"))
            .filter("_n_parts > 1")
        )
        hot_keys = hot_keys_df.take(_MAX_IN_MEMORY_HOT_KEYS)
        if len(hot_keys) < _MAX_IN_MEMORY_HOT_KEYS:
            local_df = (
                create_small_dataframe(
                    rows.sparkSession, hot_keys, hot_keys_df.schema.toDDL()
                )
                if hot_keys
                else None
            )
            return cls(keys, key_hash, local_df and broadcast(local_df))
        materialized_df = materialize(hot_keys_df, "hot-keys")
        can_broadcast = materialized_df.count() * _HOT_KEY_BYTES <= MAX_BROADCAST_BYTES
        return cls(
            keys,
            key_hash,
            broadcast(materialized_df) if can_broadcast else materialized_df,
        )

    @property
    def salted_keys(self) -> list[str]:
        """The columns to join or partition by. Includes the salt only if there are hot keys."""
        return [*self.keys, self.salt] if self.parts else list(self.keys)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str,
        spread_by: Sequence[str],
        hashed: bool = False,
    ) -> DataFrame:
        """Join on the keys, distributing each hot key's rows across its salt buckets.

        Use ``hashed`` when ``other`` has one row per key. It selects a shuffle hash join, so
        ``other`` is never broadcast and ``rows`` does not need to be sorted.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A salted {how} join would repeat unmatched rows of the other side"
            )
        replicated_df = (
            self.replicate(other).hint("shuffle_hash")
            if hashed
            else self.replicate(other)
        )
        return (
            self.split(rows, spread_by)
            .join(replicated_df, self.salted_keys, how)
            .drop(self.salt)
        )

    def split(self, rows: DataFrame, spread_by: Sequence[str] = ()) -> DataFrame:
        """Assign each row to one of its key's salt buckets, deterministically across task retries.

        The salt is derived from ``spread_by``, or by default from all non-nested columns.
        """
        if not self.parts:
            return rows
        atomic_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = xxhash64(
            spark_partition_id(), *map(quoted, spread_by or atomic_columns)
        )
        salt = pmod(row_hash, coalesce("_n_parts", lit(1))).cast("int")
        return self._with_salt(rows, salt)

    def split_by(self, rows: DataFrame, column: str) -> DataFrame:
        """Like :meth:`split`, but rows with the same key and ``column`` value share a bucket."""
        if not self.parts:
            return rows
        salt = pmod(xxhash64(quoted(column)), coalesce("_n_parts", lit(1))).cast("int")
        return self._with_salt(rows, salt)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        if not self.parts:
            return rows
        return self._with_salt(
            rows, expr("explode(sequence(0, coalesce(_n_parts, 1) - 1))")
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._with_parts(rows, "left_semi") if self.parts else rows.limit(0)

    def other_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._with_parts(rows, "left_anti") if self.parts else rows

    def with_hot_flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether the row has a hot key."""
        if not self.parts:
            return rows.withColumn(name, lit(False))
        flagged_df = self._with_parts(rows, "left").withColumn(
            name, isnotnull("_n_parts")
        )
        return flagged_df.drop(*self.parts.columns)

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            self._with_parts(rows, "left")
            .withColumn(self.salt, salt)
            .drop(*self.parts.columns)
        )

    def _with_parts(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.parts, expr(f"{self.key_hash} = _hot_key"), how)


def key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a key hash that stays the same in tables with wider key types."""
    types = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {types[key]})' for key in keys)})"


def fits_broadcast(table: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a materialized table's total ``row_bytes`` is within the broadcast limit."""
    return (
        table.agg(zeroifnull(F.sum(lit(row_bytes)))).first()[0] <= MAX_BROADCAST_BYTES
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of a table that grows with the data.

    Spark estimates a materialized table by its compressed size, and could otherwise load millions
    of rows into driver memory to broadcast them.
    """
    return table.hint("merge")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    rows_per_part: int = ROWS_PER_PART,
    hashed: bool = False,
) -> DataFrame:
    """Compute ``rows.join(other, keys, how)``, salting the hot keys of ``rows``.

    ``spread_by`` names columns of ``rows`` that vary within a key. Detecting hot keys takes an
    extra scan of the key columns, so pass a materialized table rather than an expensive plan.
    """
    return SaltingPlan.measure(rows, keys, rows_per_part).join(
        rows, other, how, spread_by, hashed
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Join a materialized ``table`` using a broadcast join if it is small, or else a salted join.

    Its size is measured first, as the sum of ``row_bytes`` over its rows.
    """
    if fits_broadcast(table, row_bytes):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, spread_by=spread_by)


def two_sided_salted_join(
    left: DataFrame,
    left_salting: SaltingPlan,
    right: DataFrame,
    right_salting: SaltingPlan,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner join tables that may both have hot keys, pairing all left and right buckets per key."""
    right_salting = replace(right_salting, salt=f"{SALT}_right")
    combined_salting = replace(left_salting, keys=right_salting.salted_keys)
    join_inputs = right_salting.replicate(left), right_salting.split(right)
    return combined_salting.join(*join_inputs, "inner", spread_by).drop(
        right_salting.salt
    )


def choose_partition_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return a partition count that fits ``rows_per_task``, using all cores unless data is small."""
    n_rows = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(n_rows // rows_per_task + 1, min(cores, n_rows * cores // rows_per_task))


def ensure_parallelism(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has too few splits for expensive downstream work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores, *key)
    )
