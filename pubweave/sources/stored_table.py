"""A keyed, merge-on-read Parquet table that supports upserts and deletes without full rewrites."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pubweave.functions.text import any_of
from pubweave.operators.dedup import keep_first, keep_first_in_place
from pubweave.operators.joins import lookup_join, split_by_bloom_filter
from pubweave.sources.tables import create_empty_df
from pubweave.workspace import join_path, list_paths

# Folder kinds: one version's changes, all changes since the base, or a full new base snapshot.
_CHANGES = "changes"
_ROLLUP = "rollup"
_SNAPSHOT = "snapshot"

_SNAPSHOT_RATIO = 0.25

# Part of the on-disk layout. Spark lists up to 32 folders without launching a listing job.
_NUM_BUCKETS = 32
_HASH_BITS = 40

# Files are sorted by hash and written in small pages, so that the Parquet page index can skip
# nearly all of a file. A column's dictionary page is always read, so it is kept small too.
_PAGE_SKIPPING_OPTIONS = {
    "parquet.page.row.count.limit": "64",
    "parquet.dictionary.page.size": "32768",
}

# Spark pushes an IN list down to Parquet as individual values only up to this size, as a predicate
# chain of that depth. These settings enable page skipping for lookups but do not affect results.
_MAX_IN_FILTER_SIZE = 256
LOOKUP_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_IN_FILTER_SIZE)
}

VersionFolders = dict[str, dict[int, str]]


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as a folder of versioned change sets.

    Each version is a new folder of only the changed rows, committed once Spark writes its
    ``_SUCCESS`` marker. Partial writes are never visible, earlier versions stay readable, and no
    files are deleted. When a read would need over ``compact_after`` folders, the changes are
    compacted into one. The full table is rewritten only once they reach a quarter of the base.

    Attributes:
        key: The primary key columns. They must not be null.
        partition_by: The partition columns of each version.
        bucket_by: A column, immutable for each key, whose hash is used to bucket and sort each
            version, so that :meth:`find` reads only the pages that can contain its values.
        max_lookups: Above this many values, :meth:`find` scans instead of pushing down hashes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    compact_after: int = 16
    bucket_by: str | None = None
    max_lookups: int = 4_096

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._folders()[_CHANGES])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of version ``as_of``."""
        return self._all_current(_get_active_folders(self._folders(as_of)))

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the ``bucket_by`` column.

        With ``LOOKUP_SETTINGS``, this reads about one page per value for each column used.
        """
        keys_df = lookup_df.select(self.bucket_by).dropna().distinct()
        return lookup_join(
            self.find_at_least(lookup_df), keys_df, [self.bucket_by], "left_semi"
        )

    def find_at_least(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of :meth:`find` using one fewer shuffle.

        The result may include all rows for some false-positive values. The rest of the table is
        filtered out at the scan, regardless of the number of lookup values.
        """
        folders = _get_active_folders(self._folders())
        hashes_df = lookup_df.select(self.bucket_by).dropna().select(self._hash())
        hashes = (
            [row[0] for row in hashes_df.distinct().take(self.max_lookups + 1)]
            if folders
            else []
        )
        if not hashes:
            return create_empty_df(self.spark, self.schema)
        if len(hashes) > self.max_lookups:
            return self._current(
                folders,
                lambda df: split_by_bloom_filter(df, self._hash(), hashes_df)[0],
            )
        return self._current(folders, lambda df: df.filter(_build_hash_filter(hashes)))

    def commit(
        self,
        version: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        payload_df: DataFrame | None = None,
    ) -> bool:
        """Commit changes as ``version``, or return False without writing if it already exists.

        With ``bucket_by``, deletes must include that column, and the wide columns of upserts may
        be supplied in ``payload_df``. Each upsert is matched to a payload row on all shared
        columns. Matching reuses the shuffle that sorts the version, so the wide columns are
        shuffled only once.
        """
        folders = self._folders()
        versions = sorted(folders[_CHANGES])
        if version in versions:
            return False
        if version < max(versions, default=0):
            raise ValueError(
                f"Version {version} is out of order: {self.path} has {versions}"
            )
        upsert_cols = self.schema.names if payload_df is None else upserts.columns
        changes_df = upserts.select(*upsert_cols, F.lit(False).alias("_deleted"))
        if deletes is not None:
            delete_cols = filter(None, [*self.key, self.bucket_by])
            tombstones_df = deletes.select(*delete_cols, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folders[_CHANGES][version] = self._write(
            changes_df, version, _CHANGES, payload_df
        )
        self._compact(version, _get_active_folders(folders))
        return True

    def _compact(self, version: int, folders: list[str]) -> None:
        if len(folders) <= self.compact_after:
            return
        changes_df = self._scan(folders[1:])
        base_count = self._scan(folders[:1]).count()
        change_count = changes_df.count()
        if change_count < _SNAPSHOT_RATIO * base_count:
            self._write(self._newest(changes_df), version, _ROLLUP)
        else:
            snapshot_df = self._all_current(folders).withColumn(
                "_deleted", F.lit(False)
            )
            self._write(snapshot_df, version, _SNAPSHOT)

    def _all_current(self, folders: list[str]) -> DataFrame:
        """Read the full table, shuffling only rows whose key may have multiple versions."""
        if not folders[1:]:
            return self._current(folders)
        changes_df = self._scan(folders[1:])
        key_hash = F.xxhash64(*self.key)
        candidates_df, unchanged_df = split_by_bloom_filter(
            self._scan(folders[:1]), key_hash, changes_df.select(key_hash)
        )
        unmatched_df = candidates_df.join(
            changes_df.select(*self.key), list(self.key), "left_anti"
        )
        df = unchanged_df.unionByName(unmatched_df).unionByName(
            self._newest(changes_df, keep_first_in_place)
        )
        return df.filter(~F.col("_deleted")).select(*self.schema.names)

    def _current(
        self,
        folders: list[str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = filter_fn(self._scan(folders[:1]))
        if folders[1:]:
            # Deduplicate only the changes. The large base is anti-joined on their keys.
            changes_df = filter_fn(self._scan(folders[1:]))
            unchanged_df = df.join(
                changes_df.select(*self.key), list(self.key), "left_anti"
            )
            df = unchanged_df.unionByName(self._newest(changes_df))
        return df.filter(~F.col("_deleted")).select(*self.schema.names)

    def _folders(self, as_of: int | None = None) -> VersionFolders:
        """Return the committed folders by kind and version."""
        committed: VersionFolders = {_CHANGES: {}, _ROLLUP: {}, _SNAPSHOT: {}}
        for marker in list_paths(self.spark, self.path, "[0-9]*-*-*/_SUCCESS"):
            folder = marker.removesuffix("/_SUCCESS")
            version, kind, _ = folder.rpartition("/")[2].split("-")
            if as_of is None or int(version) <= as_of:
                committed[kind][int(version)] = folder
        return committed

    def _hash(self) -> Column:
        """Hash ``bucket_by``, prefixed by bucket so page ranges never overlap across buckets."""
        bucket = F.pmod(F.hash(self.bucket_by), _NUM_BUCKETS).cast("long")
        return F.shiftleft(bucket, _HASH_BITS) + F.pmod(
            F.xxhash64(self.bucket_by), 1 << _HASH_BITS
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        payload_df: DataFrame | None = None,
    ) -> str:
        folder = join_path(self.path, f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}")
        columns = [*self.schema.names, "_deleted"]
        partition_cols = self.partition_by
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.bucket_by:
            columns = [*columns, "_hash", "_hash_bucket"]
            partition_cols = ("_hash_bucket", *partition_cols)
            options |= _PAGE_SKIPPING_OPTIONS
            if payload_df is None:
                df = self._with_hash(df).orderBy(*partition_cols, "_hash")
            else:
                df = self._complete(df, payload_df).sortWithinPartitions(
                    *partition_cols, "_hash"
                )
        df.select(*columns).write.options(**options).partitionBy(
            *partition_cols
        ).parquet(folder)
        return folder

    def _with_hash(self, df: DataFrame) -> DataFrame:
        hash_col = self._hash()
        return df.withColumns(
            {"_hash": hash_col, "_hash_bucket": F.shiftright(hash_col, _HASH_BITS)}
        )

    def _complete(self, changes_df: DataFrame, payload_df: DataFrame) -> DataFrame:
        """Attach payload columns to the changes and range-partition the result by hash.

        Each upsert sorts immediately before its payload row, so ``lag`` can pair them.
        """
        payload_df = payload_df.withColumn("_deleted", F.lit(False))
        shared_cols = [
            name for name in changes_df.columns if name in payload_df.columns
        ]
        change_only_cols = [
            name for name in changes_df.columns if name not in shared_cols
        ]
        packed_df = changes_df.select(
            *shared_cols, F.struct(*change_only_cols).alias("_own")
        )
        match_keys = ["_hash_bucket", "_hash", *shared_cols]
        is_payload = F.isnull("_own")
        return (
            self._with_hash(payload_df.unionByName(packed_df, allowMissingColumns=True))
            .repartitionByRange(*match_keys)
            .withColumn(
                "_set",
                F.lag("_own").over(Window.partitionBy(*match_keys).orderBy(is_payload)),
            )
            .filter(F.col("_deleted") | (is_payload & F.isnotnull("_set")))
            .withColumns({name: F.col("_set")[name] for name in change_only_cols})
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read and union the folders, adding an ``_age`` column that is lowest for the last one."""
        metadata_schema = StructType.fromDDL(
            "_deleted boolean, _hash long, _hash_bucket int"
        )
        storage_schema = StructType([*self.schema, *metadata_schema])
        dfs = (
            self.spark.read.schema(storage_schema)
            .parquet(folder)
            .withColumn("_age", F.lit(-index))
            for index, folder in enumerate(folders)
        )
        return reduce(lambda acc, df: acc.unionByName(df), dfs)

    def _newest(
        self, changes_df: DataFrame, dedup_fn: Callable = keep_first
    ) -> DataFrame:
        return dedup_fn(changes_df, self.key, ["_age", "_deleted"])


def _build_hash_filter(hashes: list[int]) -> Column:
    """Build a predicate for partition pruning and page skipping.

    Files written without ``_hash`` are filtered by bucket only.
    """
    chunks = (
        hashes[i : i + _MAX_IN_FILTER_SIZE]
        for i in range(0, len(hashes), _MAX_IN_FILTER_SIZE)
    )
    in_hashes = any_of(
        F.expr(f"_hash IN ({', '.join(map(str, chunk))})") for chunk in chunks
    )
    in_bucket = F.col("_hash_bucket").isin({value >> _HASH_BITS for value in hashes})
    return in_bucket & (in_hashes | F.isnull("_hash"))


def _get_active_folders(folders: VersionFolders) -> list[str]:
    """Return the folders to read, in order: the base, any newer rollup, then later changes."""
    covered_version, active = -1, []
    if folders[_SNAPSHOT]:
        covered_version = max(folders[_SNAPSHOT])
        active.append(folders[_SNAPSHOT][covered_version])
    elif folders[_CHANGES]:
        covered_version = min(folders[_CHANGES])
        active.append(folders[_CHANGES][covered_version])
    if max(folders[_ROLLUP], default=-1) > covered_version:
        covered_version = max(folders[_ROLLUP])
        active.append(folders[_ROLLUP][covered_version])
    later_versions = sorted(
        version for version in folders[_CHANGES] if version > covered_version
    )
    return active + [folders[_CHANGES][version] for version in later_versions]
