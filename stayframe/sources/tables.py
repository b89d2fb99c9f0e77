"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes the old files before the new ones are complete, and plain Parquet has
no ``MERGE``. Each write therefore goes to a new folder and is committed by a numbered manifest
listing the folders that make up the table. An interrupted write is never committed or read.
"""

import bisect
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc_nulls_last, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stayframe.operators.bitmaps import (
    POSITION_COLUMNS,
    apply_bloom_filter,
    with_position,
    exclude_positions,
)
from stayframe.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
    build_key_filter,
)
from stayframe.operators.ranges import (
    repartition_by_sampled_range,
    build_slice_predicates,
)
from stayframe.operators.ranking import deduplicate_by_key
from stayframe.sources.files import Folder
from stayframe.workspace import releasing_shuffles

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PENDING_SHARE = 0.2
_MERGE_COLUMNS = (
    StructField("_version", LongType()),
    StructField("_deleted", BooleanType()),
)

# In a large file, rare names overflow Parquet's default 1 MB dictionary. It then falls back to
# plain encoding, even for common values.
_WIDE_ROW_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 16 << 20}

Unpack = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Merges preserve the ``labels`` set by the last full write."""

    number: int
    schema: dict
    folders: list[str]
    merges: list[str]
    merged_rows: int | None = None
    partition_by: str | None = None
    labels: dict = field(default_factory=dict)

    def columns(self, *extra_fields: StructField) -> StructType:
        return StructType([*StructType.fromJson(self.schema), *extra_fields])

    def partitions(self) -> dict[str | None, str]:
        """Map each partition value to its folder."""
        return {parse_partition_value(folder): folder for folder in self.folders}


class StoredTable:
    """A versioned table at ``path`` that supports a single writer and concurrent readers.

    ``key`` identifies a row in :meth:`merge`. Files cover disjoint, sorted ranges of
    ``cluster_by``, which enables data skipping on those columns. Versions for which the ``counts``
    predicate is false are ignored. Files are never deleted: :meth:`unused_folders` lists what a
    retention job may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        partition_by: str | None = None,
        max_pending_merges: int = 16,
        counts: Callable[[TableVersion], bool] = bool,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = list(key)
        self.cluster_by = list(cluster_by)
        self.partition_by = partition_by
        self.max_pending_merges = max_pending_merges
        self._counts = counts

    def version(self) -> int:
        """Return the number of commits. Binary search stays fast after years of micro-batches."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_version_file(number))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return (
            bisect.bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing)
            - 1
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.folder.exists(_version_file(1))

    def at(self, number: int) -> TableVersion:
        """Return the version with the given number."""
        return TableVersion(**self.folder.read_json(_version_file(number)))

    def current(self) -> TableVersion:
        """Return the latest version that satisfies the ``counts`` predicate."""
        latest = next(
            filter(self._counts, map(self.at, range(self.version(), 0, -1))), None
        )
        if not latest:
            raise FileNotFoundError(f"no table has been written at {self.folder.root}")
        return latest

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (default: current). Later writes do not affect it."""
        version = version or self.current()
        base = self._scan(version.columns(), version.folders)
        if not version.merges:
            return base
        delta = self._scan(version.columns(*_MERGE_COLUMNS), version.merges)
        if not fits_broadcast(version.merged_rows):
            return self._overlay_in_place(with_position(base), with_position(delta))
        changed_keys = broadcast_if_small(delta.select(*self.key), version.merged_rows)
        unchanged = join_null_safe(base, changed_keys, self.key, "left_anti")
        return unchanged.unionByName(self._latest(delta))

    def matching(self, keys_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return rows matching ``keys_df`` on all or part of the key, using a pruned scan."""
        return self.look_up(build_key_filter(keys_df, keys or self.key))

    def look_up(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``key_filter(self.read())``. The filter must depend only on key columns.

        Pending merges are resolved after filtering, which avoids the large join.
        """
        current = self.current()
        if not current.merges:
            return key_filter(self.read(current))
        schema = current.columns(*_MERGE_COLUMNS)
        base, delta = (
            self._scan(schema, folders) for folders in (current.folders, current.merges)
        )
        return self._latest(key_filter(base.union(delta)))

    def replace(
        self,
        df: DataFrame,
        range_source: DataFrame | None = None,
        unpack: Unpack | None = None,
        **labels,
    ) -> None:
        """Overwrite the whole table atomically."""
        self.adopt(self.draft(df, range_source, unpack, **labels))

    def draft(
        self,
        df: DataFrame,
        range_source: DataFrame | None = None,
        unpack: Unpack | None = None,
        **labels,
    ) -> TableVersion:
        """Stage a full overwrite that can be read and validated before :meth:`adopt` commits it.

        ``range_source`` is a cheap DataFrame to sample for ``cluster_by`` range boundaries.
        ``unpack`` restores wide columns after sorting, which keeps them out of the shuffle. Given
        both, a large table is written in slices, releasing shuffle files after each one.
        """
        folders = self._write_arranged(df, range_source, unpack)
        schema = (unpack(df) if unpack else df).schema
        return TableVersion(
            0, schema.jsonValue(), folders, [], 0, self.partition_by, labels
        )

    def adopt(self, version: TableVersion, **overrides) -> None:
        """Commit ``version`` as the current version, applying the given field overrides."""
        self._commit(replace(version, number=self.version() + 1, **overrides))

    def replace_partitions_from(
        self,
        start: str,
        df: DataFrame,
        range_source: DataFrame | None = None,
        unpack: Unpack | None = None,
    ) -> None:
        """Overwrite all partitions from ``start`` onward, dropping those with no rows in ``df``."""
        self.compact()
        current = self.current()
        retained = [
            folder
            for value, folder in current.partitions().items()
            if (value or "") < start
        ]
        is_replaced = F.col(self.partition_by) >= start
        range_source = (
            None if range_source is None else range_source.filter(is_replaced)
        )
        new_folders = self._write_arranged(df.filter(is_replaced), range_source, unpack)
        self.adopt(current, folders=retained + new_folders)

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
        """Delete the keys in ``deletes``, then apply ``upserts`` by key.

        Only the changes are written, and they are merged on read. New columns are null in older
        rows. Returns the upserts read back from storage, so reusing them avoids recomputation.
        """
        if not self.exists():
            self.replace(upserts)
            return self.read()
        self.limit_merges(self.max_pending_merges - 1)
        current = self.current()

        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folder = _new_data_folder()
        changes = changes.withColumn("_version", lit(self.version() + 1).cast("long"))
        merges = [*current.merges, folder]
        with releasing_shuffles(changes.sparkSession):
            changes.write.option("compression", "zstd").parquet(
                self.folder.path(folder)
            )
            delta_count = self._scan(changes.schema, merges).count()
        written = self._scan(changes.schema, [folder])

        existing_columns = current.columns().names
        evolved_schema = current.columns(
            *[col for col in upserts.schema if col.name not in existing_columns]
        )
        self.adopt(
            current,
            schema=evolved_schema.jsonValue(),
            merges=merges,
            merged_rows=delta_count,
        )
        return written.filter("NOT _deleted").select(*upserts.columns)

    def limit_merges(self, max_merges: int) -> None:
        """Compact the pending merges if there are more than ``max_merges``.

        They are combined into one delta, or compacted into the base files if they are large.
        """
        current = self.current()
        if len(current.merges) <= max_merges:
            return
        delta_bytes, base_bytes = (
            sum(self.folder.summary(folder)["bytes"] for folder in folders)
            for folders in (current.merges, current.folders)
        )
        if delta_bytes > _MAX_PENDING_SHARE * base_bytes:
            self.compact()
            return
        folder = _new_data_folder()
        delta = self._scan(current.columns(*_MERGE_COLUMNS), current.merges)
        deduplicate_by_key(delta, self.key, _last_change_first()).write.parquet(
            self.folder.path(folder)
        )
        self.adopt(current, merges=[folder])

    def compact(self) -> None:
        """Apply pending merges by rewriting the table, or only the affected partitions."""
        current = self.current()
        if not current.merges:
            return
        df, retained = self.read(current), []
        if self.partition_by:
            partition_col = F.col(self.partition_by).cast("string")
            delta = self._scan(current.columns(), current.merges)
            affected = {
                row[0] for row in delta.select(partition_col).distinct().collect()
            }
            retained = [
                folder
                for value, folder in current.partitions().items()
                if value not in affected
            ]
            df = df.filter(
                partition_col.isin(*affected)
                | (partition_col.isNull() & lit(None in affected))
            )
        self.adopt(
            current,
            folders=retained + self._write_arranged(df),
            merges=[],
            merged_rows=0,
        )

    def partitions(self) -> list[str]:
        """Return the non-null partition values from metadata, without scanning any data."""
        return sorted(filter(None, self.current().partitions()))

    def query(self, columns: Sequence[str]) -> str:
        """Return SQL that selects ``columns``, applying merges on read to avoid a table rewrite."""
        self.limit_merges(1)
        current = self.current()
        select_list = ", ".join(f"`{name}`" for name in columns)
        (base,) = (
            f"parquet.`{self.folder.path(folder)}`" for folder in current.folders
        )
        if not current.merges:
            return f"SELECT {select_list} FROM {base}"
        delta = f"parquet.`{self.folder.path(current.merges[0])}`"
        join_condition = " AND ".join(
            f"settled.`{name}` <=> merged.`{name}`" for name in self.key
        )
        return (
            f"SELECT {select_list} FROM {base} settled ANTI JOIN {delta} merged ON {join_condition}"
            f" UNION ALL SELECT {select_list} FROM {delta} WHERE NOT _deleted"
        )

    def unused_folders(self) -> list[str]:
        """Return the paths used only by earlier versions or uncommitted writes."""
        write_folders = [f"data/{name}" for name in self.folder.children("data")]
        unused = {
            leaf
            for folder in write_folders
            for leaf in self._partitions_in(folder) or [folder]
        }
        for version in map(self.at, range(self.current().number, self.version() + 1)):
            unused -= {*version.folders, *version.merges}
        return sorted(map(self.folder.path, unused))

    def arrange(
        self, df: DataFrame, range_source: DataFrame | None = None
    ) -> DataFrame:
        """Range-partition and sort rows for writing.

        Range partitioning splits large table partitions and spreads small ones across tasks.
        """
        columns = list(
            dict.fromkeys(filter(None, [self.partition_by, *self.cluster_by]))
        )
        if not columns:
            return df
        if range_source is None:
            return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        return repartition_by_sampled_range(
            df, range_source, columns
        ).sortWithinPartitions(*columns)

    def _write_arranged(
        self,
        df: DataFrame,
        range_source: DataFrame | None = None,
        unpack: Unpack | None = None,
    ) -> list[str]:
        folder = _new_data_folder()
        slices = [(df, range_source)]
        options = _WIDE_ROW_OPTIONS if unpack else {"compression": "zstd"}
        if unpack and range_source is not None and self.cluster_by:
            predicates = build_slice_predicates(range_source, self.cluster_by[0])
            slices = [
                (df.filter(predicate), range_source.filter(predicate))
                for predicate in predicates
            ]
        for data_slice in slices:
            sorted_df = self.arrange(*data_slice)
            writer = (unpack(sorted_df) if unpack else sorted_df).write.options(
                **options
            )
            with releasing_shuffles(df.sparkSession):
                writer.parquet(self.folder.path(folder), "append", self.partition_by)
        return self._partitions_in(folder) if self.partition_by else [folder]

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{child}"
            for child in self.folder.children(folder)
            if "=" in child
        ]

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path("data")
        )
        return reader.parquet(*map(self.folder.path, folders)).select(*schema.names)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = deduplicate_by_key(df, self.key, _last_change_first())
        return latest.filter("_deleted IS NOT TRUE").drop("_version", "_deleted")

    def _overlay_in_place(self, base: DataFrame, delta: DataFrame) -> DataFrame:
        """Find stale rows by shuffling only keys, then exclude them by position during the scan."""
        changed_keys = delta.select(*self.key)
        delta_count = delta.count()
        candidates = apply_bloom_filter(
            base.select(*self.key, *POSITION_COLUMNS), changed_keys, delta_count
        )
        changes = delta.select(*candidates.columns, "_version", "_deleted")
        key_window = Window.partitionBy(*self.key).orderBy(
            *_last_change_first(), *POSITION_COLUMNS
        )
        running_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranked = changes.unionByName(candidates, allowMissingColumns=True).withColumns(
            {
                "_place": row_number().over(key_window),
                "_changes": count("_version").over(running_window),
            }
        )
        # Base rows with duplicate keys are all kept unless a merge changes that key.
        stale_positions = ranked.filter(
            "_changes > 0 AND (_place > 1 OR _deleted)"
        ).select(*POSITION_COLUMNS)
        combined = base.union(delta.select(*base.columns))
        return exclude_positions(combined, stale_positions, base.count() + delta_count)

    def _commit(self, version: TableVersion) -> None:
        self.folder.create_json(_version_file(version.number), asdict(version))


def _last_change_first() -> list[Column]:
    return [desc_nulls_last("_version"), asc("_deleted")]


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _new_data_folder() -> str:
    return f"data/write_id={uuid.uuid4()}"


def parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value
