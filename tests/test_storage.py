"""Tests for feed reading, scratch directories, and stored tables."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from stayframe.frames import create_small_df
from stayframe.models.staging import staged_calendar
from stayframe.sources import catalog
from stayframe.sources.feeds import Feeds, MissingColumnsError
from stayframe.sources.files import Folder
from stayframe.sources.tables import StoredTable
from stayframe.workspace import scratch_folder
from tests.comparing import collect_sorted_rows
from tests.datasets import night


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "a table"), key=["key"], max_pending_merges=2
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_df(spark, rows, "key long, value string")


def test_feed_read_rejects_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"listing_id": [1]}), tmp_path / "amenities_changelog.parquet"
    )
    with pytest.raises(MissingColumnsError, match="change_at, amenities"):
        Feeds(spark, str(tmp_path)).read("amenities_changelog")


def test_feed_read_accepts_native_types_uppercase_names_and_extra_columns(
    spark, tmp_path
):
    row = night(1, "2022-01-01", True, 5, 99.5) | {"comment": "extra"}
    uppercase_row = {name.upper(): value for name, value in row.items()}
    pq.write_table(pa.Table.from_pylist([uppercase_row]), tmp_path / "calendar.parquet")
    staged_df = staged_calendar(Feeds(spark, str(tmp_path)).read("calendar"))
    assert collect_sorted_rows(staged_df) == [tuple(row.values())[:-1]]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_unless_local():
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master, applicationId="1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch_folder(make_stub_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"))


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("notes/one.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("notes/one.json", {"writer": 2})
    assert folder.read_json("notes/one.json") == {"writer": 1}


def test_replace_preserves_snapshot_for_existing_reader(table, pairs):
    assert not table.exists()
    table.replace(pairs((1, "old")))
    snapshot_df = table.read()
    table.replace(pairs((2, "new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.merge])
def test_failed_write_leaves_table_unchanged(spark, table, pairs, write):
    table.replace(pairs((1, "old")))
    failing_col = when(col("id") < 90, "new").otherwise(raise_error("disk gone"))
    with pytest.raises(Exception, match="disk gone"):
        write(
            table,
            spark.range(100).select(col("id").alias("key"), failing_col.alias("value")),
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_merges_are_applied_on_read_until_compaction(table, pairs):
    table.merge(pairs((None, "a"), (1, "a"), (2, "a"), (3, "a")))
    base_files = set(table.read().inputFiles())

    table.merge(
        pairs((None, "b"), (2, "b"), (4, "b")), deletes=pairs((2, None), (3, None))
    )
    table.merge(
        pairs((3, "c")).withColumn("note", lit("back")), deletes=pairs((4, None))
    )
    expected = [(None, "b", None), (1, "a", None), (2, "b", None), (3, "c", "back")]
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(table.matching(pairs((None, ""), (1, ""), (4, ""))))
        == expected[:2]
    )
    assert base_files < set(table.read().inputFiles())

    table.merge(pairs())
    assert collect_sorted_rows(table.read()) == expected
    assert base_files.isdisjoint(table.read().inputFiles())


def test_small_merges_do_not_rewrite_large_table(spark, table, pairs):
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    base_files = set(table.read().inputFiles())
    for i in range(1, 5):
        table.merge(pairs((0, f"merge {i}")), deletes=pairs((i, None)))

    merge_files = set(table.read().inputFiles()) - base_files
    assert base_files < set(table.read().inputFiles())
    assert len({path.rpartition("/")[0] for path in merge_files}) == 2
    assert collect_sorted_rows(table.read().filter("key < 5")) == [(0, "merge 4")]


def test_replace_partitions_drops_empty_partitions(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), partition_by="value")
    table.replace(pairs())
    assert table.read().isEmpty()
    table.replace(pairs((0, None), (1, "a"), (2, "b"), (3, "c")))
    table.replace_partitions_from("b", pairs((10, "a"), (20, "b"), (40, "d")))
    assert collect_sorted_rows(table.read()) == [
        (0, None),
        (1, "a"),
        (20, "b"),
        (40, "d"),
    ]
    assert table.partitions() == ["a", "b", "d"]
    unused_names = [path.rpartition("/")[2] for path in table.unused_folders()]
    assert sorted(name for name in unused_names if name.startswith("value")) == [
        "value=b",
        "value=c",
    ]


def test_clustered_files_have_disjoint_sorted_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = StoredTable(session, str(tmp_path), cluster_by=["key"])
    table.replace(session.range(1000).select(xxhash64("id").alias("key")))
    keys_per_file = [
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    keys = [key for file_keys in sorted(keys_per_file) for key in file_keys]
    assert len(keys_per_file) > 1
    assert keys == sorted(keys)


def test_publish_does_not_drop_managed_table(spark, table, pairs):
    pairs((7, "theirs")).write.saveAsTable("someone_elses")
    table.replace(pairs((1, "ours")))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.publish_table("someone_elses", table, "Pairs.", {"key": "The key."})
    assert collect_sorted_rows(spark.table("someone_elses")) == [(7, "theirs")]


def test_publish_applies_schema_changes(spark, table, pairs):
    table.replace(pairs((1, "a")))
    catalog.publish_table("pairs", table, "Pairs.", {"key": "The row's key."})
    catalog.publish_table(
        "pairs", table, "Pairs.", {"key": "The key.", "value": "The value."}
    )
    assert collect_sorted_rows(spark.table("pairs")) == [(1, "a")]


def test_publish_updates_partition_locations_without_recreating_table(
    spark, tmp_path, pairs
):
    table = StoredTable(
        spark, str(tmp_path), key=["key", "value"], partition_by="value"
    )

    def publish_and_collect() -> list[tuple]:
        catalog.publish_table(
            "parted", table, "Pairs.", {"key": "The key.", "value": "The value."}
        )
        return collect_sorted_rows(spark.table("parted"))

    table.replace(pairs((0, None), (1, "a"), (2, "b"), (3, "c")))
    assert publish_and_collect() == [(0, None), (1, "a"), (2, "b"), (3, "c")]
    original_files = set(table.read().inputFiles())
    spark.sql("ALTER TABLE parted SET TBLPROPERTIES (never_dropped = 'yes')")

    table.merge(pairs((5, None)))
    table.replace_partitions_from("b", pairs((20, "b"), (40, "d")))
    assert publish_and_collect() == [
        (0, None),
        (1, "a"),
        (5, None),
        (20, "b"),
        (40, "d"),
    ]
    assert len(original_files & set(table.read().inputFiles())) == 1
    assert "never_dropped" in dict(spark.sql("SHOW TBLPROPERTIES parted").collect())
