"""Publish tables and views to the Spark catalog, with a comment on every column."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import SparkSession

from stayframe.sources.tables import StoredTable, parse_partition_value

# Table property that records which version of a partitioned table is published in the catalog.
_PUBLISHED_VERSION_PROPERTY = "stayframe.version"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}")


def publish_table(
    name: str, table: StoredTable, description: str, column_comments: Mapping[str, str]
) -> None:
    """Register the table's current files as ``name``, with the columns in ``column_comments``.

    If the schema is unchanged, only locations are updated, so the table stays available to
    readers. For a partitioned table, only partitions with pending merges are compacted. An
    unpartitioned table with pending merges is published as a merge-on-read view instead.
    """
    spark = table.spark
    if table.partition_by:
        table.compact()
    table.limit_merges(1)
    current = table.current()
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    # Dropping a managed table would delete files that we do not own.
    if table_type not in (None, "EXTERNAL", "VIEW"):
        raise ValueError(f"{name} exists and is not an external table")

    if current.merges:
        query = table.query(list(column_comments))
        if table_type == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
        publish_view(spark, name, query, description, column_comments)
        return

    types = {field.name: field.dataType.simpleString() for field in current.columns()}
    column_specs = [
        (column, types[column], comment) for column, comment in column_comments.items()
    ]
    location = _quote_literal(
        table.folder.path("data" if table.partition_by else current.folders[0])
    )
    if table_type == "EXTERNAL" and _has_layout(
        spark, name, column_specs, table.partition_by
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        spark.sql(f"COMMENT ON TABLE {name} IS {_quote_literal(description)}")
    else:
        columns_ddl = ", ".join(
            f"`{column}` {data_type} COMMENT {_quote_literal(comment)}"
            for column, data_type, comment in column_specs
        )
        partition_clause = (
            f" PARTITIONED BY (`{table.partition_by}`)" if table.partition_by else ""
        )
        if table_type:
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet{partition_clause}"
            f" LOCATION {location} COMMENT {_quote_literal(description)}"
        )
    if table.partition_by:
        _sync_partitions(name, table)


def publish_view(
    spark: SparkSession,
    name: str,
    query: str,
    description: str,
    column_comments: Mapping[str, str],
    temporary: bool = False,
) -> None:
    """Create or replace a view that evaluates ``query`` on every read."""
    columns_ddl = ", ".join(
        f"`{column}` COMMENT {_quote_literal(comment)}"
        for column, comment in column_comments.items()
    )
    view_type = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {name} ({columns_ddl}) COMMENT {_quote_literal(description)} AS {query}"
    )


def _has_layout(
    spark: SparkSession,
    name: str,
    columns: list[tuple[str, str, str]],
    partition_by: str | None,
) -> bool:
    describe_rows = [
        tuple(row) for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
    ]
    # DESCRIBE lists the partition column a second time, below two header rows.
    actual = [row for row in describe_rows if not row[0].startswith("#")]
    return Counter(actual) == Counter(
        [*columns, *(c for c in columns if c[0] == partition_by)]
    )


def _sync_partitions(name: str, table: StoredTable) -> None:
    """Update each catalog partition that changed since the last published version.

    The published version is recorded last, so the next run completes an interrupted sync.
    """
    spark, current = table.spark, table.current()

    def build_partition_clause(value: str | None) -> str:
        return f"PARTITION (`{table.partition_by}` = {'null' if value is None else _quote_literal(value)})"

    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    root, _, published_version = properties.get(
        _PUBLISHED_VERSION_PROPERTY, ""
    ).rpartition("#")
    is_known_version = (
        root == table.folder.root and int(published_version) <= table.version()
    )
    published_folders = (
        table.at(int(published_version)).folders if is_known_version else []
    )
    catalog_specs = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}

    add_clauses = []
    for value, folder in current.partitions().items():
        spec = folder.rpartition("/")[2]
        location = _quote_literal(table.folder.path(folder))
        if spec not in catalog_specs:
            add_clauses.append(f"{build_partition_clause(value)} LOCATION {location}")
        elif folder not in published_folders:
            spark.sql(
                f"ALTER TABLE {name} {build_partition_clause(value)} SET LOCATION {location}"
            )
        catalog_specs.discard(spec)
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for spec in catalog_specs:
        spark.sql(
            f"ALTER TABLE {name} DROP {build_partition_clause(parse_partition_value(spec))}"
        )
    version_literal = _quote_literal(f"{table.folder.root}#{current.number}")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_quote_literal(_PUBLISHED_VERSION_PROPERTY)} = {version_literal})"
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
