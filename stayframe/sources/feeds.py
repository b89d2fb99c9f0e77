"""Read the raw feeds: Parquet files or folders named ``<feed>.parquet`` in one folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayframe.sources.files import Folder
from stayframe.sources.schemas import (
    SCHEMAS,
    SOURCE_OF_UPDATE,
    STRING_OR_NATIVE_COLUMNS,
    to_ddl,
)

# Feed name -> rejection reason -> SQL predicate that matches the rows to reject.
FilterRules = Mapping[str, Mapping[str, str]]


class MissingColumnsError(ValueError):
    """Raised when a feed is missing declared columns, which Spark would silently read as nulls."""


class Feeds:
    """Reads feeds with their declared schemas, filtering out rows rejected by ``screen``.

    A source's filter rules also apply to its update feed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, screen: FilterRules | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.screen = screen or {}
        self._columns: dict[str, dict[str, str]] = {}

    def read(self, feed: str) -> DataFrame:
        """Read a feed and apply its filter rules."""
        return self.admit(self.scan(feed), feed)

    def scan(self, feed: str) -> DataFrame:
        """Read all rows of a feed without filtering."""
        return self.spark.read.schema(to_ddl(self._checked_columns(feed))).parquet(
            self._path(feed)
        )

    def admit(self, df: DataFrame, feed: str) -> DataFrame:
        """Apply a feed's filter rules to ``df``, regardless of how it was read."""
        return (
            df.filter(f"{self._reason(feed)} IS NULL") if self.is_screened(feed) else df
        )

    def is_screened(self, feed: str) -> bool:
        """Return whether the feed has filter rules."""
        return SOURCE_OF_UPDATE.get(feed, feed) in self.screen

    def rejected(self, feed: str) -> DataFrame:
        """Return the rejected rows of a filtered feed, each with its first matching ``reason``."""
        df = self.scan(feed).withColumn("reason", expr(self._reason(feed)))
        return df.filter("reason IS NOT NULL")

    def subquery(self, feed: str) -> str:
        """Return :meth:`read` as a SQL subquery. A view over it reads the feed's current files."""
        select_list = ", ".join(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self._checked_columns(feed).items()
        )
        where_clause = (
            f" WHERE {self._reason(feed)} IS NULL" if self.is_screened(feed) else ""
        )
        return f"(SELECT {select_list} FROM parquet.`{self._path(feed)}`{where_clause})"

    def fingerprint(self, feed: str) -> dict:
        """Return file metadata used to detect changes to the feed."""
        return self.folder.summary(f"{feed}.parquet")

    def _path(self, feed: str) -> str:
        return self.folder.path(f"{feed}.parquet")

    def _reason(self, feed: str) -> str:
        rules = self.screen[SOURCE_OF_UPDATE.get(feed, feed)]
        cases = " ".join(
            f"WHEN {predicate} THEN '{reason}'" for reason, predicate in rules.items()
        )
        return f"CASE {cases} END"

    def _checked_columns(self, feed: str) -> dict[str, str]:
        if feed not in self._columns:
            if not self.folder.exists(f"{feed}.parquet"):
                raise FileNotFoundError(f"there is no feed at {self._path(feed)}")
            dtypes = self.spark.read.parquet(self._path(feed)).dtypes
            actual_types = {name.lower(): data_type for name, data_type in dtypes}
            missing = [name for name in SCHEMAS[feed] if name not in actual_types]
            if missing:
                raise MissingColumnsError(
                    f"{self._path(feed)} lacks {', '.join(missing)}"
                )
            self._columns[feed] = {
                name: (
                    actual_types[name]
                    if name in STRING_OR_NATIVE_COLUMNS
                    else data_type
                )
                for name, data_type in SCHEMAS[feed].items()
            }
        return self._columns[feed]
