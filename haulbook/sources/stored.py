"""Tables stored as plain Parquet directories, range-partitioned by id."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from haulbook.functions.columns import integer_divide
from haulbook.limits import SMALL_TABLE_BYTES
from haulbook.sources import schemas
from haulbook.sources.files import SharedPath

PARTITION_COLUMN = "id_range"
# Partition ids are clamped: negative ids go to the first partition, and ids beyond the range to the last.
MAX_PARTITION_ID = 2**16 - 1


class MissingTable(LookupError):
    """Raised when a table is not in the snapshot and has not been written by any job."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata mapping each partition of `span` ids to its paths. Without a leading id key, there is one partition.

    A table initialized from a snapshot is still read from that `origin`, except for its `rewritten` partitions.
    New ids are assigned above the high-water mark `used_ids`, which is None until the origin is scanned for its max id.
    """

    columns: schemas.Columns
    key: Sequence[str]
    span: int
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    origin: str | None = None
    rewritten: Sequence[str] = ()
    used_ids: int | None = None

    @property
    def id_column(self) -> str | None:
        return self.key[0] if self.columns[self.key[0]] == schemas.ID else None

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        partition_id = (
            integer_divide(self.id_column, self.span) if self.id_column else lit(0)
        )
        return least(greatest(partition_id, lit(0)), lit(MAX_PARTITION_ID)).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {name for (name,) in df.select(self.partition()).distinct().collect()}

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        return [
            path
            for name, paths in self.partitions.items()
            if partitions is None or name in partitions
            for path in paths
        ]

    def is_large(self, spark: SparkSession) -> bool:
        threshold = SMALL_TABLE_BYTES.value(spark)
        sizes = (
            SharedPath(spark, path).size()
            for path in filter(None, [self.origin, *self.folders()])
        )
        return any(total_bytes > threshold for total_bytes in accumulate(sizes))

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or the whole table if `partitions` is None."""
        if self.origin and partitions is None and not self.rewritten:
            return read_folders(spark, self.columns, [self.origin, *self.folders()])
        df = read_folders(spark, self.columns, self.folders(partitions))
        if not self.origin or (
            partitions is not None and set(partitions) <= set(self.rewritten)
        ):
            return df
        origin_filter = (
            ~self.partition().isin(self.rewritten)
            if partitions is None
            else self._is_in({*partitions} - {*self.rewritten})
        )
        return df.unionByName(
            read_folders(spark, self.columns, [self.origin]).where(origin_filter)
        )

    def write(self, df: DataFrame, path: str) -> dict[str, str]:
        """Write the DataFrame to a new directory and return the path of each partition written."""
        if not self.id_column:
            df.write.parquet(path)
            return {"0": path}
        partitioned_df = df.withColumn(PARTITION_COLUMN, self.partition()).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(path)
        entries = (
            name.partition("=") for name in SharedPath(df.sparkSession, path).names()
        )
        return {
            name: f"{path}/{PARTITION_COLUMN}={name}"
            for column, _, name in entries
            if column == PARTITION_COLUMN
        }

    def adding(self, partition_paths: Mapping[str, str]) -> "StoredTable":
        updated = {
            name: [*self.partitions.get(name, ()), path]
            for name, path in partition_paths.items()
        }
        return replace(self, partitions={**self.partitions, **updated})

    def without(self, partitions: Collection[str] | None) -> "StoredTable":
        """Return a copy with the given partitions dropped, or all of them if `partitions` is None."""
        if partitions is None:
            return replace(self, partitions={}, origin=None, rewritten=())
        remaining = {
            name: paths
            for name, paths in self.partitions.items()
            if name not in partitions
        }
        return replace(
            self,
            partitions=remaining,
            rewritten=sorted({*self.rewritten, *partitions}) if self.origin else (),
        )

    def _is_in(self, partitions: Collection[str]) -> Column:
        """Build a filter for the given partitions. The id bounds are redundant but enable data skipping."""
        predicate = self.partition().isin(*partitions)
        min_partition = min(map(int, partitions))
        max_partition = max(map(int, partitions))
        if self.id_column and min_partition > 0:
            predicate &= col(self.id_column) >= min_partition * self.span
        if self.id_column and max_partition < MAX_PARTITION_ID:
            predicate &= col(self.id_column) < (max_partition + 1) * self.span
        return predicate


def read_folders(
    spark: SparkSession, columns: schemas.Columns, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return conform_to_schema(spark.range(0), columns)
    return spark.read.schema(schemas.to_ddl(columns)).parquet(*paths)


def conform_to_schema(df: DataFrame, columns: schemas.Columns) -> DataFrame:
    """Select exactly the given columns and cast them to their types, filling missing columns with null."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_names.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in columns.items()
        )
    )
