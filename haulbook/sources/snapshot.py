"""Read-only access to a directory of operational tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from haulbook.session import apply_tuning
from haulbook.sources import schemas
from haulbook.sources.files import SharedPath


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a Snapshot, Warehouse, Catalog or plain dict."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


class SchemaError(ValueError):
    """Raised when a file's columns do not match the declared schema."""


class Snapshot:
    """A directory that stores each table as a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        apply_tuning(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return (
            name in schemas.DECLARED
            and SharedPath(self.spark, self.path(name)).exists()
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schemas.DECLARED[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that processes each file once."""
        reader = self.spark.readStream.schema(schemas.to_ddl(schemas.DECLARED[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob pattern, so use a glob to support single files too.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check_schema(self, name: str) -> None:
        """Raise SchemaError if a declared column is missing from the files or has a different type."""
        actual_types = dict(
            self.spark.read.option("mergeSchema", True).parquet(self.path(name)).dtypes
        )
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in schemas.DECLARED[name].items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"{name}: {'; '.join(mismatches)}")
