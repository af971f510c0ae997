"""Size thresholds at which jobs switch strategy. These Spark settings affect performance but never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int
    minimum: int

    def value(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < self.minimum:
            raise ValueError(f"{self.key} must be at least {self.minimum}; got {value}")
        return value


# Maximum rows per task from a single ordered group. Larger groups are split into slices.
MAX_GROUP_ROWS = ConfigLimit("spark.haulbook.maxGroupRows", default=100_000, minimum=2)

# Tables up to this size are read, rewritten and numbered in full, since splitting the work is not worth the overhead.
SMALL_TABLE_BYTES = ConfigLimit(
    "spark.haulbook.smallTableBytes", default=32 * 2**20, minimum=0
)

# Number of consecutive ids per partition. Fixed for each table at creation time.
IDS_PER_PARTITION = ConfigLimit(
    "spark.haulbook.partitionIds", default=1_000_000, minimum=1
)


def has_small_input(df: DataFrame) -> bool:
    """Check whether the total input size is below SMALL_TABLE_BYTES. Sources of unknown size count as large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )
    return total_bytes < SMALL_TABLE_BYTES.value(df.sparkSession)
