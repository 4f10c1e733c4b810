"""Size thresholds that select between direct and partitioned execution plans. They do not affect exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per group that a single task may sort or hold in memory. Larger groups are split across tasks.
GROUP_ROWS = IntSetting("spark.peerpitch.groupRows", 100_000)

# Maximum profiles per cell, which a single task compares pairwise in a nearest-neighbour search. An approximate search
# probes as many cells as its target recall requires.
CELL_ROWS = IntSetting("spark.peerpitch.cellRows", 4_096)

# Maximum measured size of a lookup table for a broadcast join. Larger tables use a shuffle join.
BROADCAST_BYTES = IntSetting("spark.peerpitch.broadcastBytes", 64 * 1024 * 1024)

# Maximum on-disk bytes per task when parsing delivered files or sorting events for a write. In both cases the data is
# ten to twenty times larger in memory.
SPLIT_BYTES = IntSetting("spark.peerpitch.splitBytes", 16 * 1024 * 1024)

# Maximum events that a task sorts for a write without repartitioning. A larger row group is shuffled, as it cannot be split.
WRITE_ROWS = IntSetting("spark.peerpitch.writeRows", 1_500_000)

# Target number of events that each task sorts after repartitioning by match, for a write or for the xG chain.
RANGE_ROWS = IntSetting("spark.peerpitch.rangeRows", 200_000)

# Maximum scopes to inline as literals in a filter for partition pruning. Above this, a join is used instead.
MAX_LISTED_SCOPES = IntSetting("spark.peerpitch.listedScopes", 2_000)

# Number of state store partitions, fixed permanently when a streaming query first starts. 0 means one per core.
STATE_PARTITIONS = IntSetting("spark.peerpitch.statePartitions", 0)
