"""Session config overrides scoped to one job step, where Spark has no per-operation option."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Compressed sales lines expand to about 30 times their on-disk size during a sort.
TARGET_PARTITION_BYTES = 8 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def lent_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` to actions run inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_partition_size(
    spark: SparkSession, input_bytes: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes so that tasks on compressed files can sort in memory.

    More input then produces more tasks, not larger ones. If the block shuffles the rows, pass the
    files' on-disk size as ``input_bytes``. Stricter session settings are preserved.
    """

    def get_capped_bytes(key: str, limit: int) -> int:
        java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
        return min(java_utils.byteStringAsBytes(spark.conf.get(key)), limit)

    num_partitions = spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings = {
        _MAX_PARTITION_BYTES_KEY: get_capped_bytes(
            _MAX_PARTITION_BYTES_KEY, TARGET_PARTITION_BYTES
        ),
        _ADVISORY_PARTITION_SIZE_KEY: get_capped_bytes(
            _ADVISORY_PARTITION_SIZE_KEY, 4 * TARGET_PARTITION_BYTES
        ),
        _INITIAL_PARTITION_NUM_KEY: max(
            int(num_partitions), input_bytes // TARGET_PARTITION_BYTES + 1
        ),
    }
    return lent_settings(spark, settings)
