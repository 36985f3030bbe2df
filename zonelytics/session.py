"""Spark settings for running zonelytics on a large cluster.

``cluster_settings`` returns configuration a job should start with: adaptive
execution (runtime partition coalescing, skew-join splitting and broadcast
decisions made from measured sizes), shuffle parallelism and scan split size
sized from the input volume, and the UTC session zone the time functions
assume when they print instants.
"""

from __future__ import annotations

import math


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 256 * 1024 * 1024, shuffled_share: float = 0.02) -> dict[str, str]:
    """Settings sized so shuffle partitions and scan splits hold about ``target_partition_bytes``.

    The jobs aggregate before they shuffle, so only ``shuffled_share`` of the
    input is expected to move; partitions follow from that volume, not from the
    input. They start at max(shuffled / target, 3 x total cores); adaptive
    execution then coalesces small ones and splits skewed ones at run time.
    """
    cores = executor_cores * executors
    shuffle_partitions = max(int(math.ceil(input_bytes * shuffled_share / target_partition_bytes)), 3 * cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming deduplication remembers every distinct row: on disk, not in memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
