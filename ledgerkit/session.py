"""Session settings for running the jobs on a cluster.

The library itself never changes a caller's session; the job entry points
apply these when they build their own. They make the plans in this package
behave as designed at large scale:

* adaptive execution re-plans at stage boundaries: joins become broadcasts
  only when a side's measured size is small, small shuffle partitions are
  coalesced, and a partition swollen by a hot key is split (skew join);
* shuffle partitions are sized from the input so each holds about
  ``target_partition_bytes`` before coalescing;
* streaming state lives in RocksDB with changelog checkpointing, so state
  grows off-heap and checkpoints write only what changed.
"""

from __future__ import annotations

import math

MIB = 1 << 20


def cluster_conf(input_bytes: int | None = None, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings for a large run over about ``input_bytes`` of feed data."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if input_bytes:
        # Start with enough partitions for the input; adaptive execution
        # coalesces the ones that turn out small.
        partitions = str(max(200, math.ceil(input_bytes / target_partition_bytes)))
        conf["spark.sql.shuffle.partitions"] = partitions
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = partitions
    return conf
