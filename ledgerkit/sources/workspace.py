"""Scratch locations for jobs that store intermediate or stateful tables.

They live under the session's checkpoint folder (``spark.checkpoint.dir``),
the shared, fault-tolerant folder the cluster names for lineage cuts, so every
executor sees the same files and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, as configured on the cluster.

    A local-mode session (one machine) that names none gets a fresh
    temporary folder; any other session must name a shared one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-checkpoints-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise NoSharedFolder(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder; "
            "stateful and file-writing jobs keep their tables there"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one run of ``label``."""
    return f"{shared_folder(spark)}/ledgerkit/{label}-{uuid.uuid4().hex[:12]}"
