"""Where jobs put the lake folders they create.

Jobs that write (landing, normalised layers, the serving table, streaming
checkpoints) work under the shared folder that the cluster names in
``spark.checkpoint.dir``, read from the session. On a local session that
has no such setting a private temporary folder is used instead, as tests do;
on a cluster the setting is required, because a machine-local folder is not
visible to the executors and does not survive the loss of one.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from courtlake.sources.fs import LakeFS

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="courtlake-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_lake(spark: SparkSession, name: str) -> str:
    """A fresh lake folder for one job run under the shared work folder."""
    return LakeFS(spark).fresh_dir(f"{shared_root(spark)}/courtlake", name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Later actions read the written copy instead of recomputing the plan, and
    a lost executor costs a re-read, not a recomputation from the raw tables.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
