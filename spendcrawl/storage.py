"""Where jobs keep the tables, checkpoints and stream state they write.

Everything lands under locations the cluster names in its session settings:
managed output under ``spark.sql.warehouse.dir`` and lineage cuts and stream
state under ``spark.checkpoint.dir``. Nothing is written to a machine-local
temporary folder, so output survives the loss of any executor.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, without a trailing slash."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. Only when the session names none (a local
    run or a test) is one chosen, inside the warehouse folder, so that
    ``DataFrame.checkpoint`` and stream state still land on shared storage.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fingerprint(*parts: str) -> str:
    """Short stable digest of the given strings, used to key job folders by their inputs."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder of a job over the given inputs.

    Running the same job on the same inputs finds the same folder, which is how
    incremental jobs (landing, upserts, streams) resume instead of starting over.
    """
    return f"{warehouse_root(spark)}/spendcrawl/{job}/{fingerprint(job, *inputs)}"


def state_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable stream-state folder of a job over the given inputs, on checkpoint storage.

    Include the sink location among the inputs: progress recorded for one sink
    must never be resumed against another.
    """
    return f"{checkpoint_root(spark)}/spendcrawl/{job}/{fingerprint(job, *inputs)}"


def cut_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder on checkpoint storage for an intermediate table that cuts a job's lineage.

    Every call names another folder, so a later run never rewrites files that an earlier
    run's result still reads.
    """
    return f"{checkpoint_root(spark)}/spendcrawl/cuts/{job}/{fingerprint(job, *inputs)}-{uuid.uuid4().hex}"


def saved(df, job: str):
    """Write a derived table once to checkpoint storage and continue from the copy.

    Spark then knows the table's size when it plans a join with it, and broadcasts it only
    while it is small.
    """
    path = cut_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job that must start from empty tables."""
    return f"{warehouse_root(spark)}/spendcrawl/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise a DataFrame on checkpoint storage and continue from the copy.

    Used after side effects (page fetches) so that a lost executor recomputes
    from the saved rows instead of repeating the effect.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
