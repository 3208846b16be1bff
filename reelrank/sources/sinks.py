"""Where jobs write, and how.

Jobs write into a folder given by the caller.  When none is given they use a
fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one per call, so that a run never reads or replaces
the output of another run by accident.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No output folder: pass one explicitly or set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``DataFrame.checkpoint()`` at the shared folder if the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/reelrank-checkpoints")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for this call under the shared root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_root(spark)}/reelrank/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: writes ``df`` to the shared folder and cuts its lineage.

    Used where a result is read several times, or where a job later replaces
    the files it read, and where a lost executor must not force recomputing
    a long plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet: for long tables of few columns, which take several times the room as a checkpoint."""
    path = f"{shared_root(df.sparkSession)}/reelrank/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run() -> str:
    """Name of one write; later ones sort behind earlier ones."""
    return str(time.time_ns())


def _runs(spark: SparkSession, path: str, prefix: str) -> tuple[object, list]:
    """The file system of ``path``, and the folders of runs below it with this prefix, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    entries = [e.getPath() for e in files.listStatus(folder)]
    return files, sorted((e for e in entries if e.getName().startswith(prefix)), key=lambda e: e.getName())


def publish(spark: SparkSession, path: str, run: str) -> str:
    """Makes the complete run in ``_run-...`` the one that any reader of ``path`` sees, and returns its folder.

    Spark's readers skip names that begin with an underscore, so runs are written under such a name.  What was
    visible gets one again, then the new run loses it.  A reader in between finds no rows rather than
    those of two runs.  Nothing is deleted.
    """
    files, visible = _runs(spark, path, "run=")
    moves = [(old, f"_run-{old.getName().removeprefix('run=')}") for old in visible]
    moves.append((spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_run-{run}"), f"run={run}"))
    for old, name in moves:
        if not files.rename(old, spark._jvm.org.apache.hadoop.fs.Path(path, name)):
            raise OSError(f"could not rename {old} to {name}")
    return f"{path}/run={run}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet into a new folder below ``path``, publishes it and reads it back.

    From then on all readers of ``path`` get these rows instead of those of earlier runs.  Nothing
    that was there is deleted, so a crash, or a wrong path, costs no data.
    """
    run = new_run()
    df.write.parquet(f"{path}/_run-{run}", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(publish(df.sparkSession, path, run))


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """The table that the latest complete run has written to ``path``, or else the plain Parquet table there.

    Unlike a plain reader it also finds a run that broke off while it was published.
    """
    for prefix in ("run=", "_run-"):
        files, runs = _runs(spark, path, prefix)
        complete = [r.toString() for r in runs if files.exists(spark._jvm.org.apache.hadoop.fs.Path(r, "_SUCCESS"))]
        if complete:
            return spark.read.parquet(complete[-1])
    return spark.read.parquet(path)
