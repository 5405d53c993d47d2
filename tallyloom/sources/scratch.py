"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_folders_lock = Lock()
_working_paths: ContextVar[dict[DataFrame, str]] = ContextVar("working_paths")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It is required except in local mode, which defaults to temp."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    app_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _folders_lock:
        if app_key not in _application_folders:
            _application_folders[app_key] = Folder(
                spark, checkpoint_dir
            ).create_temporary_folder("tallyloom")
    return f"{_application_folders[app_key]}/{prefix}-{uuid4().hex}"


def snapshot(df: DataFrame, prefix: str, dictionary_encoding: bool = True) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back.

    This truncates the lineage, fixes non-deterministic values, and gives the optimizer accurate size statistics.
    High-cardinality values, such as hashes, are written faster with ``dictionary_encoding`` disabled.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    (
        df.write
        if dictionary_encoding
        else df.write.option("parquet.enable.dictionary", False)
    ).parquet(path)
    snapshot_df = spark.read.schema(df.schema).parquet(path)
    _working_paths.get({})[snapshot_df] = path
    return snapshot_df


def snapshot_result(build_fn: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Return a :func:`snapshot` of the result of ``build_fn`` and delete the intermediate snapshots it created."""
    token = _working_paths.set(intermediate_paths := {})
    try:
        df = build_fn()
    finally:
        _working_paths.reset(token)
    result_df = snapshot(df, prefix)
    for path in intermediate_paths.values():
        Folder(df.sparkSession, path).remove()
    return result_df


def discard_snapshot(snapshot_df: DataFrame) -> None:
    """Delete an intermediate snapshot early, from within the :func:`snapshot_result` callback that created it."""
    Folder(snapshot_df.sparkSession, _working_paths.get().pop(snapshot_df)).remove()
