"""Working space in the folder that all executors share, `spark.checkpoint.dir`."""

from __future__ import annotations

import io
import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import is_local, table_writer
from tallyhouse.sources.files import Folder

logger = logging.getLogger(__name__)

_PACKAGE_DIR = Path(__file__).parent.parent
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()
_distribution_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def output_folder(spark: SparkSession, path: str | None, job_name: str) -> Folder:
    """Return a job's output directory: `path` if given, else a new one in the shared directory."""
    if path is not None:
        return Folder(spark, path)
    folder = shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    logger.info("storing %s in %s", job_name, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the result has size statistics and supports column pruning. It is
    deleted when the application exits.
    """
    return _written(rows, shared_folder(rows.sparkSession).scratch_until_exit())


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the result on context exit. Use in long-running jobs."""
    with shared_folder(spark).scratch() as scratch_dir:
        yield _written(rows, scratch_dir)


def _written(rows: DataFrame, scratch_dir: Folder) -> DataFrame:
    path = (scratch_dir / "rows").path
    table_writer(rows).parquet(path)
    return scratch_dir.spark.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors, unless it runs from an archive submitted with the job."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        folder = shared_folder(spark).scratch_until_exit()
        archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        folder.write_bytes(archive_name, buffer.getvalue())
        sc.addPyFile((folder / archive_name).uri)
        _contexts_with_library.add(sc)
