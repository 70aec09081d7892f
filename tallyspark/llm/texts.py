"""Reading the text tables, storing steps in the shared folder, and the notion of a word."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import ensure_checkpoint_dir, shared_dir

#: A word is a run of anything but ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_texts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables, whole."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def small_batches[B: (pa.RecordBatch, pa.Array)](batches: Iterator[B], size: int = 4_000_000) -> Iterator[B]:
    """The same rows in batches of about ``size`` bytes, so that what is made of a batch stays small as well."""
    for batch in batches:
        step = max(1, len(batch) * size // max(1, batch.nbytes))
        for at in range(0, max(1, len(batch)), step):
            yield batch.slice(at, step)


def new_path(spark: SparkSession, name: str) -> str:
    """A path of its own below the cluster's shared folder.

    Where none is set, a session on one machine makes a new one; on a cluster that is an error, as executors
    can't see each other's folders.
    """
    try:
        shared = shared_dir(spark)
    except ValueError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        shared = ensure_checkpoint_dir(spark, f"file://{tempfile.mkdtemp()}")
    return f"{shared}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from the loss of executors.

    Spark deletes a finished step's shuffle files once the driver has collected the objects that stand for
    them. It is asked to do so now, or they would fill the executors' disks while the next steps run.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Delete tables made by ``stored``, once nothing reads them any more."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
