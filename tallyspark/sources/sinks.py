"""Writers for stored tables: a rerun replaces the rows that a plain read of the folder gives.

Nothing is deleted. New rows are written to a hidden folder inside the table's, which readers skip. Once
they are complete, the files that they replace move to another hidden folder, ``_before-<time of the run>``,
and the new ones take their place. Spark's commit protocol has published only whole task outputs by then, so a
lost executor leaves nothing behind, and a run that fails while writing leaves the table as it was.

Moving files is not one step for readers: as with any overwrite, what was read from the table before must be
done with before it is written again. Earlier rows stay in storage until the folder's owner removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

#: An empty file in every folder written here. Files of a folder without it are not ours to move.
MARKER = "_TABLE"


def _visible(fs, folder) -> list:
    """The paths in a folder that readers see."""
    return [entry.getPath() for entry in fs.listStatus(folder) if entry.getPath().getName()[:1] not in "_."]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Make ``df`` the content of the Parquet table at ``path``, and return it as stored.

    With ``partition_by``, only those values of this column that ``df`` has are replaced, and the others stay.
    Reading the rows back cuts the lineage: later steps start from the files instead of recomputing the plan.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    child = lambda parent, name: jvm.org.apache.hadoop.fs.Path(parent, name)
    if fs.exists(folder) and _visible(fs, folder) and not fs.exists(child(folder, MARKER)):
        raise FileExistsError(f"{path} holds files that no table writer made")
    run = time.time_ns() // 1000
    incoming, before = child(folder, f"_run-{run}"), child(folder, f"_before-{run}")
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(incoming.toString())
    fs.create(child(folder, MARKER), True).close()

    def move(source, target) -> None:
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    new = _visible(fs, incoming)
    replaced = {entry.getName() for entry in new} if partition_by else None
    old = [entry for entry in _visible(fs, folder) if replaced is None or entry.getName() in replaced]
    if old:
        fs.mkdirs(before)
    for entry in old:
        move(entry, child(before, entry.getName()))
    for entry in new:
        move(entry, child(folder, entry.getName()))
    if not new:
        return spark.createDataFrame([], df.schema)
    parts = [child(folder, entry.getName()).toString() for entry in new] if partition_by else [path]
    return spark.read.schema(df.schema).option("basePath", path).parquet(*parts).select(*df.columns)
