"""Cut lineage through written tables in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from switchboard.session import work_path

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables written by this process


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return the written table.

    Later stages, and tasks repeated after a lost executor, read the table
    instead of running the plan behind it again.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path.removesuffix(f"/{name}")
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` returned, once all that was to be made of them is written as well."""
    for table in tables:
        jvm, conf = table.sparkSession._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))  # a fresh one that holds this table alone
        folder.getFileSystem(conf).delete(folder, True)
