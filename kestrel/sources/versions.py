"""Tables that are replaced together.

A folder holds two slots and a small file, ``current``, that names the valid one.
New tables go to the other slot, and the file is replaced, in one step, once all of
them are complete.  A failure before that leaves the earlier tables in place, a rerun
replaces them, and the folder never takes more than twice their size.
"""

from __future__ import annotations

from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SLOTS = ("a", "b")


def _path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def current_slot(spark: SparkSession, folder: str) -> str | None:
    """The valid slot of ``folder``, or None before anything was published."""
    pointer = _path(spark, f"{folder}/current")
    files = pointer.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Replace the tables of ``folder`` by these.  They may be made from the present ones."""
    slot = SLOTS[1] if current_slot(spark, folder) == SLOTS[0] else SLOTS[0]
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{slot}/{name}")
    switch(spark, folder, slot)


def switch(spark: SparkSession, folder: str, slot: str) -> None:
    """Make ``slot`` the valid one."""
    conf, fs = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs
    fresh, pointer = _path(spark, f"{folder}/current.new"), _path(spark, f"{folder}/current")
    stream = fresh.getFileSystem(conf).create(fresh, True)
    stream.write(bytearray(slot.encode()))
    stream.close()
    rename = getattr(fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    fs.FileContext.getFileContext(fresh.getFileSystem(conf).getUri(), conf).rename(fresh, pointer, overwrite)


def published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table of ``folder`` as last published, or None before the first time."""
    slot = current_slot(spark, folder)
    return spark.read.parquet(f"{folder}/{slot}/{name}") if slot else None
