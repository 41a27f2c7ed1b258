"""Numbered files of which each can be published by one writer only.

Writers that share a store agree through them: each prepares its change for
the next number and publishes it, and one that comes second learns of it,
reads what the first one published, and prepares its change anew.

The file is written aside and put in place in one step that fails if the
number is taken: a hard link on local disks, a rename elsewhere.  That holds
on HDFS and file systems with the same rename; plain object stores need one
writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _file(folder: str, number: int) -> str:
    return f"{folder}/{number:08d}.json"


def published(spark: SparkSession, folder: str) -> list[int]:
    """The published numbers in order."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read(spark: SparkSession, folder: str, number: int) -> dict:
    return json.loads(spark.read.text(_file(folder, number), wholetext=True).first()[0])


def publish(spark: SparkSession, folder: str, number: int, content: dict) -> bool:
    """Publish ``content`` under ``number``; False if another writer was first."""
    fs, aside = _fs(spark, f"{folder}/_{uuid.uuid4().hex}")
    out = fs.create(aside)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    _, final = _fs(spark, _file(folder, number))
    try:
        if fs.getScheme() != "file":
            return not fs.exists(final) and bool(fs.rename(aside, final))
        os.link(aside.toUri().getPath(), final.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(aside, False)
