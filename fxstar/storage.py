"""Reading and writing warehouse tables stored as Parquet folders.

Paths always come from the caller. Writes go to fresh folders, so a job can
read a table and write its next version without overwriting its own input;
the written folder is read back, which also cuts lineage for the next step
of a chain and lets a retried job start from durable data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxstar import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of table ``name``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schemas.TABLES[name].fields])


def new_folder(root: str, name: str) -> str:
    """A fresh, never-used folder under ``root`` for table ``name``."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system behind ``path`` and its Path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``."""
    fs, jpath = hadoop_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
