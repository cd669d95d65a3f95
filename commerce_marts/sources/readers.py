"""Validated reads of the raw tables and of tables this library wrote."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def schema_problems(actual: T.StructType, declared: T.StructType) -> tuple[list[str], list[str]]:
    """Declared columns missing from ``actual`` and present ones with another type."""
    have = {f.name: f.dataType for f in actual.fields}
    missing = sorted(f.name for f in declared.fields if f.name not in have)
    mistyped = sorted(f.name for f in declared.fields
                      if f.name in have and have[f.name] != f.dataType)
    return missing, mistyped


def read_source(spark: SparkSession, source_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    The file's own schema (one footer) is compared with the declared one and a
    missing or mistyped column fails the read, instead of silently reading NULLs.
    Only the declared columns are returned; extra columns are ignored. Column
    pruning and filters later reach the Parquet scan as usual.
    """
    declared = schema or RAW_TABLES[name]
    df = spark.read.parquet(table_path(source_dir, name))
    missing, mistyped = schema_problems(df.schema, declared)
    if missing or mistyped:
        raise SchemaMismatch(
            f"{name}: missing columns {missing}, mistyped columns {mistyped}")
    return df.select(*[F.col(f"`{f.name}`") for f in declared.fields])


class Sources:
    """Lazy, cached-by-name access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Sources":
        """A copy whose named tables are replaced by the given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(self.spark, self.source_dir, merged)


SCHEMA_FILE = "_schema.json"


def recorded_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema recorded beside a table when this library last wrote it, if any."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}")
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = "".join(iter(reader.readLine, None))
    reader.close()
    return T.StructType.fromJson(json.loads(text))


def record_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Store a table's full schema beside its data (readers skip ``_`` files)."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}")
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(file, True)
    out.write(bytearray(schema.json().encode("utf-8")))
    out.close()


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read a table this library wrote.

    With a recorded schema the read needs no Parquet footers to find columns,
    and columns added by later writes read as NULL in older files. Without one,
    ``mergeSchema`` surfaces added columns from the footers.
    """
    schema = recorded_schema(spark, path)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder but for hidden ones; a missing folder has none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return [n for n in names if not n.startswith(("_", "."))]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds at least one data file or partition."""
    return bool(folder_names(spark, path))


def seed_load(spark: SparkSession, path: str, schema: T.StructType,
              delimiter: str = ",", header: bool = True) -> DataFrame:
    """Load a static lookup table from delimited files with a declared schema.

    Malformed rows fail the read (``FAILFAST``) rather than turning into NULLs.
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("sep", delimiter)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))
