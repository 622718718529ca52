"""Read the landed Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratepanel import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``data_dir``.

    Known tables are read with their declared schema; selecting a subset of
    columns afterwards prunes the Parquet scan and filters are pushed into it.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def source_files(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    """``path, label`` of every file of the named tables; a changed file has another label. No content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [table_path(data_dir, name) for name in names])
    return files.select("path", F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime")).alias("label"))


def files_version(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A short text that changes whenever the files of the named tables do."""
    row = source_files(spark, data_dir, names).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("label"))).first()
    return f"{row[0]} files {row[1]}"


def source_stamp(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A quick look at the named tables: time, number and size of their files, without listing them in a job.

    It changes when files are added, removed or replaced, and tells whether a closer look is due.
    """
    stamps = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        content = files.getContentSummary(path)
        stamps.append(f"{files.getFileStatus(path).getModificationTime()} {content.getFileCount()} {content.getLength()}")
    return ", ".join(stamps)
