"""Readers and writers for tables stored as Parquet (one folder or file per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a named table with its declared schema (column pruning and filters reach the scan)."""
    schema = schema or schemas.RAW[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    cond = cond() if callable(cond) else None
    return cond == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read a source that may be absent: a missing path gives an empty typed table.

    Only a missing path is tolerated; any other read error is raised.
    """
    try:
        df = spark.read.schema(schema).options(**options).format(fmt).load(path)
        df.schema  # resolve now so that a missing path surfaces here
        return df
    except AnalysisException as err:
        if _is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header line and a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header; array columns are written as JSON text."""
    cols = [F.to_json(c.name).alias(c.name) if isinstance(c.dataType, (T.ArrayType, T.StructType)) else F.col(c.name)
            for c in df.schema.fields]
    df.select(cols).write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a result, replacing any earlier version at the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a stored table."""
    df.write.mode("append").parquet(path)


def stream_glob(path: str) -> str:
    """A path that a file stream source accepts for a single table file or a folder.

    A file stream needs a folder or a glob; a path ending in ``.parquet`` that names one file
    is turned into an equivalent one-file glob.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def add_column_if_missing(df: DataFrame, name: str, data_type: T.DataType) -> DataFrame:
    """Add a nullable column of the given type unless the frame already has it."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_where(df: DataFrame, assignments: dict, condition=None) -> DataFrame:
    """Set columns on all rows, or on rows matching ``condition``, as one projection."""
    if condition is None:
        return df.withColumns(assignments)
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


def land_files(spark: SparkSession, source: str, schema: T.StructType, out: str, fmt: str = "json", **options) -> DataFrame:
    """Land a batch of raw JSON or CSV files as bronze Parquet, keeping each record's file.

    Values are kept exactly as read with the declared schema; ``source_file`` names the file
    a record came from. The bronze folder is appended to, so earlier batches stay.
    """
    reader = spark.read.schema(schema).options(**options)
    if fmt == "csv":
        reader = reader.option("header", True)
    raw = reader.format(fmt).load(source)
    raw.select("*", F.col("_metadata.file_path").alias("source_file")).write.mode("append").parquet(out)
    return spark.read.parquet(out)
