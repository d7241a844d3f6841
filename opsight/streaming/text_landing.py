"""Landing of raw records that arrive as JSON-lines or CSV files.

Both formats go into one typed bronze table. A record that doesn't fit the declared schema is
kept apart with its raw text, so that it can be mended and sent again; none of its values lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsight.streaming.common import read_output, with_trigger

RAW = "_raw_record"
FILES_A_BATCH = 1000
# quotes are doubled inside quoted text, which may hold line breaks and outer white space
CSV_OPTIONS = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def land_text(spark: SparkSession, source: str, fmt: str, schema: T.StructType, out: str, checkpoint: str,
              schedule: str | None = None, max_files: int = FILES_A_BATCH):
    """Start a stream that lands the files of a folder; returns the query.

    ``fmt`` is 'json' (one object a line) or 'csv' (with a header that names the schema's columns
    in order; a file with another header stops the stream). A field that is missing, null or, in
    CSV, empty lands as null. Each batch has a folder of its own below ``out``, so one that is
    repeated after a failure replaces itself. Streams of both formats may share ``out``, but not
    their checkpoint.
    """
    if fmt not in ("json", "csv"):
        raise ValueError(f"expected json or csv, not {fmt}")
    reader = (spark.readStream.schema(T.StructType([*schema.fields, T.StructField(RAW, T.StringType())]))
              .option("columnNameOfCorruptRecord", RAW).option("mode", "PERMISSIVE").option("maxFilesPerTrigger", max_files))
    records = reader.options(**(CSV_OPTIONS if fmt == "csv" else {})).format(fmt).load(source)
    fits = F.col(RAW).isNull()
    rows = records.select(*[F.when(fits, F.col(c)).alias(c) for c in schema.names], RAW,
                          F.col("_metadata.file_path").alias("source_file"), fits.alias("readable"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("readable").parquet(f"{out}/source_format={fmt}/batch_id={batch_id}")

    return with_trigger(rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), schedule).start()


def _stored(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    fields = [(RAW, T.StringType()), ("source_file", T.StringType()), ("source_format", T.StringType()),
              ("batch_id", T.LongType()), ("readable", T.BooleanType())]
    return read_output(spark, out, T.StructType([*schema.fields, *[T.StructField(*f) for f in fields]]))


def landed_records(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The bronze table: typed records with the format and name of the file that each came in."""
    return _stored(spark, out, schema).where("readable").select(*schema.names, "source_format", "source_file")


def unreadable_records(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Records that didn't fit the schema: raw text, format and file name."""
    return _stored(spark, out, schema).where("not readable").select(F.col(RAW).alias("raw_record"), "source_format", "source_file")
