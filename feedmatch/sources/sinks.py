"""Writing reconciliation results.

All writes replace earlier output (``mode("overwrite")``), so a rerun after a
stop leaves no partial files behind.  The reconciled table is written once as a
parquet staging table and every result set is derived from that copy: this cuts
the lineage (a lost executor recomputes from the staged table, not from both
feeds) and avoids recomputing the reconciliation for each of the four sinks.
"""

from __future__ import annotations

import csv
import io
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmatch.plans import analysis
from feedmatch.plans.reconcile import summarize
from feedmatch.sources.workdir import COMPACT

SUMMARY_SCHEMA = T.StructType([
    T.StructField("total_processor_rows", T.LongType()), T.StructField("total_ledger_rows", T.LongType()),
    T.StructField("matched_rows", T.LongType()), T.StructField("match_rate_pct", T.DoubleType()),
    T.StructField("exceptions_rows", T.LongType()),
])


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return a frame reading it back."""
    df.write.mode("overwrite").parquet(path, compression=COMPACT)
    return df.sparkSession.read.parquet(path)


# Nothing is trimmed and quotes inside a field are doubled, so a file reads back as it
# was written.  Empty texts read back as missing, which typed feeds make them anyway.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """A CSV folder; each file has a header.  Spark reads files in "gzip" back like plain ones."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)


def write_ordered_csv(df: DataFrame, order: Column, path: str) -> None:
    """One CSV file with a header, its rows in ``order`` (nulls last), in the new folder ``path``.

    Many tasks each sort and write a range of the rows.  Their files are then joined
    in order: by the file system itself where it can (HDFS), else by copying bytes
    through a small buffer.
    """
    spark = df.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    parts, target = hadoop.fs.Path(f"{path}/_ranges"), hadoop.fs.Path(f"{path}/part-00000.csv")
    files = parts.getFileSystem(conf)
    (df.orderBy(order.asc_nulls_last()).write.options(**{**CSV_OPTIONS, "header": False}).option("maxRecordsPerFile", 0).csv(parts.toString()))
    ranges = sorted((x.getPath() for x in files.listStatus(parts) if x.getPath().getName().startswith("part-") and x.getLen()), key=lambda x: x.getName())
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    out = files.create(target, True)
    out.write(bytearray(header.getvalue().encode()))
    if files.getScheme() == "hdfs":
        out.close()
        if ranges:
            array = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(ranges))
            for k, x in enumerate(ranges):
                array[k] = x
            files.concat(target, array)
    else:
        for x in ranges:
            part = files.open(x)
            hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            part.close()
        out.close()
    files.delete(parts, True)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV folder by header name and cast each column to the given type."""
    raw = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_result_sets(reconciled: DataFrame, out_dir: str, compression: str = "none") -> dict[str, str]:
    """Write matched, exceptions, unmatched_processor and unmatched_ledger as CSV folders."""
    paths = {}
    for name, select in analysis.RESULT_SETS.items():
        paths[name] = f"{out_dir}/{name}"
        write_csv(select(reconciled), paths[name], compression)
    return paths


def read_result_set(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A result set that ``export_run`` wrote, read back from its CSV files with the types it had."""
    return read_csv(spark, f"{out_dir}/{name}", spark.read.parquet(f"{out_dir}/_reconciled").schema)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """The one-row summary as a JSON object."""
    summary.coalesce(1).write.mode("overwrite").json(path)


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """A saved summary, indented or on one line; a missing key reads as null."""
    return spark.read.schema(SUMMARY_SCHEMA).option("multiLine", True).json(path)


def with_exception_types(summary: DataFrame, reconciled: DataFrame) -> DataFrame:
    """The summary and ``exceptions_by_type``, a map from reason code to rows (one entry per code)."""
    counts = analysis.exceptions_by_type(reconciled).agg(F.map_from_entries(F.collect_list(F.struct("exception_type", "count"))))
    return summary.withColumn("exceptions_by_type", counts.scalar())


def read_summary_figures(spark: SparkSession, path: str) -> DataFrame:
    """(metric, exception_type, value) of each number in a saved summary; one without exception types has none."""
    saved = spark.read.schema(T.StructType([*SUMMARY_SCHEMA.fields, T.StructField("exceptions_by_type", T.MapType(T.StringType(), T.LongType()))])) \
        .option("multiLine", True).json(path)
    figure = lambda metric, code, value: F.struct(F.lit(metric).alias("metric"), code.cast("string").alias("exception_type"), value.cast("double").alias("value"))
    totals = F.array(*[figure(f.name, F.lit(None), F.col(f.name)) for f in SUMMARY_SCHEMA.fields])
    types = F.transform(F.map_entries("exceptions_by_type"), lambda e: figure("exceptions_by_type", e["key"], e["value"]))
    return saved.select(F.inline(F.concat(totals, F.coalesce(types, F.slice(totals, 1, 0)))))


def export_run(reconciled: DataFrame, out_dir: str, compression: str = "none") -> dict[str, str]:
    """Stage the reconciled rows, write the four result sets and the summary; returns their paths."""
    staged = stage(reconciled, f"{out_dir}/_reconciled")
    paths = write_result_sets(staged, out_dir, compression)
    paths["summary"] = f"{out_dir}/summary.json"
    write_summary_json(with_exception_types(summarize(staged), staged), paths["summary"])
    return paths


def write_params(spark: SparkSession, params: dict, path: str) -> None:
    """Record run parameters beside an output, as one JSON document."""
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def publish_tables(reconciled: DataFrame, database: str, location: str) -> dict[str, str]:
    """Publish the four result sets as named catalog tables, replacing earlier ones.

    Each run writes to a folder of its own under ``location``.  Only when all four
    sets are there do the names move on to them, so a run that stops halfway leaves
    the earlier tables as they were.  Earlier runs' folders stay until somebody
    removes them.
    """
    spark = reconciled.sparkSession
    run = f"{location}/run-{uuid.uuid4().hex[:12]}"
    staged = stage(reconciled, f"{run}/reconciled")
    for name, select in analysis.RESULT_SETS.items():
        select(staged).write.parquet(f"{run}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {name: f"{database}.{name}" for name in analysis.RESULT_SETS}
    for name, table in names.items():
        if spark.catalog.tableExists(table) and spark.table(table).dtypes == staged.dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{run}/{name}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{run}/{name}'")
    return names
