"""Sinks: headered CSV folders, Parquet tables and saved models.

Paths are URIs of any Hadoop file system (file://, hdfs://, s3a://).  Writes
overwrite and run in parallel, one part file per task; a single part file is
opt-in because it funnels the whole table through one task.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdsight.functions.columns import col


def write_csv(df: DataFrame, uri: str, single_file: bool = False) -> str:
    """Overwrite uri with headered CSV parts (one part when single_file)."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(uri))
    return uri


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV with inferred types, or with the types that schema gives its columns by name.

    Quotes are doubled inside quoted fields, which may hold line breaks; white
    space stays, and an empty field is NULL.
    """
    if schema is None:
        return _csv_reader(spark).option("inferSchema", True).csv(uri)
    header = _csv_reader(spark).csv(uri).columns
    return _csv_reader(spark).schema(T.StructType([schema[c] for c in header])).csv(uri)


def read_damaged_csv(spark: SparkSession, uri: str, schema: T.StructType, parsed_uri: str) -> tuple[DataFrame, DataFrame]:
    """Headered CSV of which some records are broken: (sound records, broken ones).

    A broken record has too few or too many fields for the header, or a value that does not fit its
    column.  Broken ones come as first_field, problem and record, the whole text.  Both are read from
    parsed_uri, where the parsed records are stored first: a reader of some columns would check only those.
    """
    fields = [schema[c] for c in _csv_reader(spark).csv(uri).columns]
    record = "_broken_record"
    while record in schema.names:
        record = "_" + record
    whole = T.StructType([*fields, T.StructField(record, T.StringType())])
    parsed = _csv_reader(spark).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", record).schema(whole).csv(uri)
    rows = spark.read.schema(whole).parquet(write_table(parsed, parsed_uri))
    commas = F.regexp_count(F.regexp_replace(F.col(record), '"[^"]*"', ""), F.lit(","))
    problem = F.when(commas + 1 < len(fields), "too few fields").when(commas + 1 > len(fields), "too many fields").otherwise("bad value")
    broken = F.col(record).isNotNull()
    return rows.where(~broken).drop(record), rows.where(broken).select(col(fields[0].name).cast("string").alias("first_field"), problem.alias("problem"), F.col(record).alias("record"))


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                 .option("lineSep", "\n").option("maxCharsPerColumn", -1))


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder is there; any other trouble with the file system is raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def version(spark: SparkSession, uris: list[str]) -> str:
    """A text that changes when a file under one of the paths is replaced, added or removed."""
    conf, found = spark._jsparkSession.sessionState().newHadoopConf(), []
    for uri in uris:
        path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def write_table(df: DataFrame, uri: str, partition_by=None) -> str:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(uri)
    return uri


def write_bucketed(df: DataFrame, uri: str, keys, order, n_buckets: int) -> str:
    """Write df to one Parquet file per bucket of keys, each sorted; `read_bucketed` reads them back."""
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(n_buckets, *keys).write.format("parquet").mode("overwrite").option("path", uri)
       .bucketBy(n_buckets, *keys).sortBy(*order).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files stay: the table only points to them
    return uri


def read_bucketed(spark: SparkSession, uri: str, keys, order, n_buckets: int) -> DataFrame:
    """Rows of `write_bucketed`, with the same keys, order and number of buckets.

    Spark knows how they lie, so windows, joins and groups by these keys read them without a shuffle.
    """
    def names(columns):
        return ", ".join(f"`{c}`" for c in columns)

    name = f"bucketed_{uuid.uuid4().hex}"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(uri).schema)
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({names(keys)}) SORTED BY ({names(order)}) "
              f"INTO {n_buckets} BUCKETS LOCATION '{uri}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def save_model(model: PipelineModel, uri: str) -> str:
    model.write().overwrite().save(uri)
    return uri


def load_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)


def job_root(spark: SparkSession, base_dir: str) -> str:
    """A folder for a job's outputs: under the session's checkpoint (or warehouse) folder,
    one subfolder per input folder so runs over different inputs never mix."""
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse")
    place = base_dir.rstrip("/") if ":/" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return root.rstrip("/") + f"/herdsight-jobs/{tag}"


def new_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """A path under the job folder that no earlier run has used."""
    return f"{job_root(spark, base_dir)}/{name}/{uuid.uuid4().hex}"
