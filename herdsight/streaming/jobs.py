"""Structured Streaming jobs over files that land in a folder.

* `score_request_stream`: prediction requests are read as they arrive,
  redelivered copies are dropped by streaming deduplication on the request
  id (state is one key per request), each micro-batch is validated and
  scored with the saved model, and the batch is written to the predictions
  table and, for rejected requests, to a quarantine table.  Both writes go to
  a folder named after the batch id and overwrite it, so a batch replayed
  after a stop replaces its own output: restarts lose and repeat nothing.
* `request_validation_stream`: the same deduplicated stream counts requests
  and invalid requests per arrival day; the complete (small) table of daily
  counts is rewritten after every batch.
* `ingest_extracts_stream`: yearly extracts are picked up as they land; the
  combined table is kept current by writing a new round as a partition when
  the merged schema is unchanged and all rounds when the new round changes it
  (fewer shared columns, wider types).  Which rounds have landed is recorded
  per batch and never rewritten, and a record that can't be read fails the
  batch, so no stored round is ever lost.

A table that lands may be one file or a folder of part files.

Checkpoints live under the caller's folder (by default under the session's
checkpoint folder), so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdsight.operators import requests as RQ
from herdsight.sources import extracts as X
from herdsight.sources import sinks

REQUESTS_FILE = "prediction_requests.parquet"
EXTRACT_GLOB = "survey_*.parquet"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests landing as Parquet in folder, deduplicated on request id.

    They are the files of the folder's request table or, with file_glob, all
    files of such names in the folder and its subfolders.
    """
    landing = folder if file_glob else f"{folder.rstrip('/')}/{REQUESTS_FILE}"
    options = {"recursiveFileLookup": True, "pathGlobFilter": file_glob or "*"}
    reader = spark.readStream.schema(spark.read.options(**options).parquet(landing).schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).dropDuplicates([RQ.REQUEST_ID])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def score_request_stream(spark: SparkSession, folder: str, model_uri: str | None = None,
                         output_uri: str | None = None, landing_dir: str | None = None,
                         file_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive; returns the predictions table after the available files.

    folder holds the reference tables (districts, survey extracts); requests
    are read from landing_dir, by default the same folder.
    """
    from herdsight.plans import models as M

    if model_uri is None:
        model_uri = M.model_path(spark, folder)
        if not sinks.exists(spark, f"{model_uri}/metadata"):
            M.train_boosted_regressor(spark, folder, write_outputs=False)
    root = output_uri or sinks.job_root(spark, folder) + "/request_scoring"
    predictions, quarantine = root + "/predictions", root + "/quarantine"
    model = PipelineModel.load(model_uri)
    from herdsight.operators.regression import feature_manifest
    inputs = feature_manifest(model)
    domains = M._domains(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = RQ.score_requests(batch, model, inputs, domains,
                                   keep=(RQ.REQUEST_ID, RQ.RECEIVED_AT))
        scored = scored.persist()
        scored.write.mode("overwrite").parquet(f"{predictions}/batch={batch_id}")
        (scored.where(F.size("errors") > 0)
               .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        scored.unpersist()

    stream = request_stream(spark, landing_dir or folder, file_glob, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", root + "/checkpoint")
               .trigger(availableNow=True).start())
    return spark.read.parquet(predictions).drop("batch")


def request_validation_stream(spark: SparkSession, folder: str, output_uri: str | None = None,
                              landing_dir: str | None = None, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily counts of distinct requests and invalid requests, by arrival date."""
    from herdsight.plans import models as M

    root = output_uri or sinks.job_root(spark, folder) + "/request_validation"
    table = root + "/daily"
    domains = M._domains(spark, folder)
    stream = RQ.with_errors(request_stream(spark, landing_dir or folder, file_glob,
                                           max_files_per_trigger), domains)
    daily = (stream.groupBy(F.to_date(RQ.RECEIVED_AT).alias("day"))
                   .agg(F.count("*").cast("bigint").alias("n_requests"),
                        F.count_if(F.size("errors") > 0).cast("bigint").alias("n_invalid")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(daily.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", root + "/checkpoint")
              .trigger(availableNow=True).start())
    return spark.read.parquet(table)


def ingest_extracts_stream(spark: SparkSession, folder: str, output_uri: str | None = None,
                           file_glob: str = EXTRACT_GLOB) -> DataFrame:
    """Keep the combined table current as yearly extracts (survey_<year>.parquet) land in folder."""
    root = output_uri or sinks.job_root(spark, folder) + "/combined_extracts"
    table, rounds_table = root + "/combined", root + "/rounds"

    def landed(batch_id: int) -> dict[int, str]:
        """The rounds that earlier batches have recorded."""
        if not sinks.exists(spark, rounds_table):
            return {}
        rows = spark.read.schema("year int, path string, batch long").parquet(rounds_table).where(F.col("batch") < batch_id)
        return {r["year"]: r["path"] for r in rows.orderBy("batch").collect()}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per round, however many part files it has: never data rows.
        extract = F.regexp_extract("path", r"^(.*/survey_(\d+)[^/]*)", 1)
        new = {int(r["year"]): r["path"] for r in batch.select(
            extract.alias("path"), F.regexp_extract("path", r"/survey_(\d+)[^/]*(/[^/]*)*$", 1).alias("year")).distinct().collect()}
        if not new:
            return
        before = landed(batch_id)
        rounds = {**before, **new}
        old_schema = (X.merged_schema({y: spark.read.parquet(p) for y, p in before.items()})
                      if before else None)
        extracts = {y: spark.read.parquet(p) for y, p in rounds.items()}
        new_schema = X.merged_schema(extracts)
        if old_schema == new_schema:
            part = X.merge_extracts(extracts, years=sorted(new))
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("year").parquet(table))
        else:
            (X.merge_extracts(extracts).write.mode("overwrite")
               .partitionBy("year").parquet(table))
        # A repeated batch replaces its own record only.
        spark.createDataFrame(sorted(new.items()), "year int, path string").coalesce(1) \
             .write.mode("overwrite").parquet(f"{rounds_table}/batch={batch_id}")

    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                  .option("recursiveFileLookup", True)
                  .load(f"{folder.rstrip('/')}/{file_glob}").select("path"))
    _run(files.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", root + "/checkpoint")
              .trigger(availableNow=True).start())
    return spark.read.parquet(table)
