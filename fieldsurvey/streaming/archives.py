"""Continuous ingest of export archives as they land.

Archives arrive as Parquet files of ``archive_name, item_id, export_date,
content`` rows in a landing folder.  The stream drops archive names it has
already seen (the names live in the query's state store, one small key per
archive, kept across restarts by the checkpoint), parses the new archives on
the executors and hands each micro-batch to :func:`_write_batch`.

Every micro-batch writes into folders named by its batch id with
``overwrite``, so a batch replayed after a failure replaces its own earlier
attempt instead of adding rows twice.  The union of all batch folders is then
exactly the batch ingest of every archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldsurvey import schemas
from fieldsurvey.runtime import is_folder, ship_library, work_dir
from fieldsurvey.sources.archives import SUMMARY_COLUMNS, land_layer, parse_archives, summarise
from fieldsurvey.sources.tables import table_path


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed_path = f"{target}/_parsed/batch_id={batch_id}"
        parse_archives(batch).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        for layer in schemas.LAYERS.values():
            land_layer(parsed, layer).write.mode("overwrite").parquet(
                f"{target}/{layer.table}/batch_id={batch_id}"
            )
        summarise(parsed).write.mode("overwrite").parquet(f"{target}/_summary/batch_id={batch_id}")

    return write


def start_archive_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    pattern: str = "*.parquet",
):
    """Start the ingest stream from the landing folder ``source`` into ``target``.

    Files of ``source`` (and of its subfolders) whose names match
    ``pattern`` are archive batches.

    ``checkpoint`` keeps the stream's progress and the set of archive names
    already processed; restarting with the same checkpoint resumes where the
    last run stopped.  With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running.
    """
    ship_library(spark)
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}
    schema = spark.read.options(**options).parquet(source).schema
    arriving = (
        spark.readStream.schema(schema)
        .options(**options)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    fresh = arriving.dropDuplicates(["archive_name"])
    writer = (
        fresh.writeStream.foreachBatch(_write_batch(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows parsed per archive and layer over every batch written so far."""
    return spark.read.parquet(f"{target}/_summary").select(*SUMMARY_COLUMNS)


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the stream over the landed ``export_archive`` table until it is drained.

    Without ``checkpoint`` a fresh folder on shared storage is used, so each
    call is a clean run; passing the same ``checkpoint`` and ``target`` again
    resumes and never counts an archive twice.  The table may be one file or
    a folder of files, of which a batch takes as many as the session runs tasks.
    """
    out = target or work_dir(spark, "archive-stream")
    progress = checkpoint or f"{out}/_checkpoint"
    table = table_path(data_dir, schemas.ARCHIVE_TABLE)
    source, pattern = (table, "*") if is_folder(spark, table) else (data_dir, table.rsplit("/", 1)[1])
    batch_files = max(spark.sparkContext.defaultParallelism, 1)
    query = start_archive_stream(spark, source, out, progress, files_per_trigger=batch_files, pattern=pattern)
    query.awaitTermination()
    return read_stream_summary(spark, out)

