"""Write attachment blobs (visit photos) to files, with a manifest.

Every attachment row gets a file name: the base name of its stored name
(text after the last ``/`` or ``\\``), so nothing can point outside the
target folder.  When different contents share a base name, each name gets
``_`` and the first 12 hex digits of its content's SHA-256 before the
extension; identical contents under one name are one file.

Only digests and names are shuffled (to find clashing names); the blobs are
written by the tasks that read them.  Several rows may write the same file
with the same bytes: each write goes to a private temporary name in the
target folder and is renamed into place, so a retried or duplicated task
leaves one whole file.  The target is a local or mounted folder or one that
Arrow's file systems open by its address (``hdfs://``, ``s3://``, ``gs://``,
``abfs://``); executors need the credentials or client library for it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.runtime import bounded_broadcast, ship_library, work_dir
from fieldsurvey.sources.tables import read_table

MANIFEST_COLUMNS = ["attachment_id", "rel_global_id", "file_name", "n_bytes", "sha256"]

# Base names that are not file names; they are replaced by ``attachment`` plus the digest.
_NOT_FILE_NAMES = ("", ".", "..")


def base_name(name: F.Column) -> F.Column:
    """Text after the last ``/`` or ``\\``."""
    return F.regexp_extract(name, r"([^/\\]*)$", 1)


def with_file_names(attachments: DataFrame, name_col: str = "att_name", blob_col: str = "data") -> DataFrame:
    """Adds ``file_name``, ``n_bytes`` and ``sha256`` to each attachment row."""
    digest = F.sha2(F.col(blob_col), 256)
    rows = attachments.withColumns({
        "_base": base_name(F.col(name_col)),
        "sha256": digest,
        "n_bytes": F.octet_length(blob_col).cast("long"),
    })
    rows = rows.withColumn(
        "_base",
        F.when(F.col("_base").isin(*_NOT_FILE_NAMES), F.concat(F.lit("attachment_"), F.substring("sha256", 1, 12)))
        .otherwise(F.col("_base")),
    )
    clashes = (
        rows.select("_base", "sha256").distinct()
        .groupBy("_base").agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1).select("_base", F.lit(True).alias("_clash"))
    )
    joined = rows.join(bounded_broadcast(clashes), "_base", "left")
    stem = F.regexp_extract("_base", r"^(.+)\.[^.]*$", 1)
    ext = F.regexp_extract("_base", r"^.+(\.[^.]*)$", 1)
    tag = F.concat(F.lit("_"), F.substring("sha256", 1, 12))
    tagged = F.when(stem == "", F.concat(F.col("_base"), tag)).otherwise(F.concat(stem, tag, ext))
    return joined.withColumn(
        "file_name", F.when(F.col("_clash"), tagged).otherwise(F.col("_base"))
    ).drop("_base", "_clash")


def _digest(files: fs.FileSystem, path: str) -> str:
    h = hashlib.sha256()
    with files.open_input_stream(path) as stream:
        while chunk := stream.read(1 << 20):
            h.update(chunk)
    return h.hexdigest()


def write_file(files: fs.FileSystem, folder: str, name: str, data: bytes, digest: str) -> None:
    """Write a whole file into a folder, unless it is there with this digest."""
    if name in _NOT_FILE_NAMES or "/" in name or "\\" in name:
        raise ValueError(f"file name {name!r} leaves the target folder")
    final = f"{folder}/{name}"
    there = files.get_file_info(final)
    if there.type == fs.FileType.File and there.size == len(data) and _digest(files, final) == digest:
        return
    temp = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(temp) as stream:
        stream.write(data)
    files.move(temp, final)


def _writer(target: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = fs.FileSystem.from_uri(target)
        files.create_dir(folder, recursive=True)
        for batch in batches:
            for name, data, digest in zip(batch["file_name"], batch["data"], batch["sha256"]):
                write_file(files, folder.rstrip("/"), name, bytes(data), digest)
            yield batch.drop(columns=["data"])

    return write


def export_attachment_files(attachments: DataFrame, target: str, manifest_path: str) -> DataFrame:
    """Write one file per distinct file name into ``target``; the manifest goes to ``manifest_path``.

    Returns the manifest read back from storage.
    """
    spark = attachments.sparkSession
    ship_library(spark)
    named = with_file_names(attachments)
    schema = ", ".join(f"{c} {t}" for c, t in (
        ("attachment_id", "string"), ("rel_global_id", "string"), ("file_name", "string"),
        ("n_bytes", "bigint"), ("sha256", "string"),
    ))
    written = named.select(*MANIFEST_COLUMNS, "data").mapInPandas(_writer(target), schema)
    written.write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path).select(*MANIFEST_COLUMNS)


def export_attachments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export the landed ``visit_attachment`` table's photos to ``target``."""
    run = work_dir(spark, "attachments")
    folder = target or f"{run}/files"
    attachments = read_table(spark, data_dir, schemas.ATTACHMENT_TABLE)
    return export_attachment_files(attachments, _address(folder), f"{run}/manifest")


def _address(path: str) -> str:
    """A folder's address as Arrow's file systems take it, from the forms that Spark takes."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    for spark_scheme, scheme in {"s3a://": "s3://", "s3n://": "s3://"}.items():
        if path.startswith(spark_scheme):
            return scheme + path[len(spark_scheme):]
    return path if "://" in path else os.path.abspath(path)
