"""Zipped CSV exports of the survey form: parse, land and summarise.

Each archive holds one headered CSV per form layer.  Archives are parsed on
the executors, one archive at a time, inside ``mapInPandas``: the zip is
opened in memory and each file is read with Python's ``csv`` module, which
handles quoted fields with doubled quotes and line breaks.  Everything after
that (renaming to the layer's columns, casting, counting, landing) is plain
Spark.

Parsing rules:

* columns are found by header name; unknown extra columns are ignored, and a
  file lacking a required header is quarantined (it yields no data rows);
* inside a field, each line break (CRLF, CR or LF) becomes one space and
  undecodable bytes are dropped; a row that needed either repair counts as
  repaired;
* empty fields and ``NaN`` become null.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, LongType, StringType, StructField, StructType,
)

from fieldsurvey import schemas
from fieldsurvey.runtime import ship_library, work_dir
from fieldsurvey.schemas import Layer
from fieldsurvey.sources.tables import read_table

# Export file name of each layer inside an archive, by layer name.
LAYER_FILES = {
    "survey": "field_visit_v14_0.csv",
    "crew": "visit_crew_1.csv",
    "envmeas": "visit_envmeas_2.csv",
    "collection": "visit_collection_3.csv",
    "filter": "visit_filter_4.csv",
}

# Field values read as missing.
NULL_FIELDS = ("", "NaN")

# Kinds of parsed records.
ROW, MISSING_HEADER, MISSING_FILE, BAD_ARCHIVE = "row", "missing_header", "missing_file", "bad_archive"

PARSED_SCHEMA = StructType([
    StructField("archive_name", StringType()),
    StructField("export_date", DateType()),
    StructField("layer", StringType()),
    StructField("file_name", StringType()),
    StructField("kind", StringType()),
    StructField("row_no", LongType()),
    StructField("fields", ArrayType(StringType())),
    StructField("repaired", BooleanType()),
    StructField("problem", StringType()),
])

_LINE_BREAK = re.compile(r"\r\n|\r|\n")
# Undecodable bytes survive decoding as lone surrogates (``surrogateescape``).
_BAD_BYTES = re.compile("[\udc80-\udcff]")

# Rows emitted per pandas batch, so one large archive never sits whole in memory.
_BATCH_ROWS = 20_000


def parsed_columns(layer: Layer) -> list[str]:
    """Columns of a parsed layer file: the layer's columns and ``objectid``."""
    return ["objectid", *layer.columns]


def _header_index(layer: Layer) -> list[tuple[str, str]]:
    """(export header, column) pairs in the order of :func:`parsed_columns`."""
    return [("ObjectID", "objectid"), *layer.export_headers]


def repair(value: str) -> tuple[str | None, bool]:
    """A field without line breaks and undecodable bytes, null if nothing is left, and whether it changed."""
    fixed = _BAD_BYTES.sub("", value)
    fixed = _LINE_BREAK.sub(" ", fixed)
    changed = fixed != value
    return (None if fixed in NULL_FIELDS else fixed), changed


def open_layer_file(data: bytes) -> tuple[list[str] | None, Iterator[list[str]]]:
    """Header (None for an empty file) and records of a layer file; blank lines are no records."""
    text = data.decode("utf-8", errors="surrogateescape")
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    reader = csv.reader(io.StringIO(text, newline=""), doublequote=True, strict=False)
    header = next(reader, None)
    return header and [_BAD_BYTES.sub("", h).strip() for h in header], (r for r in reader if r and r != [""])


def header_problem(header: list[str] | None, layer: Layer) -> str | None:
    """Why a header doesn't fit a layer; ``ObjectID`` is the only one that may be absent."""
    if header is None:
        return "empty file"
    missing = [h for h, _ in layer.export_headers if h not in header]
    return "missing header(s): " + ", ".join(missing) if missing else None


def parse_layer_file(data: bytes, layer: Layer) -> Iterator[tuple]:
    """Parse one layer file; yields (kind, row_no, fields, repaired, problem)."""
    header, records = open_layer_file(data)
    problem = header_problem(header, layer)
    if problem:
        yield (MISSING_HEADER, None, None, None, problem)
        return
    picks = [header.index(h) if h in header else None for h, _ in _header_index(layer)]
    for row_no, record in enumerate(records):
        fields, repaired = [], False
        for p in picks:
            if p is None or p >= len(record):
                fields.append(None)
                continue
            value, changed = repair(record[p])
            repaired = repaired or changed
            fields.append(value)
        yield (ROW, row_no, fields, repaired, None)


def layer_files(content: bytes) -> Iterator[tuple[str, str, bytes | None, str | None, str | None]]:
    """(layer, file name, data, kind of fault, problem) of the five files of an archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {m.rsplit("/", 1)[-1]: m for m in archive.namelist()}
    except zipfile.BadZipFile as err:
        for layer_name, file_name in LAYER_FILES.items():
            yield layer_name, file_name, None, BAD_ARCHIVE, str(err)
        return
    for layer_name, file_name in LAYER_FILES.items():
        member = members.get(file_name)
        if member is None:
            yield layer_name, file_name, None, MISSING_FILE, "file not in archive"
            continue
        try:
            yield layer_name, file_name, archive.read(member), None, None
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as err:
            yield layer_name, file_name, None, BAD_ARCHIVE, f"damaged file: {err}"


def _parse_archive(name: str, day, content: bytes) -> Iterator[tuple]:
    for layer_name, file_name, data, fault, reason in layer_files(content):
        if data is None:
            yield (name, day, layer_name, file_name, fault, None, None, None, reason)
            continue
        for kind, row_no, fields, repaired, problem in parse_layer_file(data, schemas.LAYERS[layer_name]):
            yield (name, day, layer_name, file_name, kind, row_no, fields, repaired, problem)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in PARSED_SCHEMA.fields]
    for batch in batches:
        for name, day, content in zip(batch["archive_name"], batch["export_date"], batch["content"]):
            out = []
            for rec in _parse_archive(name, day, bytes(content)):
                out.append(rec)
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=cols)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=cols)


def export_date_of(archive_name: F.Column, fallback: F.Column | None = None) -> F.Column:
    """The export day written in an archive name ``<item>_CSV_14_<yyyyMMdd>_<n>.zip``."""
    digits = F.regexp_extract(archive_name, r"_(\d{8})_[^_]*$", 1)
    parsed = F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
    return parsed if fallback is None else F.coalesce(parsed, fallback)


def parse_archives(archives: DataFrame) -> DataFrame:
    """One row per parsed CSV record, plus one row per quarantined or absent file.

    ``archives`` needs ``archive_name`` and ``content`` (zip bytes) and may
    carry ``export_date``; the date in the archive name wins over it.  The
    result has the columns of :data:`PARSED_SCHEMA`.  Works on batch and
    streaming frames alike.
    """
    day = F.col("export_date").cast("date") if "export_date" in archives.columns else F.lit(None).cast("date")
    parsed = archives.select("archive_name", day.alias("export_date"), "content").mapInPandas(
        _parse_batches, PARSED_SCHEMA
    )
    return parsed.withColumn("export_date", export_date_of(F.col("archive_name"), F.col("export_date")))


def summarise(parsed: DataFrame) -> DataFrame:
    """Rows parsed and rows repaired per archive and layer (zero for a quarantined file)."""
    is_row = F.col("kind") == ROW
    return parsed.groupBy("archive_name", "export_date", "layer", "file_name").agg(
        F.count_if(is_row).cast("long").alias("n_rows"),
        F.count_if(is_row & F.col("repaired")).cast("long").alias("n_repaired"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files that produced no rows because of a missing header, file or a broken zip."""
    return parsed.where(F.col("kind") != ROW).select(
        "archive_name", "export_date", "layer", "file_name", "kind", "problem"
    )


def land_layer(parsed: DataFrame, layer: Layer) -> DataFrame:
    """The parsed rows of one layer as a typed table tagged with archive and export date."""
    cols = parsed_columns(layer)
    rows = parsed.where((F.col("kind") == ROW) & (F.col("layer") == layer.name))
    typed = []
    for i, c in enumerate(cols):
        raw = F.col("fields")[i]
        kind = "bigint" if c == "objectid" else layer.type_of(c)
        if kind == "string":
            typed.append(raw.alias(c))
        elif kind in ("int", "bigint"):
            typed.append(F.expr(f"try_cast(try_cast(fields[{i}] AS double) AS {kind})").alias(c))
        else:
            typed.append(F.expr(f"try_cast(fields[{i}] AS {kind})").alias(c))
    return rows.select(*typed, "archive_name", "export_date")


def ingest_archives(
    spark: SparkSession, archives: DataFrame, target: str, partitions: int | None = None
) -> DataFrame:
    """Parse every archive once, land the five layers, quarantine and summary under ``target``.

    The parsed records are written once to ``target/_parsed`` and everything
    else is derived from that copy, so the zips are read a single time and a
    lost executor never forces a re-parse.  Archives are spread over
    ``partitions`` tasks by name.  Returns the summary read back from storage.
    """
    ship_library(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    spread = archives.repartition(n, "archive_name")
    parsed_path = f"{target}/_parsed"
    parse_archives(spread).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    for layer in schemas.LAYERS.values():
        land_layer(parsed, layer).write.mode("overwrite").parquet(f"{target}/{layer.table}")
    quarantine(parsed).write.mode("overwrite").parquet(f"{target}/_quarantine")
    summarise(parsed).write.mode("overwrite").parquet(f"{target}/_summary")
    return spark.read.parquet(f"{target}/_summary").select(*SUMMARY_COLUMNS)


SUMMARY_COLUMNS = ["archive_name", "export_date", "layer", "file_name", "n_rows", "n_repaired"]


def ingest_export_archives(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the landed ``export_archive`` table into a fresh folder on shared storage."""
    out = target or work_dir(spark, "archives")
    return ingest_archives(spark, read_table(spark, data_dir, schemas.ARCHIVE_TABLE), out)
