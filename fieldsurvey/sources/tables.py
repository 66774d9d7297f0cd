"""Readers of landed tables: raw form layers, the site registry, the read matrix.

A landed data set is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``).  Column pruning and filters reach the Parquet
scan, since every reader returns a plain ``spark.read`` DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldsurvey import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed Parquet table."""
    return spark.read.parquet(table_path(folder, name))


def read_layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five raw form layers, keyed by layer name (survey, crew, envmeas, collection, filter)."""
    return {name: read_table(spark, folder, layer.table) for name, layer in schemas.LAYERS.items()}


class LandedLayers(Mapping):
    """The raw form layers of a folder by layer name, each opened only when it is asked for."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, schemas.LAYERS[name].table)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.LAYERS)

    def __len__(self) -> int:
        return len(schemas.LAYERS)


def read_site_registry(spark: SparkSession, folder: str, name: str = schemas.REGISTRY_TABLE) -> DataFrame:
    """The registered sites with their ten columns."""
    return read_table(spark, folder, name).select(*schemas.REGISTRY_COLUMNS)


def read_taxa_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A wide read matrix from Parquet, or from a headered CSV with any sample names.

    CSV sample columns are cast to long; a dotted or hyphenated sample name
    is kept exactly as written in the header.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    raw = (
        spark.read.option("header", True).option("maxColumns", 1_000_000)
        .option("enforceSchema", False).csv(path)
    )
    out = []
    for c in raw.columns:
        ref = F.col("`" + c.replace("`", "``") + "`")
        if c in schemas.TAXA_ID_COLUMNS:
            out.append(ref.cast("double").alias(c) if c == "Confidence" else ref.alias(c))
        else:
            out.append(ref.cast("double").cast("long").alias(c))
    return raw.select(*out)


# Quotes are doubled, null is an empty field and an empty text is ``""``, so all values come back.
CSV_OPTIONS = {
    "header": True, "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a folder of headered CSV files; an existing folder is an error."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that :func:`write_csv` wrote, with the same rows and values."""
    # Spark would take a quoted empty text for null, so it is read as a mark first.
    options = CSV_OPTIONS | {"emptyValue": "\1\2", "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    table = spark.read.schema(schema).options(**options).csv(path)
    texts = [f.name for f in schema.fields if f.dataType == StringType()]
    return table.withColumns({c: F.when(F.col(c) == "\1\2", "").otherwise(F.col(c)) for c in texts})
