"""Barcodes of filters and subcores: which sample a scanned tube holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.functions import columns as X
from fieldsurvey.operators.curate import subcored

_NUMBERED = r"(?s)^(.*?)([0-9]{1,37})$"


def barcode(c: Column | str) -> Column:
    """A barcode as scanners give it: upper case, no white space around it, null if empty."""
    return F.nullif(F.upper(X.trimmed(c)), F.lit(""))


def core_ranges(collection_visit: DataFrame) -> DataFrame:
    """Cores with subcores, the barcodes that they span, and why a range is unusable (else null)."""
    cores = subcored(collection_visit).where("number_subcores > 0").select(
        "collection_global_id", "site_id", "survey_date", "number_subcores",
        barcode("min_subcore_barcode").alias("first_barcode"), barcode("max_subcore_barcode").alias("last_barcode"),
    )
    part = lambda c, k: F.regexp_extract(c, _NUMBERED, k)
    cores = cores.withColumns({
        "stem": part("first_barcode", 1), "digits": part("first_barcode", 2), "last_stem": part("last_barcode", 1), "last_digits": part("last_barcode", 2),
    })
    number = lambda c: F.col(c).try_cast("decimal(37,0)")
    problem = (
        F.when(F.col("first_barcode").isNull() | F.col("last_barcode").isNull(), "barcode missing")
        .when((F.col("digits") == "") | (F.col("last_digits") == ""), "barcode without a number at its end")
        .when((F.col("stem") != F.col("last_stem")) | (F.length("digits") != F.length("last_digits")), "first and last barcode of different form")
        .when(number("last_digits") - number("digits") + 1 != F.col("number_subcores"), "range differs from the number of subcores")
    )
    return cores.withColumns({"first_number": number("digits"), "problem": problem})


def unusable_cores(collection_visit: DataFrame) -> DataFrame:
    """Cores whose subcore barcodes can't be told, with the reason."""
    return core_ranges(collection_visit).where("problem is not null").select(
        "collection_global_id", "first_barcode", "last_barcode", "number_subcores", "problem"
    )


def barcode_register(filter_view: DataFrame, collection_visit: DataFrame) -> DataFrame:
    """One row per barcode and the filter or core that claims it, with the number of claims.

    Claims are counted by an aggregation and joined back, so that a barcode
    typed into very many records isn't gathered in one task.
    """
    filters = filter_view.select(
        barcode("filter_barcode").alias("barcode"), F.lit("filter").alias("sample_kind"), F.col("gid").alias("source_global_id"), "site_id", "survey_date"
    ).where("barcode is not null")
    cores = core_ranges(collection_visit).where("problem is null").withColumn("step", F.explode(F.sequence(F.lit(1), F.col("number_subcores"))))
    number = (F.col("first_number") + F.col("step") - 1).cast("decimal(37,0)").cast("string")
    subcores = cores.select(
        F.concat("stem", F.lpad(number, F.length("digits"), F.lit("0"))).alias("barcode"), F.lit("subcore").alias("sample_kind"),
        F.col("collection_global_id").alias("source_global_id"), "site_id", "survey_date",
    )
    claims = filters.union(subcores)
    return claims.join(claims.groupBy("barcode").agg(F.count(F.lit(1)).alias("n_sources")), "barcode").select(*claims.columns, "n_sources")
