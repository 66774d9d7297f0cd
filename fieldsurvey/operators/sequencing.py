"""Sequenced samples: where their variants were found, what controls hold, how much samples differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import columns as X
from fieldsurvey.operators.curate import CuratedTables, clean_filter_join, drop_all_blank
from fieldsurvey.operators.profiles import water_sample_conditions
from fieldsurvey.operators.taxa import melt_taxa, sample_columns
from fieldsurvey.runtime import bounded_broadcast


def sample_sites(samples: DataFrame, curated: CuratedTables) -> DataFrame:
    """Field samples with the visit that their filter, or else their core, was taken on.

    ``samples`` names a filter or a core per sample.  Only these are joined to
    their visits.
    """
    field = X.blank_to_null(samples).where("control_type is null")
    filters = curated.normalize_filter.join(
        bounded_broadcast(field.select("filter_global_id").where("filter_global_id is not null").distinct()), "filter_global_id", "left_semi"
    )
    place = ["site_id", "survey_date", "survey_year"]
    by_filter = clean_filter_join(filters, curated.normalize_collection, curated.survey_full).select("filter_global_id", *place)
    cores = field.where("filter_global_id is null").select("sample_id", F.col("core_global_id").alias("collection_global_id"))
    by_core = curated.survey_collection_join.select("collection_global_id", *place)
    found = field.join(by_filter, "filter_global_id").select("sample_id", *place).union(
        by_core.join(bounded_broadcast(cores), "collection_global_id").select("sample_id", *place)
    )
    return found.where("site_id is not null and survey_date is not null").withColumn("season", X.season("survey_date"))


def taxon_occurrences(matrix: DataFrame, samples: DataFrame, curated: CuratedTables) -> DataFrame:
    """Samples, variants and reads of each taxon per site, year and season."""
    keys = ["Taxon", "site_id", "survey_year", "season"]
    reads = melt_taxa(matrix).where("num_reads > 0").join(bounded_broadcast(sample_sites(samples, curated)), "sample_id")
    return reads.groupBy(*keys).agg(
        F.countDistinct("sample_id").alias("n_samples"), F.countDistinct("ASV_ID").alias("n_variants"), F.sum("num_reads").alias("n_reads")
    )


def taxon_conditions(matrix: DataFrame, samples: DataFrame, curated: CuratedTables) -> DataFrame:
    """Range and mean of the water conditions in which each taxon was found.

    Only field samples of filtered water with known conditions count.  In the
    mean a sample weighs as much as the taxon's share of its reads, so deeply
    sequenced samples don't outweigh others.
    """
    field = bounded_broadcast(
        X.blank_to_null(samples).where("control_type is null and filter_global_id is not null").select("sample_id", "filter_global_id")
    )
    waters = drop_all_blank(curated.normalize_filter, ["filter_type", "filter_label"]).join(field, "filter_global_id").select(
        "sample_id", F.col("filter_ParentGlobalID").alias("collection_global_id")
    )
    sampled = curated.survey_collection_join.join(waters, "collection_global_id", "left_semi")
    values = waters.join(water_sample_conditions(sampled, curated.survey_envmeas_join), "collection_global_id")
    reads = melt_taxa(matrix).where("num_reads > 0").join(field, "sample_id", "left_semi").groupBy("sample_id", "Taxon").agg(F.sum("num_reads").alias("reads"))
    share = F.col("reads") / F.sum("reads").over(Window.partitionBy("sample_id"))
    found = reads.withColumn("share", share).join(values.select("sample_id", "variable", "value"), "sample_id")
    return found.groupBy("Taxon", "variable").agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        (F.sum(F.col("share") * F.col("value")) / F.sum("share")).alias("weighted_mean"),
    )


def control_samples(samples: DataFrame, curated: CuratedTables) -> DataFrame:
    """``sample_id`` of laboratory controls and of samples whose water or core was a control."""
    named = X.blank_to_null(samples)
    waters = curated.normalize_filter.join(bounded_broadcast(named.where("filter_global_id is not null")), "filter_global_id").select(
        "sample_id", F.col("filter_ParentGlobalID").alias("collection_global_id"), F.lit("water").alias("kind")
    )
    cores = named.where("core_global_id is not null").select("sample_id", F.col("core_global_id").alias("collection_global_id"), F.lit("core").alias("kind"))
    answer = F.when(F.col("kind") == "water", F.col("water_control")).otherwise(F.col("core_control"))
    taken = curated.normalize_collection.join(bounded_broadcast(waters.union(cores)), "collection_global_id").where(F.lower(answer) == "yes")
    return named.where("control_type is not null").select("sample_id").union(taken.select("sample_id")).distinct()


def variants_in_controls(matrix: DataFrame, samples: DataFrame, curated: CuratedTables) -> DataFrame:
    """Variants with reads in any control: samples and reads among controls and among field samples."""
    controls = bounded_broadcast(control_samples(samples, curated).withColumn("control", F.lit(True)))
    reads = melt_taxa(matrix).where("num_reads > 0").join(controls, "sample_id", "left")
    control, field = F.col("control").isNotNull(), F.col("control").isNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("num_reads"))), F.lit(0))
    return reads.groupBy("ASV_ID", "Taxon").agg(
        F.count_if(control).alias("n_controls"), total(control).alias("control_reads"),
        F.count_if(field).alias("n_field_samples"), total(field).alias("field_reads"),
    ).where("n_controls > 0")


def sample_dissimilarity(matrix: DataFrame) -> DataFrame:
    """Shared variants and the part of their composition in which every two samples differ.

    Tasks compare all samples over their own variants with numpy, and only sums
    per pair of samples are shuffled: no pairs are made per variant.
    """
    reads = lambda c: F.greatest(F.coalesce(F.col("`" + c.replace("`", "``") + "`").cast("double"), F.lit(0.0)), F.lit(0.0))
    columns = sample_columns(matrix)
    names = "sample_a string, sample_b string, n_shared long, dissimilarity double"
    if not columns:
        return matrix.sparkSession.createDataFrame([], names)
    totals = matrix.agg(*[F.sum(reads(c)).alias(f"c{k}") for k, c in enumerate(columns)]).first()
    kept = sorted((c, total) for c, total in zip(columns, totals) if total)
    if len(kept) < 2:
        return matrix.sparkSession.createDataFrame([], names)
    sizes = np.array([total for _, total in kept])
    labels = np.array([c for c, _ in kept])
    one, two = np.triu_indices(len(kept), 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, common = np.zeros(len(one), np.int64), np.zeros(len(one))
        for batch in batches:
            parts = np.stack([column.to_numpy() for column in batch.columns], 1) / sizes
            held = (parts > 0).astype(np.float64)
            shared += np.rint((held.T @ held)[one, two]).astype(np.int64)
            for k in range(len(sizes) - 1):
                at = np.searchsorted(one, k)
                common[at:at + len(sizes) - 1 - k] += np.minimum(parts[:, k:k + 1], parts[:, k + 1:]).sum(0)
        yield pa.record_batch({"pair": pa.array(np.arange(len(one))), "n_shared": pa.array(shared), "common": pa.array(common)})

    sums = matrix.select(*[reads(c).alias(f"c{k}") for k, (c, _) in enumerate(kept)]).mapInArrow(
        compare, "pair long, n_shared long, common double"
    ).groupBy("pair").agg(F.sum("n_shared").alias("n_shared"), F.sum("common").alias("common"))
    pairs = matrix.sparkSession.createDataFrame(
        list(zip(range(len(one)), labels[one].tolist(), labels[two].tolist())), "pair long, sample_a string, sample_b string"
    )
    apart = F.round(F.greatest(F.lit(1.0) - F.col("common"), F.lit(0.0)), 6)
    return pairs.join(sums, "pair").select("sample_a", "sample_b", "n_shared", apart.alias("dissimilarity"))
