"""Taxonomic levels, diversity, barcodes and conflicting records on small rows made up for these tests."""

from __future__ import annotations

from math import comb, isclose, log

import pytest
from pyspark.sql import functions as F

from fieldsurvey.operators import barcodes, taxa
from fieldsurvey.operators.conflicts import record_conflicts
from fieldsurvey.operators.curate import from_normalized
from fieldsurvey.operators.profiles import water_sample_conditions


def matrix(spark, rows, samples):
    return spark.createDataFrame(rows, "ASV_ID string, Taxon string, Confidence double, Sequence string, " + ", ".join(f"{s} long" for s in samples))


def test_lineages_end_before_the_first_empty_rank(spark):
    rows = spark.createDataFrame([(" d; p ;\tc",), ("d;;c",), (";p",), ("",), ("Unassigned",), ("d",)], "taxon string")
    found = [r[0] for r in rows.select(taxa.lineage_levels("taxon")).collect()]
    assert found == [["d", "d;p", "d;p;c"], ["d"], ["Unassigned"], ["Unassigned"], ["Unassigned"], ["d"]]


def test_levels_keep_equal_names_apart_and_add_up(spark):
    reads = taxa.level_reads(matrix(spark, [
        ("a", "x;same", 1.0, "A", 6, None), ("b", "y;same", 1.0, "C", 2, 0), ("c", "x", 1.0, "G", 2, -1),
    ], ["s1", "s2"]))
    found = {(r.sample_id, r.lineage): (r.level, r.n_variants, r.n_reads, r.perc) for r in reads.collect()}
    assert found == {
        ("s1", "x"): (1, 2, 8, 80.0), ("s1", "x;same"): (2, 1, 6, 60.0), ("s1", "y"): (1, 1, 2, 20.0), ("s1", "y;same"): (2, 1, 2, 20.0),
    }


@pytest.mark.parametrize("depth", [1, 7, 10, 19])
def test_expected_variants_are_exact(spark, depth):
    reads = [10, 5, 1, 1, 2, 0]
    table = matrix(spark, [(f"v{k}", "t", 1.0, "A", n, 3 if k == 0 else None) for k, n in enumerate(reads)], ["deep", "one"])
    found = {r.sample_id: r for r in taxa.sample_diversity(table, depth).collect()}
    want = sum(1 - comb(19 - n, depth) / comb(19, depth) for n in reads if n)
    assert isclose(found["deep"].rarefied_variants, want, rel_tol=1e-12) and found["deep"].n_variants == 5
    assert isclose(found["deep"].shannon, -sum(n / 19 * log(n / 19) for n in reads if n), rel_tol=1e-12)
    assert (found["one"].shannon, found["one"].simpson) == (0.0, 0.0)
    assert found["one"].rarefied_variants == (1.0 if depth <= 3 else None)


def test_expected_variants_of_very_deep_samples(spark):
    table = matrix(spark, [("a", "t", 1.0, "A", 3 * 10**12), ("b", "t", 1.0, "A", 10**9)], ["s"])
    total = 3 * 10**12 + 10**9
    want = 1 + 1 - comb(total - 10**9, 1000) / comb(total, 1000)
    assert isclose(taxa.sample_diversity(table).first().rarefied_variants, want, rel_tol=1e-10)


def test_barcode_register(spark):
    cores = spark.createDataFrame([
        ("long", " b0000009 ", "B0000011", 3), ("wide", "B" + "9" * 30 + "8", "B" + "9" * 31, 2), ("none", None, "B1", 1), ("text", "B1x", "B2x", 2),
        ("stem", "A1", "B2", 2), ("digits", "B9", "B10", 2), ("count", "B1", "B9", 4), ("back", "B2", "B1", 1), ("zero", "B1", "B1", 0),
    ], "collection_global_id string, min_subcore_barcode string, max_subcore_barcode string, number_subcores int").withColumns({
        "collection_type": F.lit("sed_sample"), "subcores_taken": F.lit("yes"), "site_id": F.lit("s"), "survey_date": F.lit(None).cast("date"),
    })
    filters = spark.createDataFrame([("f1", "b0000010\n"), ("f2", " "), ("f3", None)], "gid string, filter_barcode string").withColumns({
        "site_id": F.lit("s"), "survey_date": F.lit(None).cast("date"),
    })
    found = {(r.barcode, r.source_global_id): r.n_sources for r in barcodes.barcode_register(filters, cores).collect()}
    assert found == {
        ("B0000009", "long"): 1, ("B0000010", "long"): 2, ("B0000011", "long"): 1, ("B0000010", "f1"): 2,
        ("B" + "9" * 30 + "8", "wide"): 1, ("B" + "9" * 31, "wide"): 1,
    }
    reasons = {r.collection_global_id: r.problem for r in barcodes.unusable_cores(cores).collect()}
    assert reasons == {
        "none": "barcode missing", "text": "barcode without a number at its end", "stem": "first and last barcode of different form",
        "digits": "first and last barcode of different form", "count": "range differs from the number of subcores", "back": "range differs from the number of subcores",
    }


def test_conflicting_records(spark):
    def table(columns, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'number_subcores' else 'string'}" for c in columns))

    visits = table(["survey_global_id", "measurements_taken"], [("v1", "Yes"), ("v2", "yes"), ("v3", "NO"), ("v4", None)])
    crew = table(["crew_global_id", "crew_ParentGlobalID"], [("p1", "v1"), ("p2", None), ("p3", "gone")])
    readings = table(["envmeas_global_id", "envmeas_ParentGlobalID"], [("r1", "v1"), ("r3", "v3"), ("r4", "v4"), ("r5", "V1")])
    collections = table(["collection_global_id", "collection_ParentGlobalID", "was_filtered", "subcores_taken", "number_subcores"], [
        ("c1", "v1", "yes", "yes", None), ("c2", "v1", "no", "no", 2), ("c3", "gone", "yes", "no", 0), ("c4", "v2", "maybe", "yes", 1),
    ])
    filters = table(["filter_global_id", "filter_ParentGlobalID"], [("f1", "c1"), ("f2", "c2"), ("f3", None), ("f4", "v1")])
    named = {"normalize_survey": visits, "normalize_crew": crew, "normalize_envmeas": readings, "normalize_collection": collections, "normalize_filter": filters}
    found = {tuple(r) for r in record_conflicts(from_normalized(named)).collect()}
    assert found == {
        ("crew", "p2", "no_parent", None), ("crew", "p3", "no_parent", None), ("envmeas", "r5", "no_parent", None),
        ("collection", "c3", "no_parent", None), ("filter", "f3", "no_parent", None), ("filter", "f4", "no_parent", None),
        ("survey", "v2", "readings_missing", "v2"), ("survey", "v3", "readings_unexpected", "v3"),
        ("collection", "c3", "filters_missing", None), ("collection", "c2", "filters_unexpected", "v1"),
        ("collection", "c1", "subcores_missing", "v1"), ("collection", "c2", "subcores_unexpected", "v1"),
    }


def test_conditions_nearest_to_a_sample(spark):
    waters = spark.createDataFrame([
        ("c1", "water_sample", "v1", 2.0), ("c2", "water_sample", "v1", 2.0), ("c3", "water_sample", "v1", 9.0),
        ("c4", "sed_sample", "v1", 2.0), ("c5", "water_sample", None, 2.0), ("c6", "water_sample", "v2", None),
    ], "collection_global_id string, collection_type string, survey_global_id string, water_depth double")
    readings = spark.createDataFrame([
        ("v1", "e1", 1.0, 10.0, None), ("v1", "e2", 3.0, 14.0, -999.0), ("v1", "e3", 3.0, 12.0, None),
        ("v1", "e4", 8.0, -999.0, 30.0), ("v1", "e5", None, 99.0, 99.0), ("v2", "e6", 1.0, 1.0, 1.0), (None, "e7", 2.0, 5.0, 5.0),
    ], "survey_global_id string, envmeas_global_id string, envmeas_depth double, water_temp double, salinity double")
    found = water_sample_conditions(waters, readings, ["water_temp", "salinity"])
    near = [("water_temp", 2.0, 1.0, 3, 12.0), ("salinity", 2.0, 6.0, 1, 30.0)]
    deep = [("water_temp", 9.0, 6.0, 2, 12.0), ("salinity", 9.0, 1.0, 1, 30.0)]
    want = [("c1", *r) for r in near] + [("c2", *r) for r in near] + [("c3", *r) for r in deep]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Readings are spread into a row per variable once, for counts and ranks of the values at the depths found.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Expand [") <= 2
