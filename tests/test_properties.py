"""Properties of the analyses that have no fixed SQL form: ids, densities, sketches, partitioning."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fieldsurvey.operators import ranking
from fieldsurvey.plans import queries as Q
from fieldsurvey.sources.tables import table_path


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_melt_keeps_every_cell(spark, data_dir):
    matrix = pq.read_table(table_path(data_dir, "asv_reads"))
    n_samples = len(matrix.column_names) - 4
    long = Q.melt_taxa(spark, data_dir)
    assert long.count() == matrix.num_rows * n_samples
    assert long.select("sample_id").distinct().count() == n_samples


def test_subcore_ids_are_unique_and_dense(spark, data_dir):
    rows = Q.clean_subcore_join(spark, data_dir).select("sample_global_id").collect()
    numbers = sorted(int(r[0].rsplit("-SC", 1)[1]) for r in rows)
    assert numbers == list(range(len(rows)))
    cores = Q.curated(spark, data_dir).collection_visit.where(
        "collection_type = 'sed_sample' AND subcores_taken = 'yes' AND number_subcores > 0"
    ).agg({"number_subcores": "sum"}).first()[0]
    assert len(rows) == (cores or 0)


@pytest.mark.parametrize("query", ["site_coverage", "subcore_sites", "adhoc_sites"])
def test_site_ids_are_dense_per_part(spark, data_dir, query):
    ids = [r[0] for r in getattr(Q, query)(spark, data_dir).select("id").collect()]
    assert len(ids) == len(set(ids))
    for prefix in ("s", "o"):
        nums = sorted(int(i[1:]) for i in ids if i.startswith(prefix))
        assert nums == list(range(1, len(nums) + 1))


@pytest.mark.parametrize("values", [
    [-1e300, -2.5, -0.0, 0.0, 1e-310, 3.0, 3.0, 7.25, float("inf")], [5.0], [1.0, 2.0], [-999.0] * 50 + [0.1 * k for k in range(77)],
])
def test_quantiles_equal_those_of_numpy(spark, values):
    probs = {"a": 0.0, "b": 0.1, "c": 0.25, "d": 0.5, "e": 0.9, "f": 1.0}
    rows = spark.createDataFrame([(g, v) for v in values for g in (None, "x")], "g string, v double")
    got = ranking.exact_quantiles(rows, ["g"], "v", probs).collect()
    assert len(got) == 2
    for row in got:
        assert row["n"] == len(values)
        finite = [q for q in probs if math.isfinite(row[q])]
        assert np.allclose([row[q] for q in finite], np.quantile(values, [probs[q] for q in finite]), rtol=1e-12)


def test_counts_read_only_the_columns_they_use(spark, small_dir):
    plan = Q.count_season(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = {part.split(":")[0] for part in re.search(r"ReadSchema: struct<(.*?)>", plan)[1].split(",")}
    assert read == {"survey_global_id", "objectid", "survey_datetime", "survey_edit_datetime"}


@pytest.mark.parametrize("query", ["count_site_year", "prefilter_share"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, getattr(Q, query)(spark, small_dir).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, getattr(Q, query)(spark, small_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_left_join_keeps_every_child(spark, data_dir):
    crew = Q.normalize_crew(spark, data_dir).where("crew_fname IS NOT NULL OR crew_lname IS NOT NULL")
    assert Q.survey_crew_join(spark, data_dir).count() == crew.count()


def test_lenient_times_become_null(spark, small_dir, scratch):
    raw = spark.read.parquet(table_path(small_dir, "site_visit"))
    # Made-up malformed time, for the test only.
    broken = raw.selectExpr(
        *[("IF(objectid % 7 = 0, 'not a time', survey_datetime) AS survey_datetime"
           if c == "survey_datetime" else c) for c in raw.columns]
    )
    from fieldsurvey import schemas
    for layer in schemas.LAYERS.values():
        src = broken if layer.name == "survey" else spark.read.parquet(table_path(small_dir, layer.table))
        src.write.parquet(table_path(scratch, layer.table))
    lenient = Q.curated(spark, scratch, strict=False).normalize_survey
    assert lenient.count() == Q.normalize_survey(spark, small_dir).count()
    with pytest.raises(Exception, match="unparseable"):
        Q.normalize_survey(spark, scratch).collect()


def test_reads_per_sample_match_a_column_scan(spark, data_dir):
    matrix = pq.read_table(table_path(data_dir, "asv_reads")).to_pydict()
    samples = [c for c in matrix if c not in ("ASV_ID", "Taxon", "Confidence", "Sequence")]
    got = {r["sample_id"]: tuple(r)[1:] for r in Q.asv_reads_per_sample(spark, data_dir).collect()}
    want = {}
    for s in samples:
        col = matrix[s]
        want[s] = (
            sum(v for v in col if v is not None),
            sum(1 for v in col if v is not None and v > 0),
            sum(1 for v in col if v == 0),
            sum(1 for v in col if v is None),
        )
    assert got == want
