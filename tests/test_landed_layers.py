"""Analyses depend on the layers they use only, and archives survive awkward files."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.functions.columns import parse_timestamp
from fieldsurvey.operators.curate import time_check
from fieldsurvey.plans import queries
from fieldsurvey.sources.archives import BAD_ARCHIVE, LAYER_FILES, ROW, _parse_archive
from fieldsurvey.sources.tables import LandedLayers


def test_visit_counts_need_only_the_visits(spark, small_dir, scratch):
    os.symlink(f"{small_dir}/site_visit.parquet", f"{scratch}/site_visit.parquet")
    found = queries.count_season(spark, scratch).collect()
    assert found and found == queries.count_season(spark, small_dir).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_times_fail_in_either_sql_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        times = spark.createDataFrame([("2021-13-45 00:00:00",)], "t string")
        with pytest.raises(Exception, match="unparseable"):
            times.select(parse_timestamp("t")).collect()
        assert times.select(parse_timestamp("t", strict=False)).first()[0] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_corrected_time_is_no_fault(spark, small_dir):
    layers = dict(LandedLayers(spark, small_dir))
    one = layers["survey"].where("survey_global_id is not null").limit(1)
    old = one.withColumns({"survey_datetime": F.lit("never"), "survey_edit_datetime": F.lit("1999-01-01 00:00:00")})
    assert time_check({**layers, "survey": one.union(old)}).first()["bad_survey_datetime"] == 0
    assert time_check({**layers, "survey": old}).first()["bad_survey_datetime"] == 1


def test_long_fields_load_and_damaged_files_are_set_aside():
    # The archive is made up for the test: one file holds a field of 1 MB, another is damaged on purpose.
    headers = {name: [h for h, _ in schemas.LAYERS[name].export_headers] for name in LAYER_FILES}
    made = io.BytesIO()
    with zipfile.ZipFile(made, "w") as out:
        for name, file_name in LAYER_FILES.items():
            row = ["x" * 1_000_000 if name == "crew" else "fine"] * len(headers[name])
            out.writestr(file_name, ",".join(f'"{h}"' for h in headers[name]) + "\r\n" + ",".join(row[:1] + ["1"] * (len(row) - 1)))
    content = made.getvalue()
    place = content.index(b"fine")
    rows = list(_parse_archive("a.zip", None, content[:place] + b"lost" + content[place + 4:]))
    kinds = {r[2]: r[4] for r in rows}
    damaged = [name for name, kind in kinds.items() if kind == BAD_ARCHIVE]
    assert len(damaged) == 1 and all(kind == ROW for name, kind in kinds.items() if name not in damaged)
    assert max(len(v or "") for r in rows if r[2] == "crew" for v in r[6]) == 1_000_000
