"""Repeated exports: the latest good ones as CSV, changes between them, and missing values."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest

from fieldsurvey import runtime, schemas
from fieldsurvey.plans import jobs
from fieldsurvey.sources import snapshots
from fieldsurvey.sources.archives import LAYER_FILES, parse_archives
from fieldsurvey.sources.tables import read_csv, write_csv


def _zip(**rows: list[dict]) -> bytes:
    """An archive with the given rows (by header) per layer; made up for the test."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, layer in schemas.LAYERS.items():
            text = io.StringIO(newline="")
            extra = sorted({h for row in rows.get(name, []) for h in row} - {h for h, _ in layer.export_headers})
            writer = csv.DictWriter(text, [h for h, _ in layer.export_headers] + extra)
            writer.writeheader()
            writer.writerows(rows.get(name, []))
            archive.writestr(LAYER_FILES[name], text.getvalue())
    return out.getvalue()


def _exports(spark):
    visit = {"GlobalID": "v1", "Survey DateTime": "2021-07-01 10:00:00", "Site ID": "eXA_P01", "EditDate": "2021-07-02 00:00:00"}
    reading = {"GlobalID": "r1", "ParentGlobalID": "v1", "Environmental Measurements": "Water_Temp", "Flow Rate": "12.5"}
    second = [visit | {"Supervisor": "A, \"B\"\r\nC"}, {"GlobalID": "v2", "EditDate": "2021-01-01 00:00:00"}]
    third = [visit | {"Supervisor": "NaN"}, visit | {"Supervisor": "old", "EditDate": "2020-01-01 00:00:00"}]
    rows = [
        ("b_1.zip", "b", dt.date(2021, 8, 1), _zip(survey=[visit], envmeas=[reading])),
        ("b_2.zip", "b", dt.date(2021, 8, 2), _zip(survey=second)),
        ("b_3.zip", "b", dt.date(2021, 8, 2), _zip(survey=third, envmeas=[reading | {"Note": ""}])),
        ("b_4.zip", "b", dt.date(2021, 9, 1), _zip(survey=[visit])[:300]),
        ("a_1.zip", "a", dt.date(2021, 8, 1), _zip(survey=[{"GlobalID": "w1", "Supervisor": " x\ty "}])),
    ]
    return spark.createDataFrame(rows, "archive_name string, item_id string, export_date date, content binary")


def test_good_exports_and_their_order(spark):
    checked = snapshots.check_exports(_exports(spark))
    assert [r[0] for r in checked.where("problem is not null").collect()] == ["b_4.zip"]
    good = {r["archive_name"]: r["prev_archive_name"] for r in snapshots.good_exports(checked).collect()}
    assert good == {"a_1.zip": None, "b_1.zip": None, "b_2.zip": "b_1.zip", "b_3.zip": "b_2.zip"}
    assert {r[0] for r in snapshots.latest_exports(checked).collect()} == {"a_1.zip", "b_3.zip"}


def test_changes_between_exports(spark):
    exports = _exports(spark)
    good = snapshots.good_exports(snapshots.check_exports(exports))
    found = {(r["archive_name"], r["layer"], r["global_id"], r["change"]) for r in snapshots.record_changes(parse_archives(exports), good).collect()}
    assert found == {
        ("b_2.zip", "survey", "v1", "edited"), ("b_2.zip", "survey", "v2", "added"), ("b_2.zip", "envmeas", "r1", "removed"),
        ("b_3.zip", "survey", "v1", "edited"), ("b_3.zip", "survey", "v2", "removed"), ("b_3.zip", "envmeas", "r1", "added"),
    }


def test_missing_values_follow_each_column(spark):
    exports = _exports(spark)
    rows = snapshots.missing_values(exports, snapshots.good_exports(snapshots.check_exports(exports))).collect()
    found = {(r["archive_name"], r["layer"], r["column_name"]): tuple(r)[4:] for r in rows}
    assert found["b_2.zip", "survey", "Supervisor"] == (2, 50.0, "b_1.zip", 100.0, -50.0)
    assert found["b_2.zip", "envmeas", "Flow Rate"] == (0, None, "b_1.zip", 0.0, None)
    assert found["b_3.zip", "envmeas", "Note"] == (1, 100.0, "b_2.zip", None, None)
    assert found["a_1.zip", "survey", "GlobalID"] == (1, 0.0, None, None, None)


def test_latest_exports_become_csv_tables(spark, scratch):
    _exports(spark).write.parquet(f"{scratch}/in/export_snapshot.parquet")
    for _ in range(2):
        found = {r["table_name"]: (r["n_rows"], r["n_values"]) for r in jobs.curate_latest_exports(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert set(found) == set(schemas.CURATED_TABLES)
    assert found["normalize_survey"][0] == 2 and found["survey_envmeas_join"][0] == 1 and found["normalize_crew"] == (0, 0)
    # The reading stands under the header before its own.
    reading = spark.read.option("header", True).csv(f"{scratch}/out/normalize_envmeas").first()
    assert reading["water_temp"] == "12.5" and reading["flow_rate"] is None
    rejected = spark.read.parquet(f"{scratch}/out/rejected_exports").collect()
    assert [r["archive_name"] for r in rejected] == ["b_4.zip"] and rejected[0]["problem"]


def test_csv_reads_back_to_the_same_values(spark, scratch):
    texts = [None, "", " ", "a,b", 'say "x"', '"', "\\", 'end\\"', "line\r\nbreak\nand\rmore", "é –", "#no", "null", " pad\t"]
    rows = [(k, t, k / 7, dt.datetime(2020, 1, 2, 3, 4, 5, 678901) if k % 2 else None, dt.date(1999, 1, k + 1)) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id int, text string, x double, at timestamp_ntz, day date")
    write_csv(table, f"{scratch}/table")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/table", table.schema).collect())) == rows


def test_a_stopped_refresh_leaves_the_earlier_tables(spark, small_dir, scratch, monkeypatch):
    rows = lambda: spark.read.parquet(f"{scratch}/out/one").collect()

    def write(value, fail=False):
        def run(folder):
            for name in ("one", "two"):
                spark.range(value).write.parquet(f"{folder}/{name}")
                if fail:
                    raise InterruptedError
            return ["one", "two"]
        return run

    jobs.replace_tables(spark, f"{scratch}/out", write(3))
    with pytest.raises(InterruptedError):
        jobs.replace_tables(spark, f"{scratch}/out", write(5, fail=True))
    assert len(rows()) == 3
    # A move that fails puts the earlier table back.
    move = runtime.move
    monkeypatch.setattr(runtime, "move", lambda s, a, b: move(s, a, b) if "_writing" not in a else (_ for _ in ()).throw(OSError(a)))
    with pytest.raises(OSError):
        jobs.replace_tables(spark, f"{scratch}/out", write(7))
    monkeypatch.undo()
    assert len(rows()) == 3
    # A run that ended between the two moves is mended by the next one.
    runtime.move(spark, f"{scratch}/out/one", f"{scratch}/out/_replaced/{'9' * 20}-x/one")
    jobs._restore(spark, f"{scratch}/out", ["one", "two"])
    assert len(rows()) == 3
    jobs.replace_tables(spark, f"{scratch}/out", write(9))
    assert len(rows()) == 9 and len(runtime.list_names(spark, f"{scratch}/out/_replaced")) >= 2
