"""Jobs that write: curation, restart drills, publication, exports and archive ingest."""

from __future__ import annotations

import csv
import hashlib
import io
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.operators import curate
from fieldsurvey.plans import jobs
from fieldsurvey.plans import queries as Q
from fieldsurvey.sources import archives, attachments
from fieldsurvey.sources.tables import table_path
from fieldsurvey.streaming import archives as archive_stream


def _counts(df) -> dict[str, int]:
    return {r["table_name"]: r["n_rows"] for r in df.collect()}


def test_curate_export_writes_the_ten_tables(spark, small_dir, scratch):
    counts = _counts(jobs.curate_export(spark, small_dir, f"{scratch}/out"))
    assert list(counts) == schemas.CURATED_TABLES
    for name in schemas.CURATED_TABLES:
        written = spark.read.parquet(f"{scratch}/out/{name}")
        expected = getattr(Q, name)(spark, small_dir)
        assert counts[name] == expected.count()
        assert written.columns == expected.columns
        assert written.exceptAll(expected).count() == 0
    # A rerun replaces the tables instead of adding to them.
    again = _counts(jobs.curate_export(spark, small_dir, f"{scratch}/out"))
    assert again == counts


def test_only_repeated_keys_need_the_window(spark, monkeypatch):
    layer = schemas.CREW
    # Made-up crew records, for the test only: k1 was edited, k2 came twice, two have no key.
    rows = [("k1", "2021-01-01 00:00:00", "Ann"), ("k1", "2021-01-02 00:00:00", "Anna"), ("k2", "2021-01-01 00:00:00", "Bo"),
            ("k2", "2021-01-01 00:00:00", "Bo"), ("k3", "2021-01-01 00:00:00", ""), (None, "2021-01-01 00:00:00", "Cy"), ("", "2021-01-03 00:00:00", "Di")]
    crew = spark.createDataFrame(rows, f"{layer.key} string, {layer.edit_col} string, crew_fname string")
    want = [(None, "Di"), ("k1", "Anna"), ("k2", "Bo"), ("k3", None)]
    for most in (curate.REPEATED_MAX_KEYS, 0):
        monkeypatch.setattr(curate, "REPEATED_MAX_KEYS", most)
        got = curate.current_versions(crew, layer, find_repeated=True).select(layer.key, "crew_fname").collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def _copied_layers(monkeypatch, run, target):
    """Cleaned layers that a job writes outside its target."""
    paths, store = {}, jobs.store_layers
    monkeypatch.setattr(jobs, "store_layers", lambda spark, layers, to: paths.update(to) or store(spark, layers, to))
    run(target)
    return [name for name, path in paths.items() if not path.startswith(f"{target}/")]


def test_curate_export_writes_each_layer_once(spark, small_dir, scratch, monkeypatch):
    assert _copied_layers(monkeypatch, lambda to: jobs.curate_export(spark, small_dir, to), f"{scratch}/out") == []


def test_publish_copies_only_what_several_tables_need(spark, small_dir, scratch, monkeypatch):
    copied = _copied_layers(monkeypatch, lambda to: jobs.publish_curated(spark, small_dir, to), f"{scratch}/out")
    assert copied == ["normalize_collection"]


def test_restartable_curation_shuffles_only_repeated_records(spark, small_dir, scratch, monkeypatch):
    keys, find = [], curate.repeated_keys
    monkeypatch.setattr(curate, "repeated_keys", lambda df, key: keys.append(key) or find(df, key))
    for _ in range(2):  # the second run has nothing left to do
        jobs.curate_restartable(spark, small_dir, f"{scratch}/restart")
        assert keys == [layer.key for layer in schemas.LAYERS.values()]


def test_curate_export_fails_on_a_bad_time_and_writes_nothing(spark, small_dir, scratch):
    raw = spark.read.parquet(table_path(small_dir, "site_visit"))
    # Made-up malformed time, for the test only.
    broken = raw.limit(5).selectExpr(
        *[("'yesterday noon' AS survey_datetime" if c == "survey_datetime" else c) for c in raw.columns]
    )
    folder = f"{scratch}/landed"
    for layer in schemas.LAYERS.values():
        src = spark.read.parquet(table_path(small_dir, layer.table))
        (broken if layer.name == "survey" else src).write.parquet(table_path(folder, layer.table))
    with pytest.raises(ValueError, match="survey_datetime"):
        jobs.curate_export(spark, folder, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_missing_column_names_layer_and_column(spark, small_dir, scratch):
    folder = f"{scratch}/landed"
    for layer in schemas.LAYERS.values():
        src = spark.read.parquet(table_path(small_dir, layer.table))
        if layer.name == "crew":
            src = src.drop("crew_lname")
        src.write.parquet(table_path(folder, layer.table))
    with pytest.raises(ValueError, match="crew.*crew_lname"):
        jobs.curate_export(spark, folder, f"{scratch}/out")


def test_restartable_curation_survives_stops(spark, small_dir, scratch):
    target = f"{scratch}/restart"
    clean = _counts(jobs.curate_export(spark, small_dir, f"{scratch}/clean"))
    # Three interrupted runs commit 1, 3 and 4 of the ten tables; the last run finishes.
    for stop in (1, 3, 4):
        with pytest.raises(InterruptedError):
            jobs.curate_restartable(spark, small_dir, target, stop_after=stop)
    final = _counts(jobs.curate_restartable(spark, small_dir, target))
    assert final == clean
    for name in schemas.CURATED_TABLES:
        got = jobs.read_versioned(spark, f"{target}/{name}")
        want = spark.read.parquet(f"{scratch}/clean/{name}")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
    # Nothing left to do: a further run commits no new version.
    markers = {n: os.listdir(f"{target}/{n}/{jobs.COMMITS}") for n in schemas.CURATED_TABLES}
    jobs.curate_restartable(spark, small_dir, target)
    assert markers == {n: os.listdir(f"{target}/{n}/{jobs.COMMITS}") for n in schemas.CURATED_TABLES}


def test_publish_replaces_each_target(spark, small_dir, odd_dir, scratch):
    target = f"{scratch}/pub"
    jobs.publish_curated(spark, odd_dir, target)
    counts = _counts(jobs.publish_curated(spark, small_dir, target))
    assert list(counts) == schemas.PUBLISHED_TABLES
    for name in schemas.PUBLISHED_TABLES:
        assert spark.read.parquet(f"{target}/{name}").count() == counts[name]
        assert counts[name] == getattr(Q, name)(spark, small_dir).count()


def test_taxa_export_keeps_existing_unless_overwrite(spark, small_dir, odd_dir, scratch):
    target = f"{scratch}/taxa"
    first = _counts(jobs.taxa_export(spark, odd_dir, target))
    kept = _counts(jobs.taxa_export(spark, small_dir, target))
    assert kept == first
    replaced = _counts(jobs.taxa_export(spark, small_dir, target, overwrite=True))
    matrix = pq.read_table(table_path(small_dir, "asv_reads"))
    n_samples = len(matrix.column_names) - 4
    assert replaced == {
        "melt_taxa": matrix.num_rows * n_samples, "asv_table": matrix.num_rows, "taxon_table": matrix.num_rows,
    }


def _brute_force_archive_counts(data_dir):
    """Row and repair counts per archive and layer with the csv module, file by file."""
    table = pq.read_table(table_path(data_dir, "export_archive")).to_pylist()
    out = {}
    for row in table:
        z = zipfile.ZipFile(io.BytesIO(row["content"]))
        for layer, file_name in archives.LAYER_FILES.items():
            raw = z.read(file_name)
            records = list(csv.reader(io.StringIO(raw.decode("utf-8", "surrogateescape"), newline="")))
            body = [r for r in records[1:] if r and r != [""]]
            header = records[0]
            wanted = {h for h, _ in schemas.LAYERS[layer].export_headers} | {"ObjectID"}
            idx = [i for i, h in enumerate(header) if h in wanted]
            repaired = sum(
                1 for r in body
                if any(("\r" in r[i] or "\n" in r[i] or any("\udc80" <= ch <= "\udcff" for ch in r[i]))
                       for i in idx if i < len(r))
            )
            out[(row["archive_name"], layer)] = (len(body), repaired)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_archive_ingest_matches_a_file_by_file_count(spark, small_dir, odd_dir, scratch, which):
    data_dir = small_dir if which == "small" else odd_dir
    summary = archives.ingest_export_archives(spark, data_dir, f"{scratch}/arch").collect()
    got = {(r["archive_name"], r["layer"]): (r["n_rows"], r["n_repaired"]) for r in summary}
    assert got == _brute_force_archive_counts(data_dir)
    landed = spark.read.parquet(f"{scratch}/arch/site_visit")
    assert "archive_name" in landed.columns and "export_date" in landed.columns
    assert landed.count() == sum(v[0] for (a, layer), v in got.items() if layer == "survey")
    notes = [r["env_notes"] for r in landed.select("env_notes").collect() if r["env_notes"]]
    assert not any("\n" in n or "\r" in n for n in notes)


def test_missing_header_is_quarantined(spark, small_dir, scratch):
    rows = pq.read_table(table_path(small_dir, "export_archive")).to_pylist()
    src = zipfile.ZipFile(io.BytesIO(rows[0]["content"]))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as dst:
        for name in src.namelist():
            data = src.read(name)
            if name == archives.LAYER_FILES["crew"]:
                data = data.replace(b"Crew Last Name", b"Surname", 1)
            dst.writestr(name, data)
    df = spark.createDataFrame(
        [(rows[0]["archive_name"], rows[0]["export_date"], buf.getvalue())],
        "archive_name string, export_date date, content binary",
    )
    summary = {r["layer"]: r["n_rows"] for r in archives.ingest_archives(spark, df, f"{scratch}/q").collect()}
    assert summary["crew"] == 0 and summary["survey"] > 0
    bad = spark.read.parquet(f"{scratch}/q/_quarantine").collect()
    assert [(r["layer"], r["kind"]) for r in bad] == [("crew", archives.MISSING_HEADER)]
    assert "Crew Last Name" in bad[0]["problem"]


def test_stream_equals_batch_in_any_batch_sizes_and_after_restart(spark, small_dir, odd_dir, scratch):
    landing = f"{scratch}/landing"
    small = spark.read.parquet(table_path(small_dir, "export_archive"))
    odd = spark.read.parquet(table_path(odd_dir, "export_archive"))
    target, progress = f"{scratch}/stream", f"{scratch}/stream-ckpt"
    small.write.parquet(f"{landing}/part-a")
    archive_stream.start_archive_stream(spark, landing, target, progress).awaitTermination()
    # The same archives land again, one file per batch, next to new ones: each name counts once.
    small.unionByName(odd).repartition(3).write.parquet(f"{landing}/part-b")
    archive_stream.start_archive_stream(spark, landing, target, progress, files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in archive_stream.read_stream_summary(spark, target).collect())
    batch = archives.ingest_archives(spark, small.unionByName(odd), f"{scratch}/batch")
    want = sorted(tuple(r) for r in batch.dropDuplicates(["archive_name", "layer"]).collect())
    assert got == want


def test_stream_restart_does_not_recount(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    spark.read.parquet(table_path(small_dir, "export_archive")).write.parquet(f"{landing}/a")
    target, progress = f"{scratch}/stream", f"{scratch}/ckpt"
    archive_stream.start_archive_stream(spark, landing, target, progress).awaitTermination()
    first = archive_stream.read_stream_summary(spark, target).count()
    spark.read.parquet(table_path(small_dir, "export_archive")).write.parquet(f"{landing}/b")
    archive_stream.start_archive_stream(spark, landing, target, progress).awaitTermination()
    assert archive_stream.read_stream_summary(spark, target).count() == first


def test_stream_takes_a_table_of_several_files(spark, small_dir, scratch):
    table = spark.read.parquet(table_path(small_dir, "export_archive"))
    copies = table.withColumn("archive_name", F.concat(F.lit("again_"), "archive_name"))
    table.unionByName(copies).repartition(3).write.parquet(table_path(scratch, "export_archive"))
    got = archive_stream.stream_archive_ingest(spark, scratch, f"{scratch}/stream")
    want = archives.ingest_export_archives(spark, scratch, f"{scratch}/batch")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_export_attachments(spark, scratch):
    # Made-up photo bytes and names, for the test only.
    rows = [
        ("a1", "v1", "image/jpeg", "photo_1.jpg", b"one"),
        ("a2", "v1", "image/jpeg", "site photos/photo_1.jpg", b"two"),
        ("a3", "v2", "image/jpeg", "../photo_1.jpg", b"one"),
        ("a4", "v2", "image/jpeg", "dir\\notes", b"three"),
        ("a5", "v3", "image/jpeg", "plain.png", b"four"),
        ("a6", "v3", "image/jpeg", "../../", b"five"),
    ]
    df = spark.createDataFrame(rows, "attachment_id string, rel_global_id string, content_type string, "
                                     "att_name string, data binary")
    target = f"{scratch}/files"
    manifest = {r["attachment_id"]: r for r in attachments.export_attachment_files(
        df, target, f"{scratch}/manifest").collect()}
    digest = {k: hashlib.sha256(v[4]).hexdigest() for k, v in zip("123456", rows)}
    assert manifest["a1"]["file_name"] == f"photo_1_{digest['1'][:12]}.jpg"
    assert manifest["a2"]["file_name"] == f"photo_1_{digest['2'][:12]}.jpg"
    assert manifest["a3"]["file_name"] == manifest["a1"]["file_name"]
    assert manifest["a4"]["file_name"] == "notes"
    assert manifest["a5"]["file_name"] == "plain.png"
    assert manifest["a5"]["n_bytes"] == 4 and manifest["a5"]["sha256"] == digest["5"]
    files = sorted(os.listdir(target))
    assert files == sorted({m["file_name"] for m in manifest.values()})
    for m in manifest.values():
        with open(os.path.join(target, m["file_name"]), "rb") as fh:
            assert hashlib.sha256(fh.read()).hexdigest() == m["sha256"]


def test_attachments_on_other_file_systems(scratch):
    from pyarrow import fs

    os.mkdir(f"{scratch}/bucket")
    files = fs.SubTreeFileSystem(scratch, fs.LocalFileSystem())
    for data in (b"one", b"one", b"other"):
        attachments.write_file(files, "bucket", "a.jpg", data, hashlib.sha256(data).hexdigest())
        with files.open_input_stream("bucket/a.jpg") as stream:
            assert stream.read() == data
    assert os.listdir(f"{scratch}/bucket") == ["a.jpg"]
    with pytest.raises(ValueError, match="leaves the target"):
        attachments.write_file(files, "bucket", "../a.jpg", b"", "")
    assert attachments._address("s3a://photos/2021") == "s3://photos/2021"
    assert attachments._address("file:///mnt/photos") == "/mnt/photos"
    assert attachments._address("hdfs://name/photos") == "hdfs://name/photos"
