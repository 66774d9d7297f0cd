"""Jobs that write: curation, publication, the read-matrix export.

Each job reads the five raw form layers (or the read matrix) of a landed
data set, writes its tables as Parquet under a target folder and returns one
row per written table with its row count, counted from what was written.

Tables are written aside and then take their places, so a run that stops
midway leaves the earlier tables as they were.  What they replace moves to
``_replaced`` under the target folder and is never deleted here.

Target folders come from the caller.  Without one, a fresh folder under the
session's ``spark.checkpoint.dir`` is used, which on a cluster is shared
storage that every executor sees.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey import runtime, schemas
from fieldsurvey.operators import barcodes, cohorts, curate, taxa
from fieldsurvey.sources import snapshots
from fieldsurvey.sources.archives import parse_archives
from fieldsurvey.sources.tables import LandedLayers, read_csv, read_layers, read_table, write_csv

#: Folder under a target that keeps replaced tables, by run.
REPLACED = "_replaced"


def _table_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``table_name, n_rows`` of Parquet tables, in the given order."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_layers(layers: Mapping[str, DataFrame]) -> None:
    """Fail before writing when a layer lacks a column or holds an unparseable time.

    The error names the layer and the column.
    """
    curate.CuratedTables(layers).validate()
    row = curate.time_check(layers).first()
    for column, label in (("survey_datetime", "survey"), ("filter_datetime", "filter")):
        n = row[f"bad_{column}"]
        if n:
            raise ValueError(f"layer '{label}' column {column}: {n} value(s) in no accepted time format")


def _write_all(writes: Mapping[str, Callable[[], None]]) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each write is a separate job; submitting them together lets the
    scheduler fill the cluster with tasks of several tables at once.  The
    first failure is raised after all writes have stopped.
    """
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(write) for write in writes.values()]
    for future in futures:
        future.result()


def store_layers(spark: SparkSession, layers: Mapping[str, DataFrame], paths: Mapping[str, str]) -> curate.CuratedTables:
    """Clean each layer of ``paths`` once into its path; the curated tables of these copies.

    Layers without a path are cleaned where they are used.
    """
    built = curate.CuratedTables(layers, find_repeated=True)
    _write_all({name: (lambda n=name: built.table(n).write.mode("overwrite").parquet(paths[n])) for name in paths})
    return curate.from_normalized({
        name: spark.read.parquet(paths[name]) if name in paths else built.table(name) for name in curate.NORMALIZED_TABLES
    })


def _restore(spark: SparkSession, target: str, names: Iterable[str]) -> None:
    """Put back tables that a run moved away and stopped before it could replace them."""
    replaced = f"{target}/{REPLACED}"
    runs = sorted(runtime.list_names(spark, replaced), reverse=True) if runtime.path_exists(spark, replaced) else []
    for name in names:
        copies = [f"{replaced}/{run}/{name}" for run in runs if runtime.path_exists(spark, f"{replaced}/{run}/{name}")]
        if copies and not runtime.path_exists(spark, f"{target}/{name}"):
            runtime.move(spark, copies[0], f"{target}/{name}")


def replace_tables(spark: SparkSession, target: str, write: Callable[[str], Iterable[str]]) -> dict[str, str]:
    """Replace tables under ``target`` by those that ``write`` makes in the folder that it is given.

    ``write`` returns the names of its tables.  Only when all are complete does
    each take its place, by renaming; if that fails, the earlier table returns.
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    aside = f"{target}/_writing/{run}"
    names = list(write(aside))
    _restore(spark, target, names)
    for name in names:
        place, earlier = f"{target}/{name}", f"{target}/{REPLACED}/{run}/{name}"
        exists = runtime.path_exists(spark, place)
        if exists:
            runtime.move(spark, place, earlier)
        try:
            runtime.move(spark, f"{aside}/{name}", place)
        except Exception:
            if exists:
                runtime.move(spark, earlier, place)
            raise
    runtime.remove_made(spark, aside)
    return {name: f"{target}/{name}" for name in names}


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def write_curated(
    spark: SparkSession, layers: Mapping[str, DataFrame], target: str, names: Iterable[str] = schemas.CURATED_TABLES,
    write: Callable[[DataFrame, str], None] = _write_parquet,
) -> dict[str, str]:
    """Write curated tables under ``target``, replacing earlier ones; returns their paths by name.

    Layers that are written themselves, or that several tables need, are cleaned
    once, and all tables start from these copies, so a lost executor recomputes
    from there.  Copies that are no results lie in a scratch folder.  Independent
    tables are written concurrently.
    """
    names = list(names)
    scratch = runtime.work_dir(spark, "normalized")
    done = [name for name in names if name in curate.NORMALIZED_TABLES and write is _write_parquet]
    kept = [name for name in curate.NORMALIZED_TABLES if name in names or name in curate.SHARED_TABLES]

    def write_all(folder: str) -> list[str]:
        stored = store_layers(spark, layers, {name: f"{folder if name in done else scratch}/{name}" for name in kept})
        _write_all({name: (lambda n=name: write(stored.table(n), f"{folder}/{n}")) for name in names if name not in done})
        return names

    paths = replace_tables(spark, target, write_all)
    runtime.remove_made(spark, scratch)
    return paths


def curate_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the five raw layers and write the ten curated tables under ``target``.

    Layers are checked first (columns, times), so a bad input writes
    nothing.  Rerunning replaces every table.
    """
    out = target or runtime.work_dir(spark, "curated")
    layers = read_layers(spark, data_dir)
    check_layers(layers)
    return _table_counts(spark, write_curated(spark, layers, out))


def publish_curated(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh of the six published tables, each in its own folder under ``target``.

    A missing folder is created; an existing one is replaced whole.
    """
    out = target or runtime.work_dir(spark, "published")
    layers = read_layers(spark, data_dir)
    check_layers(layers)
    return _table_counts(spark, write_curated(spark, layers, out, schemas.PUBLISHED_TABLES))


def curate_latest_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the last good export of every form item and write the ten tables as CSV under ``target``.

    Exports that can't be used are listed with the reason in the Parquet table
    ``rejected_exports`` beside them.  Returns each table's rows and filled
    cells, counted from the written files.
    """
    out = target or runtime.work_dir(spark, "latest")
    scratch = runtime.work_dir(spark, "exports")
    exports = read_table(spark, data_dir, schemas.SNAPSHOT_TABLE)
    snapshots.check_exports(exports).write.parquet(f"{scratch}/checked")
    checked = spark.read.parquet(f"{scratch}/checked")
    latest = snapshots.chosen(exports, snapshots.latest_exports(checked))
    parse_archives(latest).write.parquet(f"{scratch}/parsed")
    layers = snapshots.snapshot_layers(spark.read.parquet(f"{scratch}/parsed"))
    check_layers(layers)
    table_schemas = {}

    def as_csv(df: DataFrame, path: str) -> None:
        table_schemas[path.rsplit("/", 1)[1]] = df.schema
        write_csv(df, path)

    paths = write_curated(spark, layers, out, write=as_csv)

    def rejected(folder: str) -> list[str]:
        checked.where("problem is not null").write.parquet(f"{folder}/rejected_exports")
        return ["rejected_exports"]

    replace_tables(spark, out, rejected)
    runtime.remove_made(spark, scratch)
    counts = []
    for name, path in paths.items():
        table = read_csv(spark, path, table_schemas[name])
        filled = reduce(Column.__add__, [F.count(F.col(c)) for c in table.columns])
        counts.append(table.agg(F.count(F.lit(1)).alias("n_rows"), filled.alias("n_values")).select(F.lit(name).alias("table_name"), "n_rows", "n_values"))
    return reduce(DataFrame.unionByName, counts)


def sample_barcodes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the barcode register of filters and subcores under ``target`` and return it.

    Cores whose barcodes can't be told have no rows; the table
    ``unusable_cores`` beside the register lists them with the reason.
    """
    out = target or runtime.work_dir(spark, "barcodes")
    tables = curate.CuratedTables(LandedLayers(spark, data_dir), settle_ties=False)
    made = {
        "sample_barcodes": lambda: barcodes.barcode_register(cohorts.analysis_view(tables.clean_filter_join, "filter"), tables.collection_visit),
        "unusable_cores": lambda: barcodes.unusable_cores(tables.collection_visit),
    }

    def write_all(folder: str) -> list[str]:
        _write_all({name: (lambda n=name: made[n]().write.parquet(f"{folder}/{n}")) for name in made})
        return list(made)

    return spark.read.parquet(replace_tables(spark, out, write_all)["sample_barcodes"])


# ---------------------------------------------------------------------------
# Restartable curation: versioned tables with commit markers
# ---------------------------------------------------------------------------

COMMITS = "_commits"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the last committed version of a versioned table, or None."""
    commits = f"{table_dir}/{COMMITS}"
    if not runtime.path_exists(spark, commits):
        return None
    names = runtime.list_names(spark, commits)
    if not names:
        return None
    last = max(names)
    return f"{table_dir}/{last.split('@', 1)[1]}"


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed contents of a versioned table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(version)


def _commit(spark: SparkSession, table_dir: str, version: str, seq: int) -> None:
    marker = f"{table_dir}/{COMMITS}/{seq:020d}@{version}"
    runtime.write_text(spark, marker, version)


def curate_restartable(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Curation that can be stopped at any point and rerun until it completes.

    Each table is written to a new version folder and becomes visible only
    when a commit marker naming that folder is created, so a reader (through
    :func:`read_versioned`) sees either the previous complete table or the
    new complete one.  A version is labelled with a fingerprint of the
    inputs; a rerun skips tables already committed for the same inputs and
    rebuilds the joins from the committed layers.  ``stop_after`` stops the
    run after that many commits (for drills of an interrupted run).
    """
    out = target or runtime.work_dir(spark, "curated-restartable")
    layers = read_layers(spark, data_dir)
    check_layers(layers)
    inputs = [f"{data_dir.rstrip('/')}/{layer.table}.parquet" for layer in schemas.LAYERS.values()]
    stamp = runtime.input_fingerprint(spark, inputs)
    built = curate.CuratedTables(layers, find_repeated=True)
    committed = 0

    def ensure(name: str, make: Callable[[], DataFrame]) -> str:
        nonlocal committed
        table_dir = f"{out}/{name}"
        version = current_version(spark, table_dir)
        if version is not None and version.rsplit("/", 1)[1].startswith(f"v-{stamp}-"):
            return version
        if stop_after is not None and committed >= stop_after:
            raise InterruptedError(f"stopped before committing {name}")
        folder = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
        make().write.mode("errorifexists").parquet(f"{table_dir}/{folder}")
        _commit(spark, table_dir, folder, time.time_ns())
        committed += 1
        return f"{table_dir}/{folder}"

    paths = {name: ensure(name, lambda n=name: built.table(n)) for name in curate.NORMALIZED_TABLES}
    stored = curate.from_normalized({n: spark.read.parquet(p) for n, p in paths.items()})
    for name in curate.JOINED_TABLES:
        paths[name] = ensure(name, lambda n=name: stored.table(n))
    return _table_counts(spark, {name: paths[name] for name in schemas.CURATED_TABLES})


# ---------------------------------------------------------------------------
# Read matrix export
# ---------------------------------------------------------------------------


def taxa_export(
    spark: SparkSession, data_dir: str, target: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the long read table and the two lookups; an existing target is kept unless ``overwrite``."""
    out = target or runtime.work_dir(spark, "taxa")
    matrix = read_table(spark, data_dir, schemas.TAXA_TABLE)
    tables = {
        "melt_taxa": taxa.melt_taxa(matrix),
        "asv_table": taxa.asv_table(matrix),
        "taxon_table": taxa.taxon_table(matrix),
    }
    mode = "overwrite" if overwrite else "ignore"
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{out}/{name}")
    return _table_counts(spark, {name: f"{out}/{name}" for name in tables})
