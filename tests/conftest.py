"""Shared fixtures: one local Spark session and the landed test data sets.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and
the ``odd`` set of awkward rows) is taken from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="fieldsurvey-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fieldsurvey-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data set")
    return path


@pytest.fixture(scope="session")
def settled_dir(odd_dir, tmp_path_factory) -> str:
    """The odd set without versions of a record that tie on edit time and object id.

    Analyses may count any of these, so only sets without them have one right answer.
    """
    import duckdb

    from fieldsurvey.schemas import LAYERS

    folder = tmp_path_factory.mktemp("settled")
    layers = {f"{layer.table}.parquet": layer for layer in LAYERS.values()}
    for name in os.listdir(odd_dir):
        if name not in layers:
            os.symlink(os.path.join(odd_dir, name), folder / name)
            continue
        layer = layers[name]
        columns = ", ".join(f'"{column}"' for column in layer.columns)
        duckdb.connect().execute(
            f"COPY (SELECT * FROM read_parquet('{odd_dir}/{name}') QUALIFY dense_rank() OVER "
            f"(PARTITION BY {layer.key}, {layer.edit_col}, objectid ORDER BY {columns}) = 1) "
            f"TO '{folder / name}' (FORMAT parquet)"
        )
    return str(folder)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
