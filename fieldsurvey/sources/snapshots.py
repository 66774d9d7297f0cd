"""Repeated exports of the same form: which are good, what changed, what went missing.

An item's exports follow one another by date and archive name.  One is good if
its zip and all five layer files can be read and no required header is absent;
others are passed over, so each good export follows the good one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.runtime import bounded_broadcast, ship_library
from fieldsurvey.sources.archives import (
    NULL_FIELDS, ROW, header_problem, land_layer, layer_files, open_layer_file, parse_archives, parsed_columns, repair,
)
from fieldsurvey.sources.tables import read_table


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for content in batch["content"]:
            problems = []
            for layer, name, data, _, reason in layer_files(bytes(content)):
                reason = header_problem(open_layer_file(data)[0], schemas.LAYERS[layer]) if data is not None else reason
                if reason:
                    problems.append(f"{name}: {reason}")
            found.append("; ".join(problems) or None)
        yield batch.drop(columns="content").assign(problem=found)


def check_exports(exports: DataFrame) -> DataFrame:
    """``archive_name, item_id, export_date`` and ``problem``: null for a good export, else what is wrong."""
    ship_library(exports.sparkSession)
    return exports.select("archive_name", "item_id", "export_date", "content").mapInPandas(
        _check, "archive_name string, item_id string, export_date date, problem string"
    )


def good_exports(checked: DataFrame) -> DataFrame:
    """Good exports with their ``number`` within the item and the one before, ``prev_archive_name``."""
    order = Window.partitionBy("item_id").orderBy("export_date", "archive_name")
    return checked.where("problem is null").select(
        "archive_name", "item_id", "export_date", F.row_number().over(order).alias("number"),
        F.lag("archive_name").over(order).alias("prev_archive_name"),
    )


def latest_exports(checked: DataFrame) -> DataFrame:
    """The last good export of every item."""
    last = Window.partitionBy("item_id").orderBy(F.desc("number"))
    return good_exports(checked).withColumn("_from_end", F.row_number().over(last)).where("_from_end = 1").drop("_from_end")


def chosen(exports: DataFrame, names: DataFrame) -> DataFrame:
    """The exports that ``names`` lists, dealt over all tasks."""
    return exports.join(bounded_broadcast(names.select("archive_name")), "archive_name", "left_semi").repartition("archive_name")


def snapshot_layers(parsed: DataFrame) -> dict[str, DataFrame]:
    """The five raw layers of parsed exports, each reading under the column that it belongs to."""
    layers = {name: land_layer(parsed, layer).drop("archive_name", "export_date") for name, layer in schemas.LAYERS.items()}
    readings = layers["envmeas"]
    layers["envmeas"] = readings.select(*[F.col(c).alias(schemas.SNAPSHOT_READINGS.get(c, c)) for c in readings.columns])
    return layers


def record_changes(parsed: DataFrame, good: DataFrame) -> DataFrame:
    """Records added, edited or removed from one good export of an item to the next.

    Records match by GlobalID.  All versions of a record meet once, in the
    order of the exports: a gap before one means added, a gap behind it
    removed, and a different digest of its required fields edited.
    """
    places = {name: [1 + parsed_columns(layer).index(c) for c in (layer.key, layer.edit_col)] for name, layer in schemas.LAYERS.items()}
    pick = lambda k: F.coalesce(*[F.when(F.col("layer") == name, F.element_at("fields", at[k])) for name, at in places.items()])
    # The first field is the object id, which exports may lack.
    digest = F.sha2(F.to_json(F.expr("slice(fields, 2, size(fields))")), 256)
    records = parsed.where(F.col("kind") == ROW).select("archive_name", "layer", pick(0).alias("global_id"), pick(1).alias("edited"), digest.alias("digest"))
    versions = records.where("global_id is not null").groupBy("archive_name", "layer", "global_id").agg(
        F.max_by("digest", F.struct(F.coalesce("edited", F.lit("")), "digest")).alias("digest")
    )
    exports = good.select("archive_name", "item_id", "number")
    last = good.groupBy("item_id").agg(F.max("number").alias("last"))
    history = Window.partitionBy("item_id", "layer", "global_id").orderBy("number")
    seen = versions.join(exports, "archive_name").join(last, "item_id").withColumns({
        "before": F.lag("number").over(history), "after": F.lead("number").over(history), "old": F.lag("digest").over(history),
    })
    follows = F.coalesce(F.col("before") == F.col("number") - 1, F.lit(False))
    change = F.when((F.col("number") > 1) & ~follows, "added").when(follows & (F.col("old") != F.col("digest")), "edited")
    gone = (F.col("number") < F.col("last")) & ~F.coalesce(F.col("after") == F.col("number") + 1, F.lit(False))
    events = seen.select("item_id", "layer", "global_id", F.explode(F.array(
        F.struct(F.col("number"), change.alias("change")),
        F.struct((F.col("number") + 1).alias("number"), F.when(gone, "removed").alias("change")),
    )).alias("e")).select("item_id", "layer", "global_id", "e.*").where("change is not null")
    return events.join(good, ["item_id", "number"]).select("archive_name", "export_date", "layer", "global_id", "change")


def _count_missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            for layer, _, data, _, _ in layer_files(bytes(content)):
                header, records = open_layer_file(data)
                filled, n_rows = [0] * len(header), 0
                for record in records:
                    n_rows += 1
                    for k, value in enumerate(record[:len(header)]):
                        filled[k] += value not in NULL_FIELDS and (value.isascii() or repair(value)[0] is not None)
                first = {column: k for k, column in reversed(list(enumerate(header)))}
                yield pd.DataFrame({
                    "archive_name": name, "layer": layer, "column_name": list(first), "n_rows": n_rows,
                    "n_null": [n_rows - filled[k] for k in first.values()],
                })


def missing_values(exports: DataFrame, good: DataFrame) -> DataFrame:
    """Share of missing values per good export, layer and header, compared with the export before."""
    ship_library(exports.sparkSession)
    counts = chosen(exports, good).select("archive_name", "content").mapInPandas(
        _count_missing, "archive_name string, layer string, column_name string, n_rows long, n_null long"
    )
    share = F.when(F.col("n_rows") > 0, 100.0 * F.col("n_null") / F.col("n_rows"))
    now = counts.join(good, "archive_name").withColumn("null_pct", share)
    # An item has few exports, so a column's history is short.
    history = Window.partitionBy("item_id", "layer", "column_name").orderBy("number")
    earlier = F.when(F.lag("number").over(history) == F.col("number") - 1, F.lag("null_pct").over(history))
    return now.withColumn("prev_null_pct", earlier).select(
        "archive_name", "export_date", "layer", "column_name", "n_rows", "null_pct", "prev_archive_name", "prev_null_pct",
        (F.col("null_pct") - F.col("prev_null_pct")).alias("change_pct"),
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records added, edited or removed between consecutive exports of every form item."""
    exports = read_table(spark, data_dir, schemas.SNAPSHOT_TABLE)
    good = good_exports(check_exports(exports))
    return record_changes(parse_archives(chosen(exports, good)), good)


def archive_layer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that later exports of a form item fill less or more than earlier ones."""
    exports = read_table(spark, data_dir, schemas.SNAPSHOT_TABLE)
    return missing_values(exports, good_exports(check_exports(exports)))
