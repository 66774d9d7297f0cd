"""Depth profiles of visits: every reading compared with the one above it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.operators.ranking import value_ranks

PROFILE_VARIABLES = ("water_temp", "salinity", "turbidity", "conductivity", "do", "par1", "par2")


def long_readings(envmeas_join: DataFrame, variables: Sequence[str] = PROFILE_VARIABLES) -> DataFrame:
    """One row per reading of a known visit and depth and variable with a value."""
    rows = envmeas_join.where("survey_global_id is not null and envmeas_depth is not null")
    return rows.select(
        "survey_global_id", "envmeas_global_id", "envmeas_depth", *[F.col(v).cast("double").alias(v) for v in variables]
    ).unpivot(
        ["survey_global_id", "envmeas_global_id", "envmeas_depth"], list(variables), "variable", "value"
    ).where("value is not null")


def lower_medians(rows: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Per group the middle value, or the lower of the two middle ones, and ``n``."""
    middle = F.ceil(F.col("n") / 2)
    holds = (F.col("before") < middle) & (middle <= F.col("before") + F.col("count"))
    return value_ranks(rows, keys, value_col).where(holds).select(*keys, F.col(value_col).alias("median"), "n")


def depth_profile(envmeas_join: DataFrame, variables: Sequence[str] = PROFILE_VARIABLES) -> DataFrame:
    """Readings with the number of their depth in the profile and the change from the depth above.

    A profile holds the readings of one variable on one visit.  Its depths are
    put in order after their values have been brought down to one median
    each, so a moored visit with very many readings doesn't meet in one task.
    """
    readings = long_readings(envmeas_join, variables)
    profile = ["survey_global_id", "variable"]
    down = Window.partitionBy(*profile).orderBy("envmeas_depth")
    depths = lower_medians(readings, [*profile, "envmeas_depth"]).select(
        *profile, "envmeas_depth", F.row_number().over(down).alias("depth_order"),
        F.lag("envmeas_depth").over(down).alias("depth_above"), F.lag("median").over(down).alias("value_above"),
    )
    return readings.join(depths, [*profile, "envmeas_depth"]).select(
        "survey_global_id", "envmeas_global_id", "variable", "envmeas_depth", "value",
        "depth_order", "depth_above", "value_above", (F.col("value") - F.col("value_above")).alias("change"),
    )


def water_sample_conditions(collection_join: DataFrame, envmeas_join: DataFrame, variables: Sequence[str] = PROFILE_VARIABLES) -> DataFrame:
    """Per water sample and variable the median of the visit's values nearest to the sample's depth.

    The sentinel -999 is no value.  A sample is compared with the depths of its
    visit, which a row each lists with the variables that have values there.
    Only readings of the depths found get a row for every variable.
    """
    samples = collection_join.where(
        "collection_type = 'water_sample' and survey_global_id is not null and water_depth is not null"
    ).select("collection_global_id", "survey_global_id", "water_depth")
    readings = envmeas_join.where("survey_global_id is not null and envmeas_depth is not null").select(
        "survey_global_id", "envmeas_depth", *[F.nullif(F.col(v).cast("double"), F.lit(-999.0)).alias(v) for v in variables]
    )
    depths = readings.groupBy("survey_global_id", "envmeas_depth").agg(*[(F.count(v) > 0).alias(f"has_{v}") for v in variables])
    gap = F.round(F.abs(F.col("envmeas_depth") - F.col("water_depth")), 2)
    places = samples.select("survey_global_id", "water_depth").distinct().join(depths, "survey_global_id").withColumn("depth_gap", gap)
    place = Window.partitionBy("survey_global_id", "water_depth")
    nearest = {v: F.min(F.when(F.col(f"has_{v}"), F.col("depth_gap"))).over(place) for v in variables}
    chosen = places.select(
        "survey_global_id", "water_depth", "envmeas_depth", "depth_gap",
        *[(F.col(f"has_{v}") & (F.col("depth_gap") == least)).alias(f"near_{v}") for v, least in nearest.items()],
    ).where(" or ".join(f"near_{v}" for v in variables))
    keys = ["survey_global_id", "water_depth", "depth_gap"]
    values = readings.join(chosen, ["survey_global_id", "envmeas_depth"]).select(
        *keys, *[F.when(F.col(f"near_{v}"), F.col(v)).alias(v) for v in variables]
    ).unpivot(keys, list(variables), "variable", "value").where("value is not null")
    medians = lower_medians(values, [*keys, "variable"])
    return samples.join(medians, ["survey_global_id", "water_depth"]).select(
        "collection_global_id", "variable", "water_depth", "depth_gap", F.col("n").alias("n_readings"), F.col("median").alias("value")
    )
