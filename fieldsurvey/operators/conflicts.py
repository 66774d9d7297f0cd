"""Records of an export that contradict each other, for the people who correct them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.operators.curate import CuratedTables


def orphans(layer: str, records: DataFrame, key: str, parent: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Records whose parent id is missing or names no record; they belong to no visit."""
    ids = parents.select(F.col(parent_key).alias(parent))
    return records.select(key, parent).join(ids, parent, "left_anti").select(
        F.lit(layer).alias("layer"), F.col(key).alias("global_id"), F.lit("no_parent").alias("problem"), F.lit(None).cast("string").alias("survey_global_id")
    )


def contradiction(answer: str, held: Column, what: str) -> Column:
    """The problem if a yes-or-no answer disagrees with whether records are ``held``, else null."""
    said = F.lower(answer)
    return F.when((said == "yes") & ~held, f"{what}_missing").when((said == "no") & held, f"{what}_unexpected")


def with_children(parents: DataFrame, key: str, children: DataFrame, parent: str) -> DataFrame:
    """Parents with a flag ``held``: whether any child names them."""
    named = children.select(F.col(parent).alias(key)).where(F.col(key).isNotNull()).distinct().withColumn("held", F.lit(True))
    return parents.join(named, key, "left").withColumn("held", F.col("held").isNotNull())


def record_conflicts(curated: CuratedTables) -> DataFrame:
    """Records without a parent, and answers that the records below them contradict: a row per record and problem."""
    visits, collections = curated.normalize_survey, curated.normalize_collection
    readings, filters = curated.normalize_envmeas, curated.normalize_filter
    lost = [
        orphans("crew", curated.normalize_crew, "crew_global_id", "crew_ParentGlobalID", visits, "survey_global_id"),
        orphans("envmeas", readings, "envmeas_global_id", "envmeas_ParentGlobalID", visits, "survey_global_id"),
        orphans("collection", collections, "collection_global_id", "collection_ParentGlobalID", visits, "survey_global_id"),
        orphans("filter", filters, "filter_global_id", "filter_ParentGlobalID", collections, "collection_global_id"),
    ]
    measured = with_children(visits.select("survey_global_id", "measurements_taken"), "survey_global_id", readings, "envmeas_ParentGlobalID").select(
        F.lit("survey").alias("layer"), F.col("survey_global_id").alias("global_id"),
        contradiction("measurements_taken", F.col("held"), "readings").alias("problem"), "survey_global_id",
    ).where("problem is not null")
    answers = ["collection_global_id", "collection_ParentGlobalID", "was_filtered", "subcores_taken", "number_subcores"]
    problems = F.array(
        contradiction("was_filtered", F.col("held"), "filters"),
        contradiction("subcores_taken", F.coalesce(F.col("number_subcores") > 0, F.lit(False)), "subcores"),
    )
    sampled = with_children(collections.select(*answers), "collection_global_id", filters, "filter_ParentGlobalID").select(
        "collection_global_id", "collection_ParentGlobalID", F.explode(problems).alias("problem")
    ).where("problem is not null")
    visit = visits.select("survey_global_id")
    sampled = sampled.join(visit, F.col("collection_ParentGlobalID") == F.col("survey_global_id"), "left").select(
        F.lit("collection").alias("layer"), F.col("collection_global_id").alias("global_id"), "problem", "survey_global_id"
    )
    return reduce(DataFrame.unionByName, [*lost, measured, sampled])
