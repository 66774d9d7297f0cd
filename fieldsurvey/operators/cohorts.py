"""Analysis views, record cohorts, project filters and report listings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldsurvey import schemas
from fieldsurvey.functions import columns as X
from fieldsurvey.runtime import bounded_broadcast


def drop_soft_deleted(filters: DataFrame, label_col: str = "filter_label") -> DataFrame:
    """Drop filters whose label says ``delete`` in any case; null labels stay."""
    return filters.where(~X.soft_deleted(label_col))


def analysis_view(df: DataFrame, entity: str) -> DataFrame:
    """Seasons added, system type spelled out and the entity's own key renamed ``gid``.

    Filters also lose their soft deletes.
    """
    key = schemas.ENTITY_KEYS[entity]
    if entity == "filter":
        df = drop_soft_deleted(df)
    df = X.add_seasons(df)
    df = df.withColumn("system_type", X.system_label("system_type"))
    return df.withColumnRenamed(key, "gid")


def require_complete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    cols = list(cols)
    return df.dropna(how="any", subset=cols) if cols else df


# Columns that must be non-null for a row to count, per entity.
COUNT_COHORT = {
    "survey": [],
    "crew": [],
    "envmeas": ["site_id", "env_measurements"],
    "collection": ["site_id", "collection_type"],
    "filter": ["gid", "collection_global_id", "filter_type", "filter_label"],
    "subcore": ["gid", "survey_global_id", "collection_global_id"],
}


def record_cohort(view: DataFrame, entity: str, selector: str | None = None) -> DataFrame:
    """Rows of an analysis view that count for an entity, optionally of one type."""
    rows = require_complete(view, COUNT_COHORT[entity])
    if entity == "crew":
        rows = rows.where(F.col("crew_fname").isNotNull() | F.col("crew_lname").isNotNull())
    if selector is not None:
        if entity == "envmeas":
            rows = rows.where(F.col(selector).isNotNull())
        elif entity == "collection":
            rows = rows.where(F.col("collection_type") == selector)
        elif entity == "filter":
            rows = rows.where(F.col("filter_type") == selector)
    return rows


# ---------------------------------------------------------------------------
# Sites and projects
# ---------------------------------------------------------------------------

_LOOKUP_SCHEMA = StructType([
    StructField("site_id", StringType(), True),
    StructField("sid_prjs", StringType(), True),
])


def site_project_lookup(registry: DataFrame) -> DataFrame:
    """``site_id, sid_prjs`` of the registry plus the ad hoc row (``other``, ``Other``)."""
    spark = registry.sparkSession
    adhoc = spark.createDataFrame([("other", "Other")], _LOOKUP_SCHEMA)
    return registry.select("site_id", F.col("project_ids").alias("sid_prjs")).unionByName(adhoc)


def filter_by_site_project(
    df: DataFrame,
    lookup: DataFrame,
    projects: Iterable[str] = schemas.PROJECT_CHOICES,
    default_project: str | None = schemas.DEFAULT_PROJECT,
) -> DataFrame:
    """Rows at sites whose registry purpose mentions a chosen project, with ``sid_prjs``.

    Matching uses the site's purpose, not the row's own projects: both are
    lower-cased, commas become spaces and brackets go, then any chosen name
    must appear as literal text.  Unregistered sites drop out.
    """
    if default_project is not None and "project_ids" in df.columns:
        df = df.withColumn("project_ids", X.default_project("project_ids", default_project))
    chosen = lookup.where(X.project_match("sid_prjs", projects))
    joined = df.join(bounded_broadcast(chosen), "site_id", "inner")
    return joined.select(*df.columns, "sid_prjs")


def sites_for_projects(sites: DataFrame, projects: Iterable[str] = ("Index Sites (T3)",)) -> DataFrame:
    """Registry sites whose purpose contains a chosen label, case-sensitively."""
    return sites.where(X.project_match("project_ids", projects, case_sensitive=True))


# ---------------------------------------------------------------------------
# Range filters and listings
# ---------------------------------------------------------------------------


def measurements_in_range(
    view: DataFrame, var: str = "water_temp", lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Readings at a known site with ``lo <= var <= hi``, as report columns."""
    dlo, dhi = schemas.VARIABLE_RANGES.get(var, (0.0, 100.0))
    lo = dlo if lo is None else lo
    hi = dhi if hi is None else hi
    rows = view.where(F.col("site_id").isNotNull() & F.col(var).between(lo, hi))
    return rows.select(*schemas.MEASUREMENT_REPORT)


def collections_in_range(
    view: DataFrame, ctype: str = "water_sample", lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Water samples by ``water_depth`` or cores by ``depth_core_collected`` in a range."""
    if ctype == "water_sample":
        var, cols = "water_depth", schemas.WATER_REPORT
    elif ctype == "sed_sample":
        var, cols = "depth_core_collected", schemas.SEDIMENT_REPORT
    else:
        raise ValueError(f"unknown collection type {ctype!r}")
    dlo, dhi = schemas.VARIABLE_RANGES[var]
    lo = dlo if lo is None else lo
    hi = dhi if hi is None else hi
    rows = view.where(
        (F.col("collection_type") == ctype)
        & F.col("gid").isNotNull()
        & F.col("survey_global_id").isNotNull()
        & F.col(var).between(lo, hi)
    )
    return rows.select(*cols)


def threshold_outliers(
    view: DataFrame, limits: Mapping[str, tuple[str, float]] = schemas.REVIEW_LIMITS
) -> DataFrame:
    """Every reading strictly beyond its variable's review limit, all variables at once.

    One unpivot turns the variables into rows, so the table is read once.
    """
    rows = view.where(F.col("site_id").isNotNull())
    long = rows.unpivot(
        ["gid", *schemas.OUTLIER_REPORT], list(limits), "variable", "value"
    )
    cond = None
    for var, (op, limit) in limits.items():
        beyond = F.col("value") > limit if op == ">" else F.col("value") < limit
        term = (F.col("variable") == var) & beyond
        cond = term if cond is None else (cond | term)
    out = long.where(F.col("value").isNotNull() & cond)
    return out.select("gid", "variable", "value", *schemas.OUTLIER_REPORT)


def measurements_for_system(view: DataFrame, var: str = "water_temp", system: str = "Stream") -> DataFrame:
    """Readings of one variable in one (spelled-out) system type at known sites."""
    rows = view.where(
        F.col("site_id").isNotNull() & F.col(var).isNotNull() & (F.col("system_type") == system)
    )
    return rows.select(
        "gid", "survey_date", "site_id", "general_location_name", "system_type",
        F.col(var).alias("value"),
    )


def collection_listing(view: DataFrame, ctype: str = "water_sample") -> DataFrame:
    """Collections of one type with that type's columns (display order: by date)."""
    cols = schemas.WATER_LISTING if ctype == "water_sample" else schemas.SEDIMENT_LISTING
    # ``gid`` is the collection id in an analysis view.
    rows = view.withColumnRenamed("gid", "collection_global_id").where(
        (F.col("collection_type") == ctype)
        & F.col("survey_global_id").isNotNull()
        & F.col("collection_global_id").isNotNull()
        & F.col("season").isNotNull()
    )
    return rows.select(*cols)


def other_filter_listing(view: DataFrame) -> DataFrame:
    """Filters of type ``other``: what they were and where they were taken."""
    rows = require_complete(view, ["gid", "survey_global_id", "season", "filter_type", "filter_label"])
    return rows.where(F.col("filter_type") == "other").select(*schemas.OTHER_FILTER_LISTING)


def depth_month_points(view: DataFrame, var: str = "water_temp", depth_var: str = "envmeas_depth") -> DataFrame:
    """Per reading its system, month, depth and value, for a depth-by-month view."""
    rows = require_complete(view, ["site_id", "survey_date", depth_var, var])
    return rows.select(
        "gid", "system_type", X.month_label("survey_date").alias("month"),
        F.col(depth_var).alias("depth"), F.col(var).alias("value"),
    )
