"""Counts with shares and spread: one operator, ``count_table``, and its presets.

Rows are counted per key with a partial (map-side) aggregation; the share
and the per-group mean and deviation are windows over the aggregated rows,
whose number is bounded by the key cardinalities, never by the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import columns as X
from fieldsurvey.operators.cohorts import filter_by_site_project
from fieldsurvey.runtime import bounded_broadcast


def count_table(
    df: DataFrame,
    keys: Sequence[str],
    required: Sequence[str],
    stats_by: str | None = None,
    stats_name: str | None = None,
    denominator: str = "kept",
) -> DataFrame:
    """Count rows per key, with ``perc`` and optionally the spread of ``n``.

    ``required`` columns must be non-null for a row to count.  ``perc`` is
    ``100 * n / total`` where total is the number of kept rows
    (``denominator='kept'``) or of all rows before the guard (``'all'``).
    With ``stats_by``, ``avg_n_<name>`` and ``sd_n_<name>`` are the mean and
    sample deviation of ``n`` over the output rows sharing that key.
    Decimals are rounded half-to-even to two places.
    """
    keys = list(keys)
    required = list(required)
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    if denominator == "all":
        grouped = df.groupBy(*keys, keep.alias("_keep")).agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n").over(Window.partitionBy())
        counted = grouped.withColumn("_total", total).where(F.col("_keep")).drop("_keep")
    elif denominator == "kept":
        grouped = df.where(keep).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        counted = grouped.withColumn("_total", F.sum("n").over(Window.partitionBy()))
    else:
        raise ValueError("denominator must be 'kept' or 'all'")
    counted = counted.withColumn(
        "perc", X.round_half_even(F.lit(100.0) * F.col("n") / F.col("_total"))
    ).drop("_total")
    out_cols = [*keys, "n", "perc"]
    if stats_by is not None:
        name = stats_name or stats_by
        w = Window.partitionBy(stats_by)
        counted = counted.withColumns({
            f"avg_n_{name}": X.round_half_even(F.avg("n").over(w)),
            f"sd_n_{name}": X.round_half_even(F.stddev_samp("n").over(w)),
        })
        out_cols += [f"avg_n_{name}", f"sd_n_{name}"]
    return counted.select(*out_cols)


def attach_site_name(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the registry's ``general_location_name`` by ``site_id`` (null when unregistered)."""
    names = sites.select("site_id", "general_location_name")
    return counts.join(bounded_broadcast(names), "site_id", "left")


# ---------------------------------------------------------------------------
# Visits (analysis view of the visit table)
# ---------------------------------------------------------------------------


def _with_year(view: DataFrame) -> DataFrame:
    return view.withColumn("year", F.col("survey_year"))


def count_season(view: DataFrame) -> DataFrame:
    return count_table(view, ["season"], ["gid", "season"])


def count_system(view: DataFrame) -> DataFrame:
    return count_table(view, ["system_type"], ["gid", "system_type"])


def count_site(view: DataFrame, sites: DataFrame) -> DataFrame:
    counts = count_table(view, ["site_id"], ["gid", "survey_date", "site_id"])
    return attach_site_name(counts, sites).select("site_id", "general_location_name", "n", "perc")


def count_season_year(view: DataFrame) -> DataFrame:
    return count_table(_with_year(view), ["season", "year"], ["gid", "season", "year"], "season")


def count_system_year(view: DataFrame) -> DataFrame:
    return count_table(
        _with_year(view), ["system_type", "year"], ["gid", "year", "system_type"], "system_type", "system"
    )


def count_month_year(view: DataFrame) -> DataFrame:
    rows = _with_year(view).withColumn("month", X.month_label("survey_date"))
    return count_table(rows, ["month", "year"], ["gid", "survey_date"], "month")


def count_site_year(view: DataFrame, sites: DataFrame) -> DataFrame:
    counts = count_table(_with_year(view), ["site_id", "year"], ["gid", "survey_date"], "site_id", "site")
    return attach_site_name(counts, sites).select(
        "site_id", "year", "general_location_name", "n", "perc", "avg_n_site", "sd_n_site"
    )


# ---------------------------------------------------------------------------
# Filters (analysis view of the filter join)
# ---------------------------------------------------------------------------

FILTER_GUARD = ["gid", "survey_global_id", "season", "filter_type", "filter_label"]


def count_filtertype_season(view: DataFrame) -> DataFrame:
    return count_table(view, ["filter_type", "season"], FILTER_GUARD, "season")


def count_filtertype_system(view: DataFrame) -> DataFrame:
    return count_table(
        view, ["filter_type", "system_type"], FILTER_GUARD + ["system_type"], "system_type", "system"
    )


def count_filtertype_year(view: DataFrame) -> DataFrame:
    return count_table(_with_year(view), ["filter_type", "year"], FILTER_GUARD + ["year"], "year")


def count_filters_season_year(view: DataFrame) -> DataFrame:
    """Filters per season and year with the spread across years per season."""
    return count_table(_with_year(view), ["season", "year"], ["season", "year"], "season")


# ---------------------------------------------------------------------------
# Collections (analysis view of the collection join); share of all rows
# ---------------------------------------------------------------------------

COLLECTION_GUARD = ["gid", "survey_global_id", "season", "collection_type"]


def _collections(view: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    return count_table(_with_year(view), keys, COLLECTION_GUARD + extra, denominator="all")


def count_coltype_year(view: DataFrame) -> DataFrame:
    return _collections(view, ["collection_type", "year"], ["year"])


def count_coltype_system(view: DataFrame) -> DataFrame:
    return _collections(view, ["collection_type", "system_type"], ["system_type"])


def count_coltype_site(view: DataFrame) -> DataFrame:
    return _collections(view, ["collection_type", "site_id"], ["site_id"])


def count_collection_year_site(view: DataFrame) -> DataFrame:
    return _collections(view, ["survey_year", "site_id"], ["survey_year", "site_id"])


def count_collection_year_system(view: DataFrame) -> DataFrame:
    return _collections(view, ["survey_year", "system_type"], ["survey_year", "system_type"])


def count_coltype_site_year(view: DataFrame) -> DataFrame:
    return _collections(view, ["collection_type", "site_id", "survey_year"], ["site_id", "survey_year"])


# ---------------------------------------------------------------------------
# Prefilters
# ---------------------------------------------------------------------------


def _classed_filters(view: DataFrame) -> DataFrame:
    rows = view.where(
        F.col("gid").isNotNull() & F.col("survey_global_id").isNotNull()
        & F.col("filter_type").isNotNull() & F.col("filter_label").isNotNull()
        & F.col("season").isNotNull() & F.col("collection_global_id").isNotNull()
    )
    cls = F.when(F.col("filter_type") == "nitex", F.lit("nitex")).otherwise(F.lit("not_nitex"))
    return rows.select("collection_global_id", cls.alias("filter_class"))


def collection_filter_classes(view: DataFrame) -> DataFrame:
    """Distinct (collection, class) pairs, class ``nitex`` or ``not_nitex``."""
    return _classed_filters(view).distinct()


def prefilter_share(view: DataFrame) -> DataFrame:
    """Collections with both filter classes (``classes = 2``) versus one (``1``)."""
    spark = view.sparkSession
    per_collection = collection_filter_classes(view).groupBy("collection_global_id").agg(
        F.count(F.lit(1)).cast("int").alias("classes")
    )
    counts = per_collection.groupBy("classes").agg(F.count(F.lit(1)).alias("n"))
    both = spark.range(1, 3).select(F.col("id").cast("int").alias("classes"))
    out = both.join(counts, "classes", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy())
    perc = F.when(total > 0, F.lit(100.0) * F.col("n") / total)
    return out.withColumn("perc", X.round_half_even(perc)).select("classes", "n", "perc")


def crew_per_visit(crew_join: DataFrame) -> DataFrame:
    """Named crew members of every visit, with mean and sample deviation over the visits of its season."""
    visits = crew_join.where("survey_global_id is not null").groupBy("survey_global_id", X.season("survey_date").alias("season")).agg(
        F.count(F.lit(1)).alias("n_crew")
    )
    seasons = visits.groupBy("season").agg(F.avg("n_crew").alias("avg_n_season"), F.stddev_samp("n_crew").alias("sd_n_season"))
    return visits.join(seasons, "season", "left").select("survey_global_id", "season", "n_crew", "avg_n_season", "sd_n_season")


def filter_volume(view: DataFrame, filters: DataFrame) -> DataFrame:
    """Filtered volume per filter type, system and season, with the type's share of system and season."""
    volumes = filters.where("filter_vol is not null").select(F.col("filter_global_id").alias("gid"), "filter_vol")
    kept = view.dropna(subset=[*FILTER_GUARD, "system_type"]).join(volumes, "gid")
    sums = kept.groupBy("filter_type", "system_type", "season").agg(F.count(F.lit(1)).alias("n_filters"), F.sum("filter_vol").alias("total_vol"))
    whole = F.sum("total_vol").over(Window.partitionBy("system_type", "season"))
    return sums.withColumn("perc", F.when(whole != 0, 100 * F.col("total_vol") / whole))


#: What must be known of a record of each kind for it to count.
COUNTED_RECORDS = {
    "survey": [], "crew": [], "envmeas": ["site_id"], "collection": ["site_id", "collection_type"],
    "filter": ["collection_global_id", "filter_type", "filter_label"], "subcore": ["survey_global_id"],
}


def project_record_counts(records: Mapping[str, DataFrame], lookup: DataFrame, projects: Iterable[str]) -> DataFrame:
    """Records of every kind at the sites of chosen projects, per season, system, month, year and site.

    Records are counted once per kind, site and visit month; all groupings and
    the choice of sites then work on these counts.
    """
    keys = ["site_id", "system_type", "survey_year", "month"]
    parts = [
        df.dropna(subset=COUNTED_RECORDS[kind]).select(F.lit(kind).alias("record_kind"), *keys[:3], F.month("survey_date").alias("month"))
        for kind, df in records.items()
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("record_kind", *keys).agg(F.count(F.lit(1)).alias("n"))
    chosen = filter_by_site_project(counts, lookup, projects, default_project=None)
    day = F.make_date(F.lit(2000), "month", F.lit(1))
    values = {
        "season": X.season(day), "system_type": X.system_label("system_type"), "month": X.month_label(day),
        "survey_year": F.col("survey_year").cast("string"), "site_id": F.col("site_id"),
    }
    groupings = F.explode(F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("group_value")) for name, value in values.items()]))
    grouped = chosen.select("record_kind", "n", groupings.alias("g")).where("g.group_value is not null").groupBy(
        "record_kind", F.col("g.grouping").alias("grouping"), F.col("g.group_value").alias("group_value")
    ).agg(F.sum("n").alias("n"))
    whole = F.sum("n").over(Window.partitionBy("record_kind", "grouping"))
    return grouped.withColumn("perc", X.round_half_even(F.lit(100.0) * F.col("n") / whole))
