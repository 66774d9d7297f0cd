"""Site coverage: which registered, unregistered and ad hoc sites have records.

Also the coverage shares, blank counts, table profiles and the registry's
bounding box.  Every figure is an aggregate; denominators are joined from
the same aggregation, so no result needs a cross join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.functions import columns as X
from fieldsurvey.operators.cohorts import drop_soft_deleted, require_complete
from fieldsurvey.operators.ranking import dense_numbers

REGISTRY_ATTRS = ["general_location_name", "project_ids", "system_type", "watershed_code", "lon", "lat"]


def dense_ids(df: DataFrame, prefix: str) -> DataFrame:
    """Give distinct rows an ``id``: ``<prefix>1, <prefix>2, ...``, without a single-task window."""
    return dense_numbers(df, "id").withColumn("id", F.concat(F.lit(prefix), F.col("id").cast("string")))


def registered_coverage(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct recorded sites (except exactly ``other``) full-joined to the registry.

    ``RecordsExist`` is ``Yes`` for a site with records, else ``No``; a
    recorded but unregistered site has null registry attributes.
    """
    seen = (
        records.where(F.col("site_id").isNotNull() & (F.col("site_id") != "other"))
        .select("site_id").distinct().withColumn("_seen", F.lit(True))
    )
    reg = sites.select("site_id", *REGISTRY_ATTRS)
    joined = seen.join(reg, "site_id", "full")
    flag = F.when(F.col("_seen"), F.lit("Yes")).otherwise(F.lit("No"))
    return joined.withColumn("RecordsExist", flag).drop("_seen")


def adhoc_places(
    records: DataFrame, positive: Column | None = None
) -> DataFrame:
    """Distinct ad hoc places at site exactly ``other`` with a positive coordinate."""
    if positive is None:
        positive = (F.col("lat_manual") > 0) | (F.col("long_manual") > 0)
    rows = records.where((F.col("site_id") == "other") & positive)
    places = rows.select(
        "general_location_name", "project_ids",
        F.col("long_manual").alias("lon"), F.col("lat_manual").alias("lat"),
    ).distinct()
    return places.withColumns({
        "site_id": F.lit("other"),
        "system_type": F.lit("other"),
        "watershed_code": F.lit("other"),
        "RecordsExist": F.lit("Yes"),
    })


def adhoc_sites(records: DataFrame) -> DataFrame:
    """Ad hoc places numbered ``o1, o2, ...``."""
    places = adhoc_places(records)
    return dense_ids(places, "o").select(
        *schemas.SITE_INVENTORY
    )


def site_inventory(records: DataFrame, sites: DataFrame, with_ids: bool = True) -> DataFrame:
    """Registered and visited sites (``s1, ...``) and ad hoc places (``o1, ...``)."""
    part1 = registered_coverage(records, sites)
    part2 = adhoc_places(records)
    if with_ids:
        part1 = dense_ids(part1, "s")
        part2 = dense_ids(part2, "o")
        return part1.select(*schemas.SITE_INVENTORY).unionByName(part2.select(*schemas.SITE_INVENTORY))
    cols = [c for c in schemas.SITE_INVENTORY if c != "id"]
    return part1.select(*cols).unionByName(part2.select(*cols))


def site_listing(inventory: DataFrame, only_visited: bool = True) -> DataFrame:
    """``SiteID, SiteName, Projects`` (and ``RecordsExist`` unless only visited sites)."""
    rows = inventory.where(F.col("RecordsExist") == "Yes") if only_visited else inventory
    cols = [
        F.col("site_id").alias("SiteID"),
        F.col("general_location_name").alias("SiteName"),
        F.col("project_ids").alias("Projects"),
    ]
    if not only_visited:
        cols.append(F.col("RecordsExist"))
    return rows.select(*cols)


def registry_coverage_share(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Count and share of registered-and-visited sites with and without records."""
    part1 = registered_coverage(records, sites)
    counts = part1.groupBy("RecordsExist").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("perc", X.round_half_even(F.lit(100.0) * F.col("n") / total))


# Cohorts for the site inventories of one variable, type or subcores.

def envmeas_cohort(envmeas_join: DataFrame, variable: str = "salinity") -> DataFrame:
    return require_complete(envmeas_join, ["site_id", "env_measurements", variable])


def collection_cohort(collection_join: DataFrame, ctype: str = "water_sample") -> DataFrame:
    return collection_join.where(F.col("site_id").isNotNull() & (F.col("collection_type") == ctype))


def filter_cohort(filter_join: DataFrame, ftype: str = "nitex") -> DataFrame:
    rows = drop_soft_deleted(filter_join)
    rows = require_complete(rows, ["survey_global_id", "filter_global_id", "filter_type", "filter_label"])
    return rows.where(F.col("filter_type") == ftype)


def subcore_cohort(subcore_join: DataFrame) -> DataFrame:
    return require_complete(subcore_join, ["survey_global_id", "collection_global_id"])


# ---------------------------------------------------------------------------
# Coverage shares
# ---------------------------------------------------------------------------


def survey_coverage_pct(children: Mapping[str, DataFrame], surveys: DataFrame) -> DataFrame:
    """Per child table, distinct visits with a child and their share of all visits."""
    spark = surveys.sparkSession
    parts = [surveys.select(F.lit("__all__").alias("child"), "survey_global_id")]
    for name, df in children.items():
        parts.append(df.select(F.lit(name).alias("child"), "survey_global_id"))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    counts = (
        ids.where(F.col("survey_global_id").isNotNull()).distinct()
        .groupBy("child").agg(F.count(F.lit(1)).alias("n_surveys"))
    )
    names = spark.createDataFrame([(n,) for n in ["__all__", *children]], "child string")
    counts = names.join(counts, "child", "left").withColumn("n_surveys", F.coalesce("n_surveys", F.lit(0)))
    denom = F.max(F.when(F.col("child") == "__all__", F.col("n_surveys"))).over(Window.partitionBy())
    pct = F.when(denom > 0, F.lit(100.0) * F.col("n_surveys") / denom)
    out = counts.withColumn("pct", X.round_half_even(pct)).where(F.col("child") != "__all__")
    return out.select("child", F.col("n_surveys").cast("long"), "pct")


def site_coverage_pct(
    envmeas_join: DataFrame,
    surveys: DataFrame,
    variables: Sequence[str] = schemas.MEASURED_VARIABLES,
) -> DataFrame:
    """Per variable, sites with readings as a share of surveyed and of measured sites."""
    spark = surveys.sparkSession
    variables = list(variables)
    long = envmeas_join.select(
        "site_id",
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
            for v in variables
        ])).alias("_v"),
    ).where(F.col("_v.value").isNotNull()).select(F.col("_v.variable").alias("variable"), "site_id")
    parts = (
        long.unionByName(envmeas_join.select(F.lit("__measured__").alias("variable"), "site_id"))
        .unionByName(surveys.select(F.lit("__surveyed__").alias("variable"), "site_id"))
    )
    counts = (
        parts.where(F.col("site_id").isNotNull()).distinct()
        .groupBy("variable").agg(F.count(F.lit(1)).alias("n_sites"))
    )
    names = spark.createDataFrame(
        [(v,) for v in ["__surveyed__", "__measured__", *variables]], "variable string"
    )
    counts = names.join(counts, "variable", "left").withColumn("n_sites", F.coalesce("n_sites", F.lit(0)))
    everything = Window.partitionBy()
    surveyed = F.max(F.when(F.col("variable") == "__surveyed__", F.col("n_sites"))).over(everything)
    measured = F.max(F.when(F.col("variable") == "__measured__", F.col("n_sites"))).over(everything)
    out = counts.withColumns({
        "pct_of_surveyed": X.round_half_even(F.when(surveyed > 0, F.lit(100.0) * F.col("n_sites") / surveyed)),
        "pct_of_measured": X.round_half_even(F.when(measured > 0, F.lit(100.0) * F.col("n_sites") / measured)),
    }).where(~F.col("variable").startswith("__"))
    return out.select("variable", F.col("n_sites").cast("long"), "pct_of_surveyed", "pct_of_measured")


def collection_site_coverage_pct(collection_join: DataFrame, surveys: DataFrame) -> DataFrame:
    """Sites with water samples, cores or a recorded depth, as shares of surveyed and of collected sites."""
    measures = {
        "water_sample": F.col("collection_type") == "water_sample", "sed_sample": F.col("collection_type") == "sed_sample",
        "water_depth": F.col("water_depth").isNotNull(), "depth_core_collected": F.col("depth_core_collected").isNotNull(),
    }
    has = [F.max(F.coalesce(test, F.lit(False)).cast("int")).alias(name) for name, test in measures.items()]
    sites = collection_join.where("site_id is not null").groupBy("site_id").agg(*has)
    counts = sites.agg(F.count(F.lit(1)).alias("collected"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures])
    surveyed = surveys.agg(F.countDistinct("site_id").alias("surveyed"))
    share = lambda whole: X.round_half_even(F.when(F.col(whole) > 0, F.lit(100.0) * F.col("n_sites") / F.col(whole)))
    # Both sides are one row.
    return counts.join(F.broadcast(surveyed)).unpivot(["collected", "surveyed"], list(measures), "measure", "n_sites").select(
        "measure", "n_sites", share("surveyed").alias("pct_of_surveyed"), share("collected").alias("pct_of_collected")
    )


#: Sites that one visit is compared with at once.
NEAR_SITES = 1000


def adhoc_nearest_site(surveys: DataFrame, sites: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """The registered site nearest to every ad hoc visit on the sphere.

    Places without usable coordinates take no part.  Visits are compared with
    the registry in blocks of sites, within each task.
    """
    def usable(lat: str, lon: str) -> Column:
        return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180) & (F.col(lat) != 0) & (F.col(lon) != 0)

    known = sites.where(usable("lat", "lon")).select(F.struct("site_id", "general_location_name", "lat", "lon").alias("site"))
    count = -(-known.count() // NEAR_SITES)
    visits = surveys.where((F.lower("site_id") == "other") & usable("lat_manual", "long_manual"))
    if not count:
        count, visits = 1, visits.limit(0)
    blocks = known.groupBy(F.pmod(F.xxhash64("site.site_id"), F.lit(count)).alias("block")).agg(F.collect_list("site").alias("sites"))
    half_square = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)

    def measured(site: Column) -> Column:
        bow = half_square(site["lat"], F.col("lat_manual")) + F.cos(F.radians(site["lat"])) * F.cos(F.radians("lat_manual")) * half_square(site["lon"], F.col("long_manual"))
        distance = F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(bow, F.lit(1.0))))
        return F.struct(distance.alias("distance_km"), site["site_id"].alias("site_id"), site["general_location_name"].alias("name"))

    near = visits.select("survey_global_id", "lat_manual", "long_manual", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block"))
    best = near.join(blocks, "block").select("survey_global_id", F.array_min(F.transform("sites", measured)).alias("best"))
    return best.groupBy("survey_global_id").agg(F.min("best").alias("best")).select(
        "survey_global_id", F.col("best.site_id").alias("nearest_site_id"), F.col("best.name").alias("general_location_name"), "best.distance_km"
    )


# ---------------------------------------------------------------------------
# Data-quality counts
# ---------------------------------------------------------------------------


def blank_counts(tables: Mapping[str, DataFrame], checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (table, column): rows where the column is null and the table's row count."""
    parts = []
    for table_name, column in checks:
        df = tables[table_name]
        parts.append(df.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(F.col(column).isNull()).alias("n_blank"),
            F.count(F.lit(1)).alias("n_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, row count and non-null count.

    One aggregation per table counts every column at once.
    """
    parts = []
    for table_name, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)],
        )
        long = wide.select(
            "_rows",
            F.explode(F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"_c{i}").alias("n_nonnull"),
                )
                for i, c in enumerate(cols)
            ])).alias("_p"),
        )
        parts.append(long.select(
            F.lit(table_name).alias("table_name"),
            F.col("_p.column_name").alias("column_name"),
            F.col("_p.position").alias("position"),
            F.col("_rows").alias("n_rows"),
            F.col("_p.n_nonnull").alias("n_nonnull"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def site_bounding_box(sites: DataFrame) -> DataFrame:
    """Smallest and largest registry longitude and latitude, ignoring nulls."""
    return sites.agg(
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
    )
