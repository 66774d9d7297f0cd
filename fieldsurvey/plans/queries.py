"""Named analyses over a landed data set.

Each function takes a session and the folder holding the landed tables
(``site_visit``, ``visit_crew``, ``env_reading``, ``field_collection``,
``filter_sample``, ``site_registry``, ``asv_reads``, ...) and returns a
DataFrame.  Parameters have the defaults of the notebook and dashboard
they come from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.operators import cohorts, conflicts, counts, coverage, profiles, sequencing, taxa
from fieldsurvey.operators.curate import NORMALIZED_TABLES, CuratedTables, version_order
from fieldsurvey.plans.jobs import store_layers
from fieldsurvey.runtime import remove_made, work_dir
from fieldsurvey.sources.tables import LandedLayers, read_site_registry, read_table


def curated(spark: SparkSession, data_dir: str, strict: bool = True) -> CuratedTables:
    """The cleaned and joined tables of a landed data set, built from the raw layers on use.

    An analysis reads only the layers and columns that it needs, so it runs
    without the others and faults in them don't touch it.  ``strict=False``
    turns unparseable times into nulls.  Of record versions that tie on edit
    time and object id, any may count.
    """
    return CuratedTables(LandedLayers(spark, data_dir), strict, settle_ties=False)


def whole_tables(spark: SparkSession, data_dir: str) -> CuratedTables:
    """As :func:`curated`, for results that hold all columns: tied versions are settled by them."""
    return CuratedTables(LandedLayers(spark, data_dir))


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_site_registry(spark, data_dir)


# ---------------------------------------------------------------------------
# Cleaned layers and joins
# ---------------------------------------------------------------------------


def normalize_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current visits with parsed time, date parts, decoded projects, system code, coordinates."""
    return whole_tables(spark, data_dir).normalize_survey


def normalize_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).normalize_crew


def normalize_envmeas(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).normalize_envmeas


def normalize_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).normalize_collection


def normalize_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).normalize_filter


def survey_crew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).survey_crew_join


def survey_envmeas_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).survey_envmeas_join


def survey_collection_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).survey_collection_join


def clean_filter_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).clean_filter_join


def clean_subcore_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_tables(spark, data_dir).clean_subcore_join


def latest_visit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each visit and the number of distinct versions it had.

    The latest version follows the same order as curation (last edit, then
    highest objectid, then the other columns).  Distinct versions are counted
    by removing exact repeats first; both steps shuffle on the visit id only.
    """
    raw = read_table(spark, data_dir, schemas.SURVEY.table)
    key = schemas.SURVEY.key
    ranked = raw.withColumn("_rn", F.row_number().over(version_order(raw, schemas.SURVEY)))
    latest = ranked.where(F.col("_rn") == 1).select(key, "objectid", schemas.SURVEY.edit_col, "env_notes")
    versions = raw.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n_versions"))
    return latest.join(versions, key, "left")


# ---------------------------------------------------------------------------
# Views and cohorts
# ---------------------------------------------------------------------------


def _survey_view(c: CuratedTables) -> DataFrame:
    return cohorts.analysis_view(c.normalize_survey, "survey")


def _filter_view(c: CuratedTables) -> DataFrame:
    return cohorts.analysis_view(c.clean_filter_join, "filter")


def _collection_view(c: CuratedTables) -> DataFrame:
    return cohorts.analysis_view(c.survey_collection_join, "collection")


def _envmeas_view(c: CuratedTables) -> DataFrame:
    return cohorts.analysis_view(c.survey_envmeas_join, "envmeas")


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter analysis view: soft deletes removed, seasons, spelled-out systems, ``gid``."""
    return _filter_view(curated(spark, data_dir))


def site_project_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.site_project_lookup(_sites(spark, data_dir))


def filter_by_site_project(
    spark: SparkSession, data_dir: str, projects: Sequence[str] = schemas.PROJECT_CHOICES
) -> DataFrame:
    """Visits at sites whose registry purpose names a chosen project, with ``sid_prjs``."""
    c = curated(spark, data_dir)
    lookup = cohorts.site_project_lookup(_sites(spark, data_dir))
    return cohorts.filter_by_site_project(c.normalize_survey, lookup, projects)


def sites_for_projects(
    spark: SparkSession, data_dir: str, projects: Sequence[str] = ("Index Sites (T3)",)
) -> DataFrame:
    return cohorts.sites_for_projects(_sites(spark, data_dir), projects)


# ---------------------------------------------------------------------------
# Counts
# ---------------------------------------------------------------------------


def count_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_season(_survey_view(curated(spark, data_dir)))


def count_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_system(_survey_view(curated(spark, data_dir)))


def count_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_site(_survey_view(curated(spark, data_dir)), _sites(spark, data_dir))


def count_season_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_season_year(_survey_view(curated(spark, data_dir)))


def count_system_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_system_year(_survey_view(curated(spark, data_dir)))


def count_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_month_year(_survey_view(curated(spark, data_dir)))


def count_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_site_year(_survey_view(curated(spark, data_dir)), _sites(spark, data_dir))


def count_filtertype_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_filtertype_season(_filter_view(curated(spark, data_dir)))


def count_filtertype_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_filtertype_system(_filter_view(curated(spark, data_dir)))


def count_filtertype_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_filtertype_year(_filter_view(curated(spark, data_dir)))


def count_coltype_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_coltype_year(_collection_view(curated(spark, data_dir)))


def count_coltype_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_coltype_system(_collection_view(curated(spark, data_dir)))


def count_coltype_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_coltype_site(_collection_view(curated(spark, data_dir)))


def count_collection_year_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_collection_year_site(_collection_view(curated(spark, data_dir)))


def count_collection_year_system(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_collection_year_system(_collection_view(curated(spark, data_dir)))


def count_coltype_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_coltype_site_year(_collection_view(curated(spark, data_dir)))


def filters_season_year_by_project(
    spark: SparkSession, data_dir: str, projects: Sequence[str] = ("Index Sites (T3)",)
) -> DataFrame:
    """Filters per season and year at sites serving the chosen projects, with spread by season."""
    c = curated(spark, data_dir)
    rows = cohorts.record_cohort(_filter_view(c), "filter")
    lookup = cohorts.site_project_lookup(_sites(spark, data_dir))
    chosen = cohorts.filter_by_site_project(rows, lookup, projects, default_project=None)
    return counts.count_filters_season_year(chosen)


def prefilter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.prefilter_share(_filter_view(curated(spark, data_dir)))


def collection_filter_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.collection_filter_classes(_filter_view(curated(spark, data_dir)))


# ---------------------------------------------------------------------------
# Coverage
# ---------------------------------------------------------------------------


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, visited-unregistered and ad hoc sites, with whether visits exist."""
    c = curated(spark, data_dir)
    return coverage.site_inventory(c.normalize_survey, _sites(spark, data_dir))


def registry_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    return coverage.registry_coverage_share(c.normalize_survey, _sites(spark, data_dir))


def envmeas_variable_sites(spark: SparkSession, data_dir: str, variable: str = "salinity") -> DataFrame:
    c = curated(spark, data_dir)
    return coverage.site_inventory(coverage.envmeas_cohort(c.survey_envmeas_join, variable), _sites(spark, data_dir))


def collection_type_sites(spark: SparkSession, data_dir: str, ctype: str = "water_sample") -> DataFrame:
    c = curated(spark, data_dir)
    rows = coverage.collection_cohort(c.survey_collection_join, ctype)
    return coverage.site_inventory(rows, _sites(spark, data_dir))


def filter_type_sites(spark: SparkSession, data_dir: str, ftype: str = "nitex") -> DataFrame:
    c = curated(spark, data_dir)
    return coverage.site_inventory(coverage.filter_cohort(c.clean_filter_join, ftype), _sites(spark, data_dir))


def subcore_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    return coverage.site_inventory(coverage.subcore_cohort(c.subcores), _sites(spark, data_dir))


def site_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    inventory = coverage.site_inventory(c.normalize_survey, _sites(spark, data_dir), with_ids=False)
    return coverage.site_listing(inventory)


def adhoc_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.adhoc_sites(curated(spark, data_dir).normalize_survey)


def survey_coverage_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    children = {
        "crew": c.survey_crew_join,
        "envmeas": c.survey_envmeas_join,
        "collection": c.survey_collection_join,
        "filter": c.clean_filter_join,
        "subcore": c.subcores,
    }
    return coverage.survey_coverage_pct(children, c.normalize_survey)


def site_coverage_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    return coverage.site_coverage_pct(c.survey_envmeas_join, c.normalize_survey)


BLANK_CHECKS = [
    ("normalize_survey", "site_id"),
    ("survey_envmeas_join", "env_measurements"),
    ("normalize_collection", "collection_type"),
    ("normalize_filter", "filter_type"),
    ("normalize_filter", "filter_label"),
    ("clean_subcore_join", "min_subcore_barcode"),
]


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = curated(spark, data_dir)
    tables = {name: c.subcores if name == "clean_subcore_join" else c.table(name) for name in {t for t, _ in BLANK_CHECKS}}
    return coverage.blank_counts(tables, BLANK_CHECKS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and filled cells of every column of the ten cleaned tables.

    Each layer is cleaned once, into a folder that is removed at the end.
    """
    folder = work_dir(spark, "profile")
    stored = store_layers(spark, LandedLayers(spark, data_dir), {name: f"{folder}/{name}" for name in NORMALIZED_TABLES})
    tables = {name: stored.subcores if name == "clean_subcore_join" else stored.table(name) for name in schemas.CURATED_TABLES}
    profile = coverage.table_profile(tables).checkpoint()
    remove_made(spark, folder)
    return profile


def site_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.site_bounding_box(_sites(spark, data_dir))


# ---------------------------------------------------------------------------
# Listings and range filters
# ---------------------------------------------------------------------------


def measurements_in_range(
    spark: SparkSession, data_dir: str, variable: str = "water_temp",
    lo: float | None = None, hi: float | None = None,
) -> DataFrame:
    return cohorts.measurements_in_range(_envmeas_view(curated(spark, data_dir)), variable, lo, hi)


def water_collections_in_range(
    spark: SparkSession, data_dir: str, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    return cohorts.collections_in_range(_collection_view(curated(spark, data_dir)), "water_sample", lo, hi)


def sediment_collections_in_range(
    spark: SparkSession, data_dir: str, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    return cohorts.collections_in_range(_collection_view(curated(spark, data_dir)), "sed_sample", lo, hi)


def threshold_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.threshold_outliers(_envmeas_view(curated(spark, data_dir)))


def measurements_for_system(
    spark: SparkSession, data_dir: str, variable: str = "water_temp", system: str = "Stream"
) -> DataFrame:
    return cohorts.measurements_for_system(_envmeas_view(curated(spark, data_dir)), variable, system)


def collection_listing(spark: SparkSession, data_dir: str, ctype: str = "water_sample") -> DataFrame:
    return cohorts.collection_listing(_collection_view(curated(spark, data_dir)), ctype)


def other_filter_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.other_filter_listing(_filter_view(curated(spark, data_dir)))


def depth_month_points(spark: SparkSession, data_dir: str, variable: str = "water_temp") -> DataFrame:
    return cohorts.depth_month_points(_envmeas_view(curated(spark, data_dir)), variable)


# ---------------------------------------------------------------------------
# Distributions
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Read matrix
# ---------------------------------------------------------------------------


def _taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.TAXA_TABLE)


def melt_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxa.melt_taxa(_taxa(spark, data_dir))


def asv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxa.asv_table(_taxa(spark, data_dir))


def taxon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxa.taxon_table(_taxa(spark, data_dir))


def distinct_asvs(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxa.distinct_asvs(taxa.melt_taxa(_taxa(spark, data_dir)))


def asv_reads_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequencing depth per sample: total reads, variants seen, zero and missing cells."""
    return taxa.reads_per_sample(taxa.melt_taxa(_taxa(spark, data_dir)))


# ---------------------------------------------------------------------------
# Records of all kinds, profiles and sequenced samples
# ---------------------------------------------------------------------------


def project_record_counts(spark: SparkSession, data_dir: str, projects: Sequence[str] = ("Index Sites (T3)",)) -> DataFrame:
    """Visits, crew, readings, collections, filters and subcores at the sites of chosen projects."""
    c = curated(spark, data_dir)
    records = {
        "survey": c.normalize_survey, "crew": c.survey_crew_join, "envmeas": c.survey_envmeas_join,
        "collection": c.survey_collection_join, "filter": cohorts.drop_soft_deleted(c.clean_filter_join), "subcore": c.subcores,
    }
    return counts.project_record_counts(records, cohorts.site_project_lookup(_sites(spark, data_dir)), projects)


def count_crew_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crew size of every visit beside the usual size in its season."""
    return counts.crew_per_visit(curated(spark, data_dir).survey_crew_join)


def filter_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered water per filter type, system and season."""
    c = curated(spark, data_dir)
    return counts.filter_volume(_filter_view(c), c.normalize_filter)


def collection_site_coverage_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sites with water samples, sediment cores or a recorded depth."""
    c = curated(spark, data_dir)
    return coverage.collection_site_coverage_pct(c.survey_collection_join, c.normalize_survey)


def collection_depth_sites(spark: SparkSession, data_dir: str, column: str = "water_depth") -> DataFrame:
    """Sites with collections of a recorded depth; ``collection_type`` takes collections of any type."""
    rows = cohorts.require_complete(curated(spark, data_dir).survey_collection_join, ["site_id", "collection_type", column])
    return coverage.site_inventory(rows, _sites(spark, data_dir))


def adhoc_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest registered site of every visit to an ad hoc place."""
    return coverage.adhoc_nearest_site(curated(spark, data_dir).normalize_survey, _sites(spark, data_dir))


def reading_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its change from the reading above, to check stratification."""
    return profiles.depth_profile(curated(spark, data_dir).survey_envmeas_join)


def water_sample_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water conditions measured nearest to the depth of every water sample."""
    c = curated(spark, data_dir)
    return profiles.water_sample_conditions(c.survey_collection_join, c.survey_envmeas_join)


def taxon_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each taxon was found."""
    return sequencing.taxon_occurrences(_taxa(spark, data_dir), read_table(spark, data_dir, "sequenced_sample"), curated(spark, data_dir))


def variants_in_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants that any control sample holds, to find contamination."""
    return sequencing.variants_in_controls(_taxa(spark, data_dir), read_table(spark, data_dir, "sequenced_sample"), curated(spark, data_dir))


def sample_dissimilarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every two sequenced samples differ."""
    return sequencing.sample_dissimilarity(_taxa(spark, data_dir))


def taxon_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water conditions in which each taxon was found."""
    return sequencing.taxon_conditions(_taxa(spark, data_dir), read_table(spark, data_dir, "sequenced_sample"), curated(spark, data_dir))


def taxon_level_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composition of every sample at each taxonomic level."""
    return taxa.level_reads(_taxa(spark, data_dir))


def sample_diversity(spark: SparkSession, data_dir: str, depth: int = 1000) -> DataFrame:
    """Diversity of every sequenced sample, comparable between samples of different depth."""
    return taxa.sample_diversity(_taxa(spark, data_dir), depth)


def record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a parent, and form answers that contradict the records below them."""
    return conflicts.record_conflicts(curated(spark, data_dir))
