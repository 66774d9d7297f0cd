"""Curation: current versions of the five form layers and the five joined tables.

Children join to their visit with the child on the left, so an orphan child
keeps null visit columns and a visit without children does not appear.
A null parent id matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey import schemas
from fieldsurvey.functions import columns as X
from fieldsurvey.operators.ranking import global_index
from fieldsurvey.runtime import bounded_broadcast, checkpoint_dir
from fieldsurvey.schemas import Layer


def validate_layer(df: DataFrame, layer: Layer) -> None:
    """Fail with the layer and column names when a required column is missing."""
    present = set(df.columns)
    missing = [c for c in layer.columns if c not in present]
    if missing:
        raise ValueError(
            f"layer '{layer.name}' ({layer.table}) lacks required column(s): {', '.join(missing)}"
        )


#: Largest number of repeated keys, eight bytes each, that is sent to every task.
REPEATED_MAX_KEYS = 2_000_000


def repeated_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Hashes ``_hash`` of the keys that several rows have, or None if there are too many to send around."""
    checkpoint_dir(df.sparkSession)
    found = df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    return F.broadcast(found) if found.count() <= REPEATED_MAX_KEYS else None


def current_versions(df: DataFrame, layer: Layer, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    """Blanks to null, then one row per GlobalID: the one edited last.

    Exact repeats collapse; versions tied on edit time are broken by
    ``objectid`` (highest first) and then by the remaining columns in layer
    order (smallest first, nulls last), so the pick is the same in every run
    and on any partitioning.  Without ``settle_ties`` any version that ties on
    edit time and ``objectid`` may be picked, and only columns that are used
    later are read.

    With ``find_repeated`` a job first finds the keys that several rows have, so
    only these rows are shuffled with all their columns.
    """
    df = X.blank_to_null(df)
    repeated = repeated_keys(df, layer.key) if find_repeated else None
    if repeated is None:
        return _latest(df, layer, settle_ties)
    hashed = df.withColumn("_hash", F.xxhash64(layer.key))
    several = _latest(hashed.join(repeated, "_hash", "left_semi"), layer, settle_ties)
    return hashed.join(repeated, "_hash", "left_anti").unionByName(several).drop("_hash")


def _latest(df: DataFrame, layer: Layer, settle_ties: bool) -> DataFrame:
    return df.withColumn("_rn", F.row_number().over(version_order(df, layer, settle_ties))).where(
        F.col("_rn") == 1
    ).drop("_rn")


def version_order(df: DataFrame, layer: Layer, settle_ties: bool = True) -> Window:
    """Window over one GlobalID, latest version first (see :func:`current_versions`)."""
    order = [F.col(layer.edit_col).desc_nulls_last()]
    if "objectid" in df.columns:
        order.append(F.col("objectid").desc_nulls_last())
    if settle_ties:
        rest = [c for c in layer.columns if c not in (layer.key, layer.edit_col) and c in df.columns]
        order += [F.col(c).asc_nulls_last() for c in rest]
    return Window.partitionBy(layer.key).orderBy(*order)


def drop_all_blank(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row only when every listed column is null or empty."""
    cols = list(cols)
    keep = None
    for c in cols:
        term = F.nullif(F.col(c).cast("string"), F.lit("")).isNotNull()
        keep = term if keep is None else (keep | term)
    return df.where(keep)


# ---------------------------------------------------------------------------
# Normalised layers
# ---------------------------------------------------------------------------

SURVEY_EXTRA = ["x", "y", "gps_cap_alt", "gps_cap_horacc", "gps_cap_vertacc"]


def normalize_survey_full(raw: DataFrame, strict: bool = True, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    """Cleaned visits with the 49 columns the joins see (the written table drops five)."""
    validate_layer(raw, schemas.SURVEY)
    cur = current_versions(raw, schemas.SURVEY, settle_ties, find_repeated)
    ts = X.parse_timestamp("survey_datetime", strict, what="survey layer column survey_datetime")
    cur = cur.withColumn("survey_datetime", ts)
    derived = {
        **X.date_parts("survey_datetime"),
        "project_ids": X.decode_projects("project_ids"),
        "system_type": X.system_code("site_id"),
        "lat_manual": X.coordinate_fallback("lat_manual", "gps_cap_lat"),
        "long_manual": X.coordinate_fallback("long_manual", "gps_cap_long"),
    }
    out = cur.withColumns(derived)
    return out.select(*schemas.SURVEY_OUT, *SURVEY_EXTRA)


def normalize_survey(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The cleaned visit table as written: 44 columns."""
    return normalize_survey_full(raw, strict).select(*schemas.SURVEY_OUT)


def normalize_layer(raw: DataFrame, layer: Layer, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    """Current versions of a child layer, blanks as nulls, without objectid."""
    validate_layer(raw, layer)
    return current_versions(raw, layer, settle_ties, find_repeated).select(*layer.columns)


def normalize_crew(raw: DataFrame, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    return normalize_layer(raw, schemas.CREW, settle_ties, find_repeated)


def normalize_envmeas(raw: DataFrame, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    return normalize_layer(raw, schemas.ENVMEAS, settle_ties, find_repeated)


def normalize_collection(raw: DataFrame, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    return normalize_layer(raw, schemas.COLLECTION, settle_ties, find_repeated)


def normalize_filter(raw: DataFrame, strict: bool = True, settle_ties: bool = True, find_repeated: bool = False) -> DataFrame:
    """Current filters with a lower-cased type and a parsed filter time."""
    out = normalize_layer(raw, schemas.FILTER, settle_ties, find_repeated)
    return out.withColumns({
        "filter_type": F.lower("filter_type"),
        "filter_datetime": X.parse_timestamp(
            "filter_datetime", strict, what="filter layer column filter_datetime"
        ),
    })


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def _to_visit(child: DataFrame, parent_col: str, survey: DataFrame) -> DataFrame:
    return child.join(survey, child[parent_col] == survey["survey_global_id"], "left")


def survey_crew_join(crew: DataFrame, survey: DataFrame) -> DataFrame:
    """Crew with their visit; rows with neither name are dropped."""
    named = drop_all_blank(crew, ["crew_fname", "crew_lname"])
    return _to_visit(named, "crew_ParentGlobalID", survey).select(*schemas.CREW_JOIN)


def survey_envmeas_join(envmeas: DataFrame, survey: DataFrame) -> DataFrame:
    """Readings with their visit; the measurement list is lower-cased and required."""
    listed = envmeas.withColumn("env_measurements", F.lower("env_measurements"))
    listed = listed.where(F.col("env_measurements").isNotNull())
    return _to_visit(listed, "envmeas_ParentGlobalID", survey).select(*schemas.ENVMEAS_JOIN)


def collection_with_visit(collection: DataFrame, survey: DataFrame) -> DataFrame:
    """Collections with every visit column; type lower-cased, blank collections dropped."""
    typed = collection.withColumn("collection_type", F.lower("collection_type"))
    typed = drop_all_blank(typed, ["collection_type", "water_vessel_label", "core_label"])
    return _to_visit(typed, "collection_ParentGlobalID", survey)


def survey_collection_join(collection: DataFrame, survey: DataFrame) -> DataFrame:
    return collection_with_visit(collection, survey).select(*schemas.COLLECTION_JOIN)


def clean_filter_join(filters: DataFrame, collection: DataFrame, survey: DataFrame) -> DataFrame:
    """Filters with their collection and visit.

    The collection side is the normalised layer before lower-casing and
    before blank collections are dropped, so a filter keeps its collection's
    type as it was typed.
    """
    kept = drop_all_blank(filters, ["filter_type", "filter_label"])
    coll = collection.select(
        "collection_global_id", "collection_ParentGlobalID", "collection_type",
        "water_collect_datetime", "water_vessel_label", "water_collect_notes",
        "collection_create_datetime",
    )
    with_coll = kept.join(coll, kept["filter_ParentGlobalID"] == coll["collection_global_id"], "left")
    return _to_visit(with_coll, "collection_ParentGlobalID", survey).select(*schemas.FILTER_JOIN)


def repeat_rows(df: DataFrame, count_col: str, pos_col: str = "_pos") -> DataFrame:
    """Emit each row ``count_col`` times with its copy number; null, 0 or less give none."""
    n = F.greatest(F.coalesce(F.col(count_col), F.lit(0)), F.lit(0))
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), n)).alias(pos_col, "_unused")).drop("_unused")


def subcore_ids(expanded: DataFrame, pos_col: str = "_pos") -> DataFrame:
    """``<collection_global_id>-SC<i>`` with i counting from 0 over the whole table.

    Rows are ordered by visit time (nulls last), visit id and collection id,
    copies of one core in copy order.  Numbering uses a range-partitioned
    global index, so no single task sees all subcores.
    """
    order = [
        F.col("survey_datetime").asc_nulls_last(),
        F.col("survey_global_id").asc_nulls_last(),
        F.col("collection_global_id").asc_nulls_last(),
        F.col(pos_col).asc(),
    ]
    indexed = global_index(expanded, order, idx_col="_i")
    return indexed.withColumn(
        "sample_global_id",
        F.concat(F.col("collection_global_id"), F.lit("-SC"), F.col("_i").cast("string")),
    ).drop("_i", pos_col)


def subcored(collection_visit: DataFrame) -> DataFrame:
    """Sediment cores with ``subcores_taken`` exactly ``yes``."""
    return collection_visit.where((F.col("collection_type") == "sed_sample") & (F.col("subcores_taken") == "yes"))


def subcores(collection_visit: DataFrame) -> DataFrame:
    """One row per subcore of :func:`subcored` cores, and its copy number ``_pos``.

    ``sample_global_id`` is the core's id, to count subcores without numbering them.
    """
    cores = subcored(collection_visit).withColumn("sample_global_id", F.col("collection_global_id"))
    return repeat_rows(cores.select(*schemas.SUBCORE_JOIN), "number_subcores")


def clean_subcore_join(collection_visit: DataFrame) -> DataFrame:
    """All subcores with a sample id of their own (see :func:`subcore_ids`)."""
    return subcore_ids(subcores(collection_visit)).select(*schemas.SUBCORE_JOIN)


def sort_chronological(df: DataFrame, extra: Iterable[str] = (), key: str | None = None) -> DataFrame:
    """Ascending by visit time and visit id (nulls last), then ``extra`` and the row's key."""
    cols = ["survey_datetime", "survey_global_id", *extra] + ([key] if key else [])
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


# ---------------------------------------------------------------------------
# The ten curated tables
# ---------------------------------------------------------------------------


class CuratedTables:
    """Lazily built cleaned and joined tables of one export.

    ``layers`` maps layer names (survey, crew, envmeas, collection, filter)
    to raw DataFrames.  Each table is built on first use; building the subcore
    table runs a job (its whole-table numbering).
    ``settle_ties`` and ``find_repeated`` are those of :func:`current_versions`;
    the latter runs a job for every layer when it is built.
    """

    def __init__(
        self, layers: Mapping[str, DataFrame], strict: bool = True, settle_ties: bool = True, find_repeated: bool = False
    ):
        self.layers = layers
        self.strict = strict
        self.settle_ties = settle_ties
        self.find_repeated = find_repeated

    def validate(self) -> None:
        for name, layer in schemas.LAYERS.items():
            if name not in self.layers:
                raise ValueError(f"layer '{name}' ({layer.table}) is missing")
            validate_layer(self.layers[name], layer)

    @cached_property
    def survey_full(self) -> DataFrame:
        return normalize_survey_full(self.layers["survey"], self.strict, self.settle_ties, self.find_repeated)

    @cached_property
    def normalize_survey(self) -> DataFrame:
        return self.survey_full.select(*schemas.SURVEY_OUT)

    @cached_property
    def normalize_crew(self) -> DataFrame:
        return normalize_crew(self.layers["crew"], self.settle_ties, self.find_repeated)

    @cached_property
    def normalize_envmeas(self) -> DataFrame:
        return normalize_envmeas(self.layers["envmeas"], self.settle_ties, self.find_repeated)

    @cached_property
    def normalize_collection(self) -> DataFrame:
        return normalize_collection(self.layers["collection"], self.settle_ties, self.find_repeated)

    @cached_property
    def normalize_filter(self) -> DataFrame:
        return normalize_filter(self.layers["filter"], self.strict, self.settle_ties, self.find_repeated)

    @cached_property
    def survey_crew_join(self) -> DataFrame:
        return survey_crew_join(self.normalize_crew, self.survey_full)

    @cached_property
    def survey_envmeas_join(self) -> DataFrame:
        return survey_envmeas_join(self.normalize_envmeas, self.survey_full)

    @cached_property
    def collection_visit(self) -> DataFrame:
        return collection_with_visit(self.normalize_collection, self.survey_full)

    @cached_property
    def survey_collection_join(self) -> DataFrame:
        return self.collection_visit.select(*schemas.COLLECTION_JOIN)

    @cached_property
    def clean_filter_join(self) -> DataFrame:
        return clean_filter_join(self.normalize_filter, self.normalize_collection, self.survey_full)

    @cached_property
    def subcores(self) -> DataFrame:
        return subcores(self.collection_visit).select(*schemas.SUBCORE_JOIN)

    @cached_property
    def clean_subcore_join(self) -> DataFrame:
        return clean_subcore_join(self.collection_visit)

    def table(self, name: str) -> DataFrame:
        if name not in schemas.CURATED_TABLES:
            raise KeyError(f"unknown curated table {name!r}")
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.CURATED_TABLES}


NORMALIZED_TABLES = [
    "normalize_survey", "normalize_crew", "normalize_envmeas", "normalize_collection", "normalize_filter",
]
#: Cleaned layers that several joined tables need.
SHARED_TABLES = ["normalize_survey", "normalize_collection"]
JOINED_TABLES = [name for name in schemas.CURATED_TABLES if name not in NORMALIZED_TABLES]


def from_normalized(tables: Mapping[str, DataFrame]) -> CuratedTables:
    """Curated tables built on already normalised layers (such as written copies).

    The joins only use visit columns that the written visit table keeps, so
    the 44-column table stands in for the wider one.
    """
    curated = CuratedTables({}, strict=True)
    for name in NORMALIZED_TABLES:
        curated.__dict__[name] = tables[name]
    curated.__dict__["survey_full"] = tables["normalize_survey"]
    return curated


def time_check(layers: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the number of unparseable visit and filter times among current versions.

    A scan of the times finds suspects first, and only their versions are
    shuffled and compared, so it is cheap to run before anything is written.
    """
    bad = []
    for name, column in (("survey", "survey_datetime"), ("filter", "filter_datetime")):
        layer, raw = schemas.LAYERS[name], layers[name]
        wrong = F.nullif(F.col(column), F.lit("")).isNotNull() & X.parse_timestamp(column, strict=False).isNull()
        suspects = bounded_broadcast(raw.where(wrong).select(F.col(layer.key).alias("_key")).distinct())
        versions = raw.join(suspects, raw[layer.key].eqNullSafe(F.col("_key")), "left_semi")
        bad.append(current_versions(versions, layer).agg(F.count_if(wrong).alias(f"bad_{column}")))
    return bad[0].crossJoin(bad[1])
