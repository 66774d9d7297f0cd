"""Reference SQL of the analyses, written independently of the Spark code.

Each ``*_SQL`` constant is one DuckDB statement over the landed tables
registered as views under their own names (``site_visit``, ``visit_crew``,
``env_reading``, ``field_collection``, ``filter_sample``, ``site_registry``,
``asv_reads``).  The tests run them next to the Spark jobs and compare the
rows.  Shared steps (current versions, the cleaned layers, the joins, the
analysis views) are common table expressions composed below; column lists
come from :mod:`fieldsurvey.schemas`, the logic is written out here again.

Analyses whose result is not fixed (row ids given in no fixed order, kernel
density sums, approximate quantiles) and the jobs that write have no entry.
"""

from __future__ import annotations

from fieldsurvey import schemas


def _q(c: str) -> str:
    """A quoted identifier (``do`` is a keyword)."""
    return f'"{c}"'


def _clean_current(layer: schemas.Layer) -> str:
    """Current rows of a layer: blanks to null, then the last edit per GlobalID."""
    cols = []
    for c in layer.columns:
        cols.append(f"NULLIF({_q(c)}, '') AS {_q(c)}" if layer.type_of(c) == "string" else _q(c))
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER ({_latest_first(layer)}) AS rn "
        f"FROM (SELECT {', '.join(cols)}, objectid AS _oid FROM {layer.table})) WHERE rn = 1"
    ).replace("SELECT * EXCLUDE (rn)", "SELECT * EXCLUDE (rn, _oid)")


def _latest_first(layer: schemas.Layer, oid: str = "_oid") -> str:
    """Latest edit first; ties by highest objectid, then the other columns ascending."""
    rest = [c for c in layer.columns if c not in (layer.key, layer.edit_col)]
    tail = ", ".join(f"{_q(c)} ASC NULLS LAST" for c in rest)
    return (
        f"PARTITION BY {layer.key} ORDER BY {layer.edit_col} DESC NULLS LAST, {oid} DESC NULLS LAST, {tail}"
    )


def _parse_time(c: str) -> str:
    return (
        f"COALESCE(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'))"
    )


def _decode_projects(c: str) -> str:
    out = c
    for code, label in schemas.PROJECT_LABELS.items():
        out = f"replace({out}, '{code}', '{label}')"
    return out


_SURVEY_DERIVED = {
    "survey_datetime": "ts",
    "survey_date": "CAST(ts AS DATE)",
    "survey_month": "CAST(month(ts) AS INTEGER)",
    "survey_year": "CAST(year(ts) AS INTEGER)",
    "project_ids": _decode_projects("project_ids"),
    "system_type": (
        "CASE WHEN lower(site_id) = 'other' THEN 'other' "
        "WHEN length(site_id) >= 5 THEN substr(site_id, 5, 1) END"
    ),
    "lat_manual": "CASE WHEN lat_manual IS NULL OR lat_manual = 0 THEN gps_cap_lat ELSE lat_manual END",
    "long_manual": "CASE WHEN long_manual IS NULL OR long_manual = 0 THEN gps_cap_long ELSE long_manual END",
}

_SURVEY_SELECT = ", ".join(f"{_SURVEY_DERIVED.get(c, _q(c))} AS {_q(c)}" for c in schemas.SURVEY_OUT)

_FILTER_SELECT = ", ".join(
    "lower(filter_type) AS filter_type" if c == "filter_type"
    else f"{_parse_time('filter_datetime')} AS filter_datetime" if c == "filter_datetime"
    else _q(c)
    for c in schemas.FILTER.columns
)


def _cols(names: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{_q(c)}" for c in names)


# The cleaned layers and the joins, as common table expressions.
CURATED_CTES = f"""
ns AS (
  SELECT {_SURVEY_SELECT}
  FROM (SELECT *, {_parse_time('survey_datetime')} AS ts FROM ({_clean_current(schemas.SURVEY)}))
),
nc AS ({_clean_current(schemas.CREW)}),
ne AS ({_clean_current(schemas.ENVMEAS)}),
ncol AS ({_clean_current(schemas.COLLECTION)}),
nf AS (SELECT {_FILTER_SELECT} FROM ({_clean_current(schemas.FILTER)})),
crew_j AS (
  SELECT {_cols(schemas.CREW_JOIN)}
  FROM nc LEFT JOIN ns ON nc.crew_ParentGlobalID = ns.survey_global_id
  WHERE crew_fname IS NOT NULL OR crew_lname IS NOT NULL
),
env_j AS (
  SELECT * REPLACE (lower(env_measurements) AS env_measurements)
  FROM (SELECT {_cols(schemas.ENVMEAS_JOIN)}
        FROM ne LEFT JOIN ns ON ne.envmeas_ParentGlobalID = ns.survey_global_id)
  WHERE env_measurements IS NOT NULL
),
coll_all AS (
  SELECT ns.*, ncol.* REPLACE (lower(ncol.collection_type) AS collection_type)
  FROM ncol LEFT JOIN ns ON ncol.collection_ParentGlobalID = ns.survey_global_id
  WHERE ncol.collection_type IS NOT NULL OR ncol.water_vessel_label IS NOT NULL OR ncol.core_label IS NOT NULL
),
coll_j AS (SELECT {_cols(schemas.COLLECTION_JOIN)} FROM coll_all),
filt_j AS (
  SELECT {_cols(schemas.FILTER_JOIN)}
  FROM nf
  LEFT JOIN (SELECT collection_global_id, collection_ParentGlobalID, collection_type,
                    water_collect_datetime, water_vessel_label, water_collect_notes,
                    collection_create_datetime FROM ncol) c
    ON nf.filter_ParentGlobalID = c.collection_global_id
  LEFT JOIN ns ON c.collection_ParentGlobalID = ns.survey_global_id
  WHERE nf.filter_type IS NOT NULL OR nf.filter_label IS NOT NULL
),
sub_j AS (
  SELECT {_cols([c for c in schemas.SUBCORE_JOIN if c != 'sample_global_id'])},
         collection_global_id || '-SC' || CAST(row_number() OVER (
           ORDER BY survey_datetime NULLS LAST, survey_global_id NULLS LAST,
                    collection_global_id NULLS LAST, k) - 1 AS VARCHAR) AS sample_global_id
  FROM (SELECT *, unnest(range(GREATEST(COALESCE(number_subcores, 0), 0))) AS k
        FROM coll_all WHERE collection_type = 'sed_sample' AND subcores_taken = 'yes')
)"""

_SEASON = (
    "CASE WHEN month(survey_date) IN (12, 1, 2) THEN 'Winter' "
    "WHEN month(survey_date) IN (3, 4, 5) THEN 'Spring' "
    "WHEN month(survey_date) IN (6, 7, 8) THEN 'Summer' "
    "WHEN month(survey_date) IN (9, 10, 11) THEN 'Fall' END"
)
_SYSTEM = (
    "CASE system_type WHEN 'P' THEN 'Pelagic' WHEN 'C' THEN 'Coast' WHEN 'E' THEN 'Estuary' "
    "WHEN 'S' THEN 'Stream' WHEN 'L' THEN 'Lake' WHEN 'A' THEN 'Aquarium' ELSE system_type END"
)
_NOT_DELETED = "(filter_label IS NULL OR NOT contains(lower(filter_label), 'delete'))"


def _view(source: str, key: str) -> str:
    """Analysis view: gid, season, season_year and spelled-out systems."""
    return (
        f"SELECT * EXCLUDE ({key}, system_type), {key} AS gid, {_SYSTEM} AS system_type, "
        f"{_SEASON} AS season, {_SEASON} || ' ' || CAST(survey_year AS VARCHAR) AS season_year FROM {source}"
    )


VIEW_CTES = f"""{CURATED_CTES},
sv AS ({_view('ns', 'survey_global_id')}),
ev AS ({_view('env_j', 'envmeas_global_id')}),
cv AS ({_view('coll_j', 'collection_global_id')}),
fv AS ({_view('filt_j', 'filter_global_id')} WHERE {_NOT_DELETED})"""


def _with(body: str) -> str:
    return f"WITH {VIEW_CTES}\n{body}"


def _round(expr: str) -> str:
    """Half-to-even rounding to two places on the binary value."""
    return f"(round_even(({expr}) * 100.0, 0) / 100.0)"


def _count(view: str, keys: list[str], required: list[str], stats: tuple[str, str] | None = None,
           total: str = "kept", extra: dict[str, str] | None = None) -> str:
    derived = ", ".join(f"{e} AS {k}" for k, e in (extra or {}).items())
    source = f"(SELECT *{', ' + derived if derived else ''} FROM {view})"
    keep = " AND ".join(f"{c} IS NOT NULL" for c in required) or "TRUE"
    key_list = ", ".join(keys)
    if total == "kept":
        denom = "sum(n) OVER ()"
        counted = f"SELECT {key_list}, count(*) AS n FROM {source} WHERE {keep} GROUP BY {key_list}"
        inner = f"SELECT *, {denom} AS total FROM ({counted})"
    else:
        inner = (
            f"SELECT {key_list}, count(*) AS n, (SELECT count(*) FROM {view}) AS total "
            f"FROM {source} WHERE {keep} GROUP BY {key_list}"
        )
    cols = [*keys, "n", f"{_round('100.0 * n / total')} AS perc"]
    if stats:
        by, name = stats
        cols += [
            f"{_round(f'avg(n) OVER (PARTITION BY {by})')} AS avg_n_{name}",
            f"{_round(f'stddev_samp(n) OVER (PARTITION BY {by})')} AS sd_n_{name}",
        ]
    return _with(f"SELECT {', '.join(cols)} FROM ({inner})")


_YEAR = {"year": "survey_year"}
_MONTH = {"month": "strftime(survey_date, '%b')", "year": "survey_year"}
_GUARD_T = ["gid", "survey_global_id", "season", "filter_type", "filter_label"]
_GUARD_C = ["gid", "survey_global_id", "season", "collection_type"]

# ---------------------------------------------------------------------------
# Cleaned layers and joins
# ---------------------------------------------------------------------------

NORMALIZE_SURVEY_SQL = _with("SELECT * FROM ns")
NORMALIZE_CREW_SQL = _with("SELECT * FROM nc")
NORMALIZE_ENVMEAS_SQL = _with("SELECT * FROM ne")
NORMALIZE_COLLECTION_SQL = _with("SELECT * FROM ncol")
NORMALIZE_FILTER_SQL = _with("SELECT * FROM nf")
SURVEY_CREW_JOIN_SQL = _with("SELECT * FROM crew_j")
SURVEY_ENVMEAS_JOIN_SQL = _with("SELECT * FROM env_j")
SURVEY_COLLECTION_JOIN_SQL = _with("SELECT * FROM coll_j")
CLEAN_FILTER_JOIN_SQL = _with("SELECT * FROM filt_j")
CLEAN_SUBCORE_JOIN_SQL = _with("SELECT * FROM sub_j")
ANALYSIS_VIEW_SQL = _with(f"SELECT {_cols(schemas.FILTER_JOIN).replace('filter_global_id', 'gid')}, "
                          "season, season_year FROM fv")

LATEST_VISIT_VERSIONS_SQL = f"""
SELECT v.survey_global_id, v.objectid, v.survey_edit_datetime, v.env_notes, d.n_versions
FROM (SELECT *, row_number() OVER ({_latest_first(schemas.SURVEY, "objectid")}) AS rn
      FROM site_visit) v
JOIN (SELECT survey_global_id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM site_visit) GROUP BY survey_global_id) d
  ON v.survey_global_id = d.survey_global_id
WHERE v.rn = 1
"""

# ---------------------------------------------------------------------------
# Counts
# ---------------------------------------------------------------------------

COUNT_SEASON_SQL = _count("sv", ["season"], ["gid", "season"])
COUNT_SYSTEM_SQL = _count("sv", ["system_type"], ["gid", "system_type"])
COUNT_SEASON_YEAR_SQL = _count("sv", ["season", "year"], ["gid", "season", "year"], ("season", "season"), extra=_YEAR)
COUNT_SYSTEM_YEAR_SQL = _count(
    "sv", ["system_type", "year"], ["gid", "year", "system_type"], ("system_type", "system"), extra=_YEAR
)
COUNT_MONTH_YEAR_SQL = _count("sv", ["month", "year"], ["gid", "survey_date"], ("month", "month"), extra=_MONTH)
COUNT_SITE_SQL = (
    "SELECT c.site_id, r.general_location_name, c.n, c.perc FROM ("
    + _count("sv", ["site_id"], ["gid", "survey_date", "site_id"])
    + ") c LEFT JOIN site_registry r ON c.site_id = r.site_id"
)
COUNT_SITE_YEAR_SQL = (
    "SELECT c.site_id, c.year, r.general_location_name, c.n, c.perc, c.avg_n_site, c.sd_n_site FROM ("
    + _count("sv", ["site_id", "year"], ["gid", "survey_date"], ("site_id", "site"), extra=_YEAR)
    + ") c LEFT JOIN site_registry r ON c.site_id = r.site_id"
)
COUNT_FILTERTYPE_SEASON_SQL = _count("fv", ["filter_type", "season"], _GUARD_T, ("season", "season"))
COUNT_FILTERTYPE_SYSTEM_SQL = _count(
    "fv", ["filter_type", "system_type"], _GUARD_T + ["system_type"], ("system_type", "system")
)
COUNT_FILTERTYPE_YEAR_SQL = _count("fv", ["filter_type", "year"], _GUARD_T + ["year"], ("year", "year"), extra=_YEAR)
COUNT_COLTYPE_YEAR_SQL = _count("cv", ["collection_type", "year"], _GUARD_C + ["year"], total="all", extra=_YEAR)
COUNT_COLTYPE_SYSTEM_SQL = _count(
    "cv", ["collection_type", "system_type"], _GUARD_C + ["system_type"], total="all"
)
COUNT_COLTYPE_SITE_SQL = _count("cv", ["collection_type", "site_id"], _GUARD_C + ["site_id"], total="all")
COUNT_COLLECTION_YEAR_SITE_SQL = _count(
    "cv", ["survey_year", "site_id"], _GUARD_C + ["survey_year", "site_id"], total="all"
)
COUNT_COLLECTION_YEAR_SYSTEM_SQL = _count(
    "cv", ["survey_year", "system_type"], _GUARD_C + ["survey_year", "system_type"], total="all"
)
COUNT_COLTYPE_SITE_YEAR_SQL = _count(
    "cv", ["collection_type", "site_id", "survey_year"], _GUARD_C + ["site_id", "survey_year"], total="all"
)


def _project_text(c: str) -> str:
    return f"lower(replace(replace(replace({c}, ',', ' '), '(', ''), ')', ''))"


FILTERS_SEASON_YEAR_BY_PROJECT_SQL = _count(
    "(SELECT fv.* FROM fv JOIN site_registry r ON fv.site_id = r.site_id "
    f"WHERE contains({_project_text('r.project_ids')}, {_project_text(repr('Index Sites (T3)'))}) "
    "AND fv.gid IS NOT NULL AND fv.collection_global_id IS NOT NULL "
    "AND fv.filter_type IS NOT NULL AND fv.filter_label IS NOT NULL)",
    ["season", "year"], ["season", "year"], ("season", "season"), extra=_YEAR,
)

_CLASSED = (
    "SELECT DISTINCT collection_global_id, "
    "CASE WHEN filter_type = 'nitex' THEN 'nitex' ELSE 'not_nitex' END AS filter_class FROM fv "
    "WHERE gid IS NOT NULL AND survey_global_id IS NOT NULL AND filter_type IS NOT NULL "
    "AND filter_label IS NOT NULL AND season IS NOT NULL AND collection_global_id IS NOT NULL"
)
COLLECTION_FILTER_CLASSES_SQL = _with(_CLASSED)
PREFILTER_SHARE_SQL = _with(
    "SELECT k.classes, COALESCE(c.n, 0) AS n, "
    f"CASE WHEN sum(COALESCE(c.n, 0)) OVER () > 0 THEN {_round('100.0 * COALESCE(c.n, 0) / sum(COALESCE(c.n, 0)) OVER ()')} END AS perc "
    "FROM (SELECT CAST(unnest([1, 2]) AS INTEGER) AS classes) k LEFT JOIN ("
    "SELECT CAST(classes AS INTEGER) AS classes, count(*) AS n FROM ("
    f"SELECT collection_global_id, count(*) AS classes FROM ({_CLASSED}) GROUP BY collection_global_id"
    ") GROUP BY classes) c ON k.classes = c.classes"
)

# ---------------------------------------------------------------------------
# Registry and coverage
# ---------------------------------------------------------------------------

SITE_BOUNDING_BOX_SQL = (
    "SELECT min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat FROM site_registry"
)
SITES_FOR_PROJECTS_SQL = (
    "SELECT site_id, general_location_name, project_ids, lat, lon, system_type, watershed_code, "
    "region_name, filter_count, core_count FROM site_registry WHERE contains(project_ids, 'Index Sites (T3)')"
)
SITE_PROJECT_LOOKUP_SQL = (
    "SELECT site_id, project_ids AS sid_prjs FROM site_registry UNION ALL SELECT 'other', 'Other'"
)

_CHOICES = " OR ".join(
    f"contains({_project_text('l.sid_prjs')}, {_project_text(repr(p))})" for p in schemas.PROJECT_CHOICES
)
FILTER_BY_SITE_PROJECT_SQL = _with(
    f"SELECT ns.* REPLACE (COALESCE(ns.project_ids, '{schemas.DEFAULT_PROJECT}') AS project_ids), l.sid_prjs "
    f"FROM ns JOIN ({SITE_PROJECT_LOOKUP_SQL}) l ON ns.site_id = l.site_id WHERE {_CHOICES}"
)

REGISTRY_COVERAGE_SHARE_SQL = _with(
    f"SELECT RecordsExist, count(*) AS n, {_round('100.0 * count(*) / sum(count(*)) OVER ()')} AS perc FROM ("
    "SELECT CASE WHEN s.site_id IS NOT NULL THEN 'Yes' ELSE 'No' END AS RecordsExist FROM "
    "(SELECT DISTINCT site_id FROM ns WHERE site_id IS NOT NULL AND site_id <> 'other') s "
    "FULL OUTER JOIN site_registry r ON s.site_id = r.site_id) GROUP BY RecordsExist"
)

SURVEY_COVERAGE_PCT_SQL = _with(
    "SELECT child, n_surveys, "
    f"{_round('100.0 * n_surveys / (SELECT count(DISTINCT survey_global_id) FROM ns)')} AS pct FROM ("
    "SELECT 'crew' AS child, count(DISTINCT survey_global_id) AS n_surveys FROM crew_j UNION ALL "
    "SELECT 'envmeas', count(DISTINCT survey_global_id) FROM env_j UNION ALL "
    "SELECT 'collection', count(DISTINCT survey_global_id) FROM coll_j UNION ALL "
    "SELECT 'filter', count(DISTINCT survey_global_id) FROM filt_j UNION ALL "
    "SELECT 'subcore', count(DISTINCT survey_global_id) FROM sub_j)"
)

_COVERED_VARIABLES = ["envmeas_depth", "water_temp", "salinity", "turbidity", "conductivity", "do", "par1", "par2"]
SITE_COVERAGE_PCT_SQL = _with(
    "SELECT variable, n_sites, "
    f"CASE WHEN s > 0 THEN {_round('100.0 * n_sites / s')} END AS pct_of_surveyed, "
    f"CASE WHEN m > 0 THEN {_round('100.0 * n_sites / m')} END AS pct_of_measured FROM ("
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, count(DISTINCT CASE WHEN {_q(v)} IS NOT NULL THEN site_id END) AS n_sites FROM env_j"
        for v in _COVERED_VARIABLES
    )
    + ") CROSS JOIN (SELECT count(DISTINCT site_id) AS s FROM ns) "
    "CROSS JOIN (SELECT count(DISTINCT site_id) AS m FROM env_j)"
)

BLANK_COUNTS_SQL = _with(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_blank, "
    f"count(*) AS n_rows FROM {cte}"
    for t, c, cte in [
        ("normalize_survey", "site_id", "ns"),
        ("survey_envmeas_join", "env_measurements", "env_j"),
        ("normalize_collection", "collection_type", "ncol"),
        ("normalize_filter", "filter_type", "nf"),
        ("normalize_filter", "filter_label", "nf"),
        ("clean_subcore_join", "min_subcore_barcode", "sub_j"),
    ]
))

_TABLE_CTES = {
    "normalize_survey": "ns", "normalize_crew": "nc", "normalize_envmeas": "ne",
    "normalize_collection": "ncol", "normalize_filter": "nf", "survey_crew_join": "crew_j",
    "survey_envmeas_join": "env_j", "survey_collection_join": "coll_j",
    "clean_filter_join": "filt_j", "clean_subcore_join": "sub_j",
}
_TABLE_COLUMNS = {
    "normalize_survey": schemas.SURVEY_OUT, "normalize_crew": schemas.CREW.columns,
    "normalize_envmeas": schemas.ENVMEAS.columns, "normalize_collection": schemas.COLLECTION.columns,
    "normalize_filter": schemas.FILTER.columns, "survey_crew_join": schemas.CREW_JOIN,
    "survey_envmeas_join": schemas.ENVMEAS_JOIN, "survey_collection_join": schemas.COLLECTION_JOIN,
    "clean_filter_join": schemas.FILTER_JOIN, "clean_subcore_join": schemas.SUBCORE_JOIN,
}
TABLE_PROFILE_SQL = _with(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"count(*) AS n_rows, count({_q(c)}) AS n_nonnull FROM {_TABLE_CTES[t]}"
    for t in schemas.CURATED_TABLES
    for i, c in enumerate(_TABLE_COLUMNS[t], start=1)
))

# ---------------------------------------------------------------------------
# Listings and range filters
# ---------------------------------------------------------------------------

MEASUREMENTS_IN_RANGE_SQL = _with(
    f"SELECT {_cols(schemas.MEASUREMENT_REPORT)} FROM ev "
    "WHERE site_id IS NOT NULL AND water_temp BETWEEN 0 AND 60"
)
WATER_COLLECTIONS_IN_RANGE_SQL = _with(
    f"SELECT {_cols(schemas.WATER_REPORT)} FROM cv WHERE collection_type = 'water_sample' "
    "AND gid IS NOT NULL AND survey_global_id IS NOT NULL AND water_depth BETWEEN 0 AND 100"
)
SEDIMENT_COLLECTIONS_IN_RANGE_SQL = _with(
    f"SELECT {_cols(schemas.SEDIMENT_REPORT)} FROM cv WHERE collection_type = 'sed_sample' "
    "AND gid IS NOT NULL AND survey_global_id IS NOT NULL AND depth_core_collected BETWEEN 0 AND 40"
)
_LIMITS = [
    ("envmeas_depth", ">", 50), ("water_temp", ">", 50), ("salinity", ">", 40), ("turbidity", ">", 40),
    ("conductivity", "<", 100), ("do", ">", 50), ("par1", ">", 1000), ("par2", ">", 40),
]
THRESHOLD_OUTLIERS_SQL = _with(" UNION ALL ".join(
    f"SELECT gid, '{v}' AS variable, {_q(v)} AS value, survey_date, site_id, general_location_name, "
    "envmeas_depth, envmeas_instrument, system_type, ysi_notes, envmeas_notes, env_measurements "
    f"FROM ev WHERE site_id IS NOT NULL AND {_q(v)} {op} {lim}"
    for v, op, lim in _LIMITS
))
MEASUREMENTS_FOR_SYSTEM_SQL = _with(
    "SELECT gid, survey_date, site_id, general_location_name, system_type, water_temp AS value FROM ev "
    "WHERE site_id IS NOT NULL AND water_temp IS NOT NULL AND system_type = 'Stream'"
)
COLLECTION_LISTING_SQL = _with(
    "SELECT collection_type, survey_date, project_ids, site_id, other_site_id, general_location_name, "
    "supervisor, username, recorder_first_name, recorder_last_name, water_collect_datetime, water_control, "
    "water_control_type, water_depth, water_vessel_material, water_vessel_color, water_vessel_label, "
    "water_collect_notes, was_filtered, gid AS collection_global_id FROM cv "
    "WHERE collection_type = 'water_sample' AND survey_global_id IS NOT NULL AND gid IS NOT NULL "
    "AND season IS NOT NULL"
)
OTHER_FILTER_LISTING_SQL = _with(
    f"SELECT {_cols(schemas.OTHER_FILTER_LISTING)} FROM fv WHERE filter_type = 'other' AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _GUARD_T)
)
DEPTH_MONTH_POINTS_SQL = _with(
    "SELECT gid, system_type, strftime(survey_date, '%b') AS month, envmeas_depth AS depth, "
    "water_temp AS value FROM ev WHERE site_id IS NOT NULL AND survey_date IS NOT NULL "
    "AND envmeas_depth IS NOT NULL AND water_temp IS NOT NULL"
)

# ---------------------------------------------------------------------------
# Distributions
# ---------------------------------------------------------------------------

_SUMMARY_VARIABLES = _COVERED_VARIABLES + ["water_depth", "depth_core_collected"]
FIVE_NUMBER_SUMMARY_SQL = _with(" UNION ALL ".join(
    f"SELECT '{v}' AS variable, count({_q(v)}) AS n, min({_q(v)}) AS min, quantile_cont({_q(v)}, 0.25) AS q1, "
    f"quantile_cont({_q(v)}, 0.5) AS median, quantile_cont({_q(v)}, 0.75) AS q3, max({_q(v)}) AS max "
    f"FROM {'coll_j' if v in ('water_depth', 'depth_core_collected') else 'env_j'}"
    for v in _SUMMARY_VARIABLES
))

HISTOGRAM_SQL = _with(
    ", hv AS (SELECT water_temp AS x FROM env_j WHERE water_temp IS NOT NULL),\n"
    "p AS (SELECT CASE WHEN max(x) = min(x) THEN 0.1 ELSE (max(x) - min(x)) / 29.0 END AS w, "
    "count(*) AS total FROM hv),\n"
    "hb AS (SELECT CAST(ceil(x / p.w - 0.5) AS BIGINT) AS b FROM hv, p),\n"
    "bins AS (SELECT unnest(range(min(b), max(b) + 1)) AS b FROM hb)\n"
    "SELECT bins.b AS bin, (bins.b - 0.5) * p.w AS xmin, (bins.b + 0.5) * p.w AS xmax, "
    "count(hb.b) AS count, count(hb.b) / (p.total * p.w) AS density "
    "FROM bins CROSS JOIN p LEFT JOIN hb ON hb.b = bins.b GROUP BY bins.b, p.w, p.total"
)


def _boxplot(keys: list[str], required: list[str], extra: dict[str, str] | None = None) -> str:
    derived = "".join(f", {e} AS {k}" for k, e in (extra or {}).items())
    key_list = ", ".join(keys)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in required)
    rows = f"(SELECT *, water_temp AS v{derived} FROM ev WHERE {cond})"
    on = " AND ".join(f"r.{k} IS NOT DISTINCT FROM q.{k}" for k in keys)
    return _with(
        f"SELECT {', '.join('q.' + k for k in keys)}, q.n, q.q1, q.median, q.q3, "
        "min(r.v) FILTER (WHERE r.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker, "
        "max(r.v) FILTER (WHERE r.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker, "
        "count(*) FILTER (WHERE r.v < q.q1 - 1.5 * (q.q3 - q.q1) OR r.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers "
        f"FROM {rows} r JOIN (SELECT {key_list}, count(*) AS n, quantile_cont(v, 0.25) AS q1, "
        f"quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM {rows} GROUP BY {key_list}) q "
        f"ON {on} GROUP BY {', '.join('q.' + k for k in keys)}, q.n, q.q1, q.median, q.q3"
    )


BOXPLOT_SYSTEM_SQL = _boxplot(["system_type"], ["site_id", "water_temp"])
BOXPLOT_SITE_SQL = _boxplot(["site_id", "system_type"], ["site_id", "water_temp"])
BOXPLOT_SITE_MONTH_SQL = _boxplot(
    ["site_id", "system_type", "month"], ["site_id", "survey_date", "water_temp"],
    {"month": "strftime(survey_date, '%b %Y')"},
)

# ---------------------------------------------------------------------------
# Read matrix
# ---------------------------------------------------------------------------

MELT_TAXA_SQL = (
    "SELECT ASV_ID, Taxon, Confidence, Sequence, sample_id, CAST(num_reads AS BIGINT) AS num_reads FROM ("
    "FROM asv_reads UNPIVOT INCLUDE NULLS (num_reads FOR sample_id IN "
    "(COLUMNS(* EXCLUDE (ASV_ID, Taxon, Confidence, Sequence)))))"
)
ASV_TABLE_SQL = "SELECT ASV_ID, Sequence FROM asv_reads"
TAXON_TABLE_SQL = "SELECT ASV_ID, Confidence, Taxon FROM asv_reads"
DISTINCT_ASVS_SQL = "SELECT DISTINCT ASV_ID FROM asv_reads"
ASV_READS_PER_SAMPLE_SQL = (
    "SELECT sample_id, CAST(COALESCE(sum(num_reads), 0) AS BIGINT) AS total_reads, "
    "count(*) FILTER (WHERE num_reads > 0) AS n_variants, count(*) FILTER (WHERE num_reads = 0) AS n_zero, "
    f"count(*) FILTER (WHERE num_reads IS NULL) AS n_missing FROM ({MELT_TAXA_SQL}) GROUP BY sample_id"
)

_RECORDS = {
    "survey": "SELECT * FROM ns", "crew": "SELECT * FROM crew_j", "envmeas": "SELECT * FROM env_j WHERE site_id IS NOT NULL",
    "collection": "SELECT * FROM coll_j WHERE site_id IS NOT NULL AND collection_type IS NOT NULL",
    "filter": f"SELECT * FROM filt_j WHERE {_NOT_DELETED} AND collection_global_id IS NOT NULL AND filter_type IS NOT NULL AND filter_label IS NOT NULL",
    "subcore": "SELECT * FROM sub_j WHERE survey_global_id IS NOT NULL",
}
_GROUPINGS = {
    "season": _SEASON, "system_type": _SYSTEM, "month": "strftime(survey_date, '%b')",
    "survey_year": "CAST(survey_year AS VARCHAR)", "site_id": "site_id",
}
_INDEX_SITES = f"site_id IN (SELECT site_id FROM site_registry WHERE contains({_project_text('project_ids')}, {_project_text(repr('Index Sites (T3)'))}))"
PROJECT_RECORD_COUNTS_SQL = _with(
    f"SELECT *, {_round('100.0 * n / sum(n) OVER (PARTITION BY record_kind, grouping)')} AS perc FROM ("
    "SELECT record_kind, grouping, group_value, count(*) AS n FROM ("
    + " UNION ALL ".join(
        f"SELECT '{kind}' AS record_kind, '{name}' AS grouping, {value} AS group_value FROM ({rows}) WHERE {_INDEX_SITES}"
        for kind, rows in _RECORDS.items() for name, value in _GROUPINGS.items()
    ) + ") WHERE group_value IS NOT NULL GROUP BY ALL)"
)

COUNT_CREW_PER_VISIT_SQL = _with(
    "SELECT *, CASE WHEN season IS NOT NULL THEN avg(n_crew) OVER (PARTITION BY season) END AS avg_n_season, "
    "CASE WHEN season IS NOT NULL THEN stddev_samp(n_crew) OVER (PARTITION BY season) END AS sd_n_season FROM ("
    f"SELECT survey_global_id, {_SEASON} AS season, count(*) AS n_crew FROM crew_j WHERE survey_global_id IS NOT NULL GROUP BY ALL)"
)

FILTER_VOLUME_BY_TYPE_SQL = _with(
    "SELECT *, 100 * total_vol / NULLIF(sum(total_vol) OVER (PARTITION BY system_type, season), 0) AS perc FROM ("
    "SELECT fv.filter_type, system_type, season, count(*) AS n_filters, sum(filter_vol) AS total_vol FROM fv JOIN (SELECT filter_global_id, filter_vol FROM nf WHERE filter_vol IS NOT NULL) v ON v.filter_global_id = fv.gid WHERE "
    + " AND ".join(f"fv.{c} IS NOT NULL" for c in [*_GUARD_T, "system_type"]) + " GROUP BY ALL)"
)

_SURVEYED = "(SELECT count(DISTINCT site_id) FROM ns)"
MEASUREMENT_PANEL_SQL = _with(" UNION ALL ".join(
    f"SELECT '{v}' AS variable, count(*) AS n, CAST(min(v) AS DOUBLE) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    "quantile_cont(v, 0.75) AS q3, CAST(max(v) AS DOUBLE) AS max, count(*) FILTER (v BETWEEN 0 AND 100) AS n_in_range, "
    f"count(DISTINCT site_id) AS n_sites, {_round(f'100.0 * count(DISTINCT site_id) / NULLIF({_SURVEYED}, 0)')} AS pct_of_surveyed "
    f"FROM (SELECT site_id, CAST({_q(v)} AS DOUBLE) AS v FROM {source}) WHERE v IS NOT NULL"
    for v, source in [(v, "env_j WHERE site_id IS NOT NULL") for v in _COVERED_VARIABLES] + [
        ("water_depth", "coll_j WHERE survey_global_id IS NOT NULL AND collection_type = 'water_sample'"),
        ("depth_core_collected", "coll_j WHERE survey_global_id IS NOT NULL AND collection_type = 'sed_sample'"),
    ]
))

COLLECTION_SITE_COVERAGE_PCT_SQL = _with(" UNION ALL ".join(
    f"SELECT '{name}' AS measure, count(DISTINCT site_id) FILTER ({test}) AS n_sites, "
    f"{_round(f'100.0 * count(DISTINCT site_id) FILTER ({test}) / NULLIF({_SURVEYED}, 0)')} AS pct_of_surveyed, "
    f"{_round(f'100.0 * count(DISTINCT site_id) FILTER ({test}) / NULLIF(count(DISTINCT site_id), 0)')} AS pct_of_collected FROM coll_j"
    for name, test in {
        "water_sample": "collection_type = 'water_sample'", "sed_sample": "collection_type = 'sed_sample'",
        "water_depth": "water_depth IS NOT NULL", "depth_core_collected": "depth_core_collected IS NOT NULL",
    }.items()
))

ADHOC_NEAREST_SITE_SQL = _with("""
SELECT survey_global_id, best.site_id AS nearest_site_id, best.name AS general_location_name, best.km AS distance_km FROM (
  SELECT survey_global_id, min(struct_pack(km := km, site_id := site_id, name := name)) AS best FROM (
    SELECT v.survey_global_id, r.site_id, r.general_location_name AS name, 2 * 6371 * asin(sqrt(least(1.0,
      power(sin(radians(r.lat - v.lat_manual) / 2), 2) + cos(radians(r.lat)) * cos(radians(v.lat_manual)) * power(sin(radians(r.lon - v.long_manual) / 2), 2)))) AS km
    FROM ns v, site_registry r
    WHERE lower(v.site_id) = 'other' AND v.lat_manual BETWEEN -90 AND 90 AND v.long_manual BETWEEN -180 AND 180 AND v.lat_manual <> 0
      AND v.long_manual <> 0 AND r.lat BETWEEN -90 AND 90 AND r.lon BETWEEN -180 AND 180 AND r.lat <> 0 AND r.lon <> 0)
  GROUP BY survey_global_id)""")

_PROFILED = ["water_temp", "salinity", "turbidity", "conductivity", "do", "par1", "par2"]
_LONG_READINGS = " UNION ALL ".join(
    f"SELECT survey_global_id, envmeas_global_id, '{v}' AS variable, envmeas_depth, CAST({_q(v)} AS DOUBLE) AS value "
    f"FROM env_j WHERE survey_global_id IS NOT NULL AND envmeas_depth IS NOT NULL AND {_q(v)} IS NOT NULL" for v in _PROFILED
)
READING_DEPTH_PROFILE_SQL = _with(f"""
SELECT r.*, p.depth_order, p.depth_above, p.value_above, r.value - p.value_above AS change
FROM ({_LONG_READINGS}) r JOIN (
  SELECT *, row_number() OVER w AS depth_order, lag(envmeas_depth) OVER w AS depth_above, lag(mid) OVER w AS value_above
  FROM (SELECT survey_global_id, variable, envmeas_depth, quantile_disc(value, 0.5) AS mid FROM ({_LONG_READINGS}) GROUP BY ALL)
  WINDOW w AS (PARTITION BY survey_global_id, variable ORDER BY envmeas_depth)
) p USING (survey_global_id, variable, envmeas_depth)""")

WATER_SAMPLE_CONDITIONS_SQL = _with(f"""
SELECT collection_global_id, variable, water_depth, gap AS depth_gap, count(*) AS n_readings, quantile_disc(value, 0.5) AS value FROM (
  SELECT *, min(gap) OVER (PARTITION BY collection_global_id, variable) AS least FROM (
    SELECT c.collection_global_id, c.water_depth, r.variable, r.value, round(abs(r.envmeas_depth - c.water_depth), 2) AS gap
    FROM coll_j c JOIN ({_LONG_READINGS}) r USING (survey_global_id)
    WHERE c.collection_type = 'water_sample' AND c.water_depth IS NOT NULL AND r.value <> -999))
WHERE gap = least GROUP BY ALL""")

_READS = "(SELECT * FROM (UNPIVOT (SELECT * EXCLUDE (Confidence, Sequence) FROM asv_reads) ON COLUMNS(* EXCLUDE (ASV_ID, Taxon)) INTO NAME sample_id VALUE reads) WHERE reads > 0)"
TAXON_OCCURRENCES_SQL = _with(f"""
SELECT r.Taxon, p.site_id, p.survey_year, {_SEASON} AS season, count(DISTINCT r.sample_id) AS n_samples, count(DISTINCT r.ASV_ID) AS n_variants,
       CAST(sum(r.reads) AS BIGINT) AS n_reads
FROM {_READS} r JOIN (
  SELECT s.sample_id, f.site_id, f.survey_year, f.survey_date FROM sequenced_sample s JOIN filt_j f ON s.filter_global_id = f.filter_global_id
  WHERE NULLIF(s.control_type, '') IS NULL
  UNION ALL
  SELECT s.sample_id, c.site_id, c.survey_year, c.survey_date FROM sequenced_sample s JOIN coll_j c ON s.core_global_id = c.collection_global_id
  WHERE NULLIF(s.control_type, '') IS NULL AND s.filter_global_id IS NULL
) p USING (sample_id) WHERE p.site_id IS NOT NULL AND p.survey_date IS NOT NULL GROUP BY ALL""")

VARIANTS_IN_CONTROLS_SQL = _with(f"""
SELECT r.ASV_ID, r.Taxon, count(*) FILTER (k) AS n_controls, CAST(COALESCE(sum(reads) FILTER (k), 0) AS BIGINT) AS control_reads,
       count(*) FILTER (NOT k) AS n_field_samples, CAST(COALESCE(sum(reads) FILTER (NOT k), 0) AS BIGINT) AS field_reads
FROM (SELECT *, sample_id IN (
  SELECT s.sample_id FROM sequenced_sample s
  LEFT JOIN nf ON s.filter_global_id = nf.filter_global_id LEFT JOIN ncol w ON nf.filter_ParentGlobalID = w.collection_global_id
  LEFT JOIN ncol c ON s.core_global_id = c.collection_global_id
  WHERE NULLIF(s.control_type, '') IS NOT NULL OR lower(w.water_control) = 'yes' OR lower(c.core_control) = 'yes') AS k FROM {_READS}) r
GROUP BY ALL HAVING count(*) FILTER (k) > 0""")

SAMPLE_DISSIMILARITY_SQL = f"""
WITH p AS (SELECT ASV_ID, sample_id, reads / sum(reads) OVER (PARTITION BY sample_id) AS part FROM {_READS}),
     k AS (SELECT DISTINCT sample_id FROM p)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, COALESCE(n, 0) AS n_shared, round(1 - COALESCE(common, 0), 6) AS dissimilarity
FROM k a JOIN k b ON a.sample_id < b.sample_id LEFT JOIN (
  SELECT x.sample_id AS one, y.sample_id AS two, count(*) AS n, sum(least(x.part, y.part)) AS common
  FROM p x JOIN p y USING (ASV_ID) WHERE x.sample_id < y.sample_id GROUP BY ALL) ON one = a.sample_id AND two = b.sample_id"""

TAXON_CONDITIONS_SQL = f"""
WITH conditions AS ({WATER_SAMPLE_CONDITIONS_SQL}), filters AS ({_with("SELECT filter_global_id, collection_global_id FROM filt_j")}),
     parts AS (SELECT sample_id, Taxon, sum(reads) / any_value(total) AS part
               FROM (SELECT *, sum(reads) OVER (PARTITION BY sample_id) AS total FROM {_READS}) GROUP BY sample_id, Taxon)
SELECT Taxon, variable, count(*) AS n_samples, min(value) AS min_value, max(value) AS max_value, sum(part * value) / sum(part) AS weighted_mean
FROM parts JOIN sequenced_sample s USING (sample_id) JOIN filters USING (filter_global_id) JOIN conditions USING (collection_global_id)
WHERE NULLIF(s.control_type, '') IS NULL GROUP BY ALL"""

_RANKS = r"list_transform(string_split(Taxon, ';'), lambda r: regexp_replace(r, '^\s+|\s+$', '', 'g'))"
TAXON_LEVEL_READS_SQL = f"""
WITH ranks AS (SELECT ASV_ID, sample_id, reads, {_RANKS} AS named FROM {_READS}),
     known AS (SELECT * REPLACE (CASE WHEN named[1] = '' THEN ['Unassigned'] WHEN list_contains(named, '') THEN named[:list_position(named, '') - 1] ELSE named END AS named) FROM ranks),
     spread AS (SELECT *, CAST(unnest(range(1, len(named) + 1)) AS INTEGER) AS level FROM known),
     totals AS (SELECT sample_id, sum(reads) AS total FROM ranks GROUP BY sample_id)
SELECT sample_id, array_to_string(named[:level], ';') AS lineage, level, count(DISTINCT ASV_ID) AS n_variants,
       CAST(sum(reads) AS BIGINT) AS n_reads, 100.0 * sum(reads) / any_value(total) AS perc
FROM spread JOIN totals USING (sample_id) GROUP BY ALL"""

SAMPLE_DIVERSITY_SQL = f"""
WITH totals AS (SELECT sample_id, CAST(sum(reads) AS BIGINT) AS n FROM {_READS} GROUP BY sample_id)
SELECT sample_id, n AS n_reads, count(*) AS n_variants, -sum(reads / n * ln(reads / n)) AS shannon, 1 - sum(power(reads / n, 2)) AS simpson,
       CASE WHEN n >= 1000 THEN sum(1 - list_product(list_transform(range(1000), lambda i: greatest(n - reads - i, 0) / (n - i)))) END AS rarefied_variants
FROM {_READS} JOIN totals USING (sample_id) GROUP BY sample_id, n"""

_BARCODE = lambda c: rf"NULLIF(upper(regexp_replace({c}, '^\s+|\s+$', '', 'g')), '')"
SAMPLE_BARCODES_SQL = _with(f"""
SELECT *, count(*) OVER (PARTITION BY barcode) AS n_sources FROM (
  SELECT {_BARCODE('filter_barcode')} AS barcode, 'filter' AS sample_kind, gid AS source_global_id, site_id, survey_date FROM fv
  UNION ALL
  SELECT stem || lpad(CAST(first + unnest(range(number_subcores)) AS VARCHAR), width, '0'), 'subcore', collection_global_id, site_id, survey_date FROM (
    SELECT *, regexp_replace(lo, '[0-9]+$', '') AS stem, CAST(length(regexp_extract(lo, '[0-9]+$')) AS INTEGER) AS width,
           TRY_CAST(regexp_extract(lo, '[0-9]+$') AS HUGEINT) AS first, TRY_CAST(regexp_extract(hi, '[0-9]+$') AS HUGEINT) AS last
    FROM (SELECT *, {_BARCODE('min_subcore_barcode')} AS lo, {_BARCODE('max_subcore_barcode')} AS hi
          FROM coll_all WHERE collection_type = 'sed_sample' AND subcores_taken = 'yes' AND number_subcores > 0))
  WHERE stem = regexp_replace(hi, '[0-9]+$', '') AND length(lo) = length(hi) AND last - first + 1 = number_subcores
) WHERE barcode IS NOT NULL""")

_CHILDREN = {
    "crew": ("nc", "crew_ParentGlobalID", "ns", "survey_global_id"), "envmeas": ("ne", "envmeas_ParentGlobalID", "ns", "survey_global_id"),
    "collection": ("ncol", "collection_ParentGlobalID", "ns", "survey_global_id"), "filter": ("nf", "filter_ParentGlobalID", "ncol", "collection_global_id"),
}
_NO_PARENT = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, {layer}_global_id AS global_id, 'no_parent' AS problem, NULL AS survey_global_id FROM {rows} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM {parents} p WHERE p.{key} = c.{parent})" for layer, (rows, parent, parents, key) in _CHILDREN.items()
)
_READING = "survey_global_id IN (SELECT envmeas_ParentGlobalID FROM ne WHERE envmeas_ParentGlobalID IS NOT NULL)"
_FILTERED = "collection_global_id IN (SELECT filter_ParentGlobalID FROM nf WHERE filter_ParentGlobalID IS NOT NULL)"
_CONTRADICTIONS = {
    "readings_missing": ("survey", f"lower(measurements_taken) = 'yes' AND NOT {_READING}"),
    "readings_unexpected": ("survey", f"lower(measurements_taken) = 'no' AND {_READING}"),
    "filters_missing": ("collection", f"lower(was_filtered) = 'yes' AND NOT {_FILTERED}"),
    "filters_unexpected": ("collection", f"lower(was_filtered) = 'no' AND {_FILTERED}"),
    "subcores_missing": ("collection", "lower(subcores_taken) = 'yes' AND COALESCE(number_subcores, 0) < 1"),
    "subcores_unexpected": ("collection", "lower(subcores_taken) = 'no' AND number_subcores > 0"),
}
RECORD_CONFLICTS_SQL = _with(_NO_PARENT + "".join(
    f" UNION ALL SELECT '{layer}', {layer}_global_id, '{problem}', survey_global_id FROM "
    f"{'ns' if layer == 'survey' else 'ncol LEFT JOIN ns ON collection_ParentGlobalID = survey_global_id'} WHERE {test}"
    for problem, (layer, test) in _CONTRADICTIONS.items()
))
