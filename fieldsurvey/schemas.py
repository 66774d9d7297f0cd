"""Layer specifications, output column lists and code lists.

Everything here is plain data so that a caller can replace a list or a
code table without touching the operators that use it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# ---------------------------------------------------------------------------
# Form layers
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Layer:
    """One layer of the survey form export.

    ``export_headers`` maps the header text of the exported CSV to our column
    name, in export order; ``types`` names every non-string column.
    """

    name: str              # short layer name: survey, crew, envmeas, ...
    table: str             # name of the landed raw table
    key: str               # GlobalID column
    edit_col: str          # edit time, text ``yyyy-MM-dd HH:mm:ss``
    parent: str | None     # ParentGlobalID column, None for the root layer
    export_headers: tuple[tuple[str, str], ...]
    types: dict[str, str] = field(default_factory=dict)
    export_index: int = 0  # number in the export file name, ``..._<n>.csv``

    @property
    def columns(self) -> list[str]:
        """Cleaned column names in export order (no objectid)."""
        return [c for _, c in self.export_headers]

    @property
    def raw_columns(self) -> list[str]:
        """Columns a raw landed table must hold."""
        return [self.key, "objectid"] + [c for c in self.columns if c != self.key]

    def type_of(self, column: str) -> str:
        return self.types.get(column, "string")


SURVEY = Layer(
    name="survey",
    table="site_visit",
    key="survey_global_id",
    edit_col="survey_edit_datetime",
    parent=None,
    export_index=0,
    export_headers=(
        ("GlobalID", "survey_global_id"),
        ("Survey DateTime", "survey_datetime"),
        ("Affiliated Projects", "project_ids"),
        ("Supervisor", "supervisor"),
        ("username", "username"),
        ("Recorder First Name", "recorder_first_name"),
        ("Recorder Last Name", "recorder_last_name"),
        ("Site ID", "site_id"),
        ("Other Site ID", "other_site_id"),
        ("General Location Name", "general_location_name"),
        ("Latitude", "lat_manual"),
        ("Longitude", "long_manual"),
        ("gps_cap_lat", "gps_cap_lat"),
        ("gps_cap_long", "gps_cap_long"),
        ("gps_cap_alt", "gps_cap_alt"),
        ("gps_cap_horacc", "gps_cap_horacc"),
        ("gps_cap_vertacc", "gps_cap_vertacc"),
        ("Arrival DateTime", "arrival_datetime"),
        ("Water Turbidity", "env_obs_turbidity"),
        ("Precipitation", "env_obs_precip"),
        ("Wind Speed", "env_obs_wind_speed"),
        ("Cloud Cover", "env_obs_cloud_cover"),
        ("Biome", "env_biome"),
        ("Other Biome", "env_biome_other"),
        ("Feature", "env_feature"),
        ("Other Feature", "env_feature_other"),
        ("Material", "env_material"),
        ("Other Material", "env_material_other"),
        ("Environmental Notes", "env_notes"),
        ("Measurement Mode", "env_measure_mode"),
        ("Boat Type", "env_boat_type"),
        ("Bottom Depth", "env_bottom_depth"),
        ("Measurements Taken", "measurements_taken"),
        ("Designated Sub-Corer", "core_subcorer"),
        ("Designated Filterer", "water_filterer"),
        ("Survey Complete", "survey_complete"),
        ("QA Editor", "qa_editor"),
        ("QA DateTime", "qa_datetime"),
        ("QA Initials", "qa_initial"),
        ("x", "x"),
        ("y", "y"),
        ("EditDate", "survey_edit_datetime"),
        ("Editor", "survey_editor"),
        ("CreationDate", "survey_create_datetime"),
        ("Creator", "survey_creator"),
    ),
    types={
        c: "double"
        for c in (
            "lat_manual", "long_manual", "gps_cap_lat", "gps_cap_long", "gps_cap_alt",
            "gps_cap_horacc", "gps_cap_vertacc", "env_bottom_depth", "x", "y",
        )
    },
)

CREW = Layer(
    name="crew",
    table="visit_crew",
    key="crew_global_id",
    edit_col="crew_edit_datetime",
    parent="crew_ParentGlobalID",
    export_index=1,
    export_headers=(
        ("GlobalID", "crew_global_id"),
        ("ParentGlobalID", "crew_ParentGlobalID"),
        ("Crew First Name", "crew_fname"),
        ("Crew Last Name", "crew_lname"),
        ("EditDate", "crew_edit_datetime"),
        ("Editor", "crew_editor"),
        ("CreationDate", "crew_create_datetime"),
        ("Creator", "crew_creator"),
    ),
)

ENVMEAS = Layer(
    name="envmeas",
    table="env_reading",
    key="envmeas_global_id",
    edit_col="envmeas_edit_datetime",
    parent="envmeas_ParentGlobalID",
    export_index=2,
    export_headers=(
        ("GlobalID", "envmeas_global_id"),
        ("ParentGlobalID", "envmeas_ParentGlobalID"),
        ("Measurement DateTime", "envmeas_datetime"),
        ("Measurement Depth", "envmeas_depth"),
        ("Environmental Instrument", "envmeas_instrument"),
        ("CTD Filename", "ctd_filename"),
        ("CTD Notes", "ctd_notes"),
        ("YSI Filename", "ysi_filename"),
        ("YSI Model", "ysi_model"),
        ("YSI Serial Number", "ysi_serial_number"),
        ("YSI Notes", "ysi_notes"),
        ("Secchi Depth", "secchi_depth"),
        ("Secchi Notes", "secchi_notes"),
        ("Niskin Number", "niskin_number"),
        ("Niskin Notes", "niskin_notes"),
        ("Other Instruments", "other_instruments"),
        ("Environmental Measurements", "env_measurements"),
        ("Flow Rate", "flow_rate"),
        ("Water Temp", "water_temp"),
        ("Salinity", "salinity"),
        ("pH Scale", "ph"),
        ("PAR1", "par1"),
        ("PAR2", "par2"),
        ("Turbidity", "turbidity"),
        ("Conductivity", "conductivity"),
        ("Dissolved Oxygen", "do"),
        ("Pheophytin", "pheophytin"),
        ("Chlorophyll a", "chla"),
        ("Nitrate and Nitrite", "no3no2"),
        ("Nitrite", "no2"),
        ("Ammonium", "nh4"),
        ("Phosphate", "phosphate"),
        ("Bottom Substrate", "bottom_substrate"),
        ("Lab DateTime", "lab_date"),
        ("Measurement Notes", "envmeas_notes"),
        ("EditDate", "envmeas_edit_datetime"),
        ("Editor", "envmeas_editor"),
        ("CreationDate", "envmeas_create_datetime"),
        ("Creator", "envmeas_creator"),
    ),
    types={
        c: "double"
        for c in (
            "envmeas_depth", "secchi_depth", "flow_rate", "water_temp", "salinity", "ph",
            "par1", "par2", "turbidity", "conductivity", "do", "pheophytin", "chla",
            "no3no2", "no2", "nh4", "phosphate",
        )
    },
)

COLLECTION = Layer(
    name="collection",
    table="field_collection",
    key="collection_global_id",
    edit_col="collection_edit_datetime",
    parent="collection_ParentGlobalID",
    export_index=3,
    export_headers=(
        ("GlobalID", "collection_global_id"),
        ("ParentGlobalID", "collection_ParentGlobalID"),
        ("Collection Type", "collection_type"),
        ("Water Collection DateTime", "water_collect_datetime"),
        ("Water Vessel Label", "water_vessel_label"),
        ("Water Control", "water_control"),
        ("Water Control Type", "water_control_type"),
        ("Water Collection Mode", "water_collect_mode"),
        ("Niskin Number", "water_niskin_number"),
        ("Niskin Volume", "water_niskin_vol"),
        ("Water Depth", "water_depth"),
        ("Water Vessel Volume", "water_vessel_vol"),
        ("Water Vessel Material", "water_vessel_material"),
        ("Water Vessel Color", "water_vessel_color"),
        ("Was Filtered", "was_filtered"),
        ("Water Collection Notes", "water_collect_notes"),
        ("Core DateTime Start", "core_datetime_start"),
        ("Core DateTime End", "core_datetime_end"),
        ("Core Label", "core_label"),
        ("Core Control", "core_control"),
        ("Core Method", "core_method"),
        ("Other Core Method", "core_method_other"),
        ("Depth Core Collected", "depth_core_collected"),
        ("Length of Core", "core_length"),
        ("Corer Diameter", "core_diameter"),
        ("Core Notes", "core_notes"),
        ("Subcores Taken", "subcores_taken"),
        ("Subcore DateTime Start", "subcore_datetime_start"),
        ("Subcore DateTime End", "subcore_datetime_end"),
        ("Sub-Corer First Name", "subcore_fname"),
        ("Sub-Corer Last Name", "subcore_lname"),
        ("Subcore Protocol", "subcore_protocol"),
        ("Other Protocol", "subcore_protocol_other"),
        ("Sub-Core Method", "subcore_method"),
        ("Other Sub-Core Method", "subcore_method_other"),
        ("Min Subcore Barcode", "min_subcore_barcode"),
        ("Max Subcore Barcode", "max_subcore_barcode"),
        ("Number of Sub-Cores", "number_subcores"),
        ("Length of Sub-Core", "subcore_length"),
        ("Sub-Core Diameter", "subcore_diameter"),
        ("Sub-Core Consistency Layer", "subcore_consistency_layer"),
        ("Purpose of Other Cores", "purpose_other_cores"),
        ("EditDate", "collection_edit_datetime"),
        ("Editor", "collection_editor"),
        ("CreationDate", "collection_create_datetime"),
        ("Creator", "collection_creator"),
    ),
    types={
        "water_niskin_vol": "double",
        "water_depth": "double",
        "water_vessel_vol": "double",
        "depth_core_collected": "double",
        "core_length": "double",
        "core_diameter": "double",
        "number_subcores": "int",
        "subcore_length": "double",
        "subcore_diameter": "double",
    },
)

FILTER = Layer(
    name="filter",
    table="filter_sample",
    key="filter_global_id",
    edit_col="filter_edit_datetime",
    parent="filter_ParentGlobalID",
    export_index=4,
    export_headers=(
        ("GlobalID", "filter_global_id"),
        ("ParentGlobalID", "filter_ParentGlobalID"),
        ("Is Prefilter", "is_prefilter"),
        ("Filter Location", "filter_location"),
        ("Filter Sample Label", "filter_label"),
        ("Filterer First Name", "filter_fname"),
        ("Filterer Last Name", "filter_lname"),
        ("Filter Barcode", "filter_barcode"),
        ("Filter DateTime", "filter_datetime"),
        ("Filter Protocol", "filter_protocol"),
        ("Other Protocol", "filter_protocol_other"),
        ("Filter Method", "filter_method"),
        ("Other Filter Method", "filter_method_other"),
        ("Water Volume Filtered", "filter_vol"),
        ("Filter Type", "filter_type"),
        ("Other Filter Type", "filter_type_other"),
        ("Filter Pore Size", "filter_pore"),
        ("Filter Size", "filter_size"),
        ("Filter Notes", "filter_notes"),
        ("EditDate", "filter_edit_datetime"),
        ("Editor", "filter_editor"),
        ("CreationDate", "filter_create_datetime"),
        ("Creator", "filter_creator"),
    ),
    types={"filter_vol": "double", "filter_pore": "double", "filter_size": "double"},
)

LAYERS: dict[str, Layer] = {lay.name: lay for lay in (SURVEY, CREW, ENVMEAS, COLLECTION, FILTER)}

REGISTRY_TABLE = "site_registry"
REGISTRY_COLUMNS = [
    "site_id", "general_location_name", "project_ids", "lat", "lon", "system_type",
    "watershed_code", "region_name", "filter_count", "core_count",
]

TAXA_TABLE = "asv_reads"
TAXA_ID_COLUMNS = ["ASV_ID", "Taxon", "Confidence", "Sequence"]

ATTACHMENT_TABLE = "visit_attachment"
ARCHIVE_TABLE = "export_archive"

# ---------------------------------------------------------------------------
# Cleaned and joined table columns, in output order
# ---------------------------------------------------------------------------

# The cleaned visit table as written (44 columns).
SURVEY_OUT = [
    "survey_global_id", "survey_datetime", "survey_date", "survey_month", "survey_year",
    "project_ids", "supervisor", "username", "recorder_first_name", "recorder_last_name",
    "system_type", "site_id", "other_site_id", "general_location_name", "lat_manual",
    "long_manual", "gps_cap_lat", "gps_cap_long", "arrival_datetime", "env_obs_turbidity",
    "env_obs_precip", "env_obs_wind_speed", "env_obs_cloud_cover", "env_biome",
    "env_biome_other", "env_feature", "env_feature_other", "env_material",
    "env_material_other", "env_notes", "env_measure_mode", "env_boat_type",
    "env_bottom_depth", "measurements_taken", "core_subcorer", "water_filterer",
    "survey_complete", "qa_editor", "qa_datetime", "qa_initial", "survey_create_datetime",
    "survey_creator", "survey_edit_datetime", "survey_editor",
]

# Columns the joins carry over from the visit (the first 14 of every join).
SURVEY_HEAD = SURVEY_OUT[:10] + ["system_type", "site_id", "other_site_id", "general_location_name"]
SURVEY_TAIL = ["lat_manual", "long_manual", "gps_cap_lat", "gps_cap_long"]

CREW_JOIN = SURVEY_HEAD + [
    "crew_fname", "crew_lname", "crew_global_id", "crew_ParentGlobalID",
    "survey_edit_datetime", "survey_create_datetime", "crew_create_datetime",
] + SURVEY_TAIL

ENVMEAS_JOIN = SURVEY_HEAD + [
    "envmeas_datetime", "envmeas_depth", "envmeas_instrument", "ctd_filename", "ctd_notes",
    "ysi_filename", "ysi_model", "ysi_serial_number", "ysi_notes", "secchi_depth",
    "secchi_notes", "niskin_number", "niskin_notes", "other_instruments", "env_measurements",
    "flow_rate", "water_temp", "salinity", "ph", "par1", "par2", "turbidity", "conductivity",
    "do", "pheophytin", "chla", "no3no2", "no2", "nh4", "phosphate", "bottom_substrate",
    "lab_date", "envmeas_notes", "envmeas_global_id", "survey_edit_datetime",
    "survey_create_datetime", "envmeas_create_datetime",
] + SURVEY_TAIL

COLLECTION_JOIN = SURVEY_HEAD + [
    "collection_type", "water_collect_datetime", "water_control", "water_control_type",
    "water_depth", "water_vessel_material", "water_vessel_color", "was_filtered",
    "water_vessel_label", "water_collect_notes", "core_datetime_start", "core_datetime_end",
    "core_label", "core_control", "core_method", "depth_core_collected", "core_length",
    "core_diameter", "core_notes", "subcores_taken", "purpose_other_cores",
    "collection_global_id", "survey_edit_datetime", "survey_create_datetime",
    "collection_create_datetime",
] + SURVEY_TAIL

FILTER_JOIN = SURVEY_HEAD + [
    "collection_type", "water_collect_datetime", "water_vessel_label", "water_collect_notes",
    "filter_datetime", "filter_protocol", "filter_protocol_other", "is_prefilter",
    "filter_type", "filter_type_other", "filter_label", "filter_barcode", "filter_notes",
    "collection_global_id", "filter_global_id", "survey_edit_datetime",
    "survey_create_datetime", "collection_create_datetime", "filter_create_datetime",
] + SURVEY_TAIL

SUBCORE_JOIN = SURVEY_HEAD + [
    "subcore_datetime_start", "subcore_datetime_end", "subcore_fname", "subcore_lname",
    "subcore_protocol", "subcore_protocol_other", "subcore_method", "subcore_method_other",
    "min_subcore_barcode", "max_subcore_barcode", "number_subcores", "subcore_length",
    "subcore_diameter", "subcore_consistency_layer", "purpose_other_cores",
    "collection_global_id", "survey_edit_datetime", "survey_create_datetime",
    "collection_create_datetime",
] + SURVEY_TAIL + ["sample_global_id"]

# Names of the ten curated tables, in the order the curation job writes them.
CURATED_TABLES = [
    "normalize_survey", "normalize_crew", "normalize_envmeas", "normalize_collection",
    "normalize_filter", "survey_crew_join", "survey_envmeas_join", "survey_collection_join",
    "clean_filter_join", "clean_subcore_join",
]

# The six tables that are published after curation.
PUBLISHED_TABLES = [
    "normalize_survey", "survey_crew_join", "survey_envmeas_join", "survey_collection_join",
    "clean_filter_join", "clean_subcore_join",
]

# Own key of each analysis entity, renamed to ``gid`` in an analysis view.
ENTITY_KEYS = {
    "survey": "survey_global_id",
    "crew": "crew_global_id",
    "envmeas": "envmeas_global_id",
    "collection": "collection_global_id",
    "filter": "filter_global_id",
    "subcore": "sample_global_id",
}

# ---------------------------------------------------------------------------
# Report column lists
# ---------------------------------------------------------------------------

MEASUREMENT_REPORT = [
    "gid", "survey_date", "project_ids", "system_type", "site_id", "other_site_id",
    "general_location_name", "supervisor", "username", "recorder_first_name",
    "recorder_last_name", "envmeas_datetime", "envmeas_depth", "envmeas_instrument",
    "ctd_filename", "ctd_notes", "ysi_filename", "ysi_model", "ysi_serial_number",
    "ysi_notes", "secchi_depth", "secchi_notes", "niskin_number", "niskin_notes",
    "other_instruments", "env_measurements", "flow_rate", "water_temp", "salinity", "ph",
    "par1", "par2", "turbidity", "conductivity", "do", "pheophytin", "chla", "no3no2", "no2",
    "nh4", "phosphate", "bottom_substrate", "lab_date", "envmeas_notes", "lat_manual",
    "long_manual", "survey_month", "survey_year", "season", "season_year", "survey_global_id",
]

WATER_REPORT = [
    "gid", "collection_type", "survey_date", "project_ids", "system_type", "site_id",
    "other_site_id", "general_location_name", "supervisor", "username",
    "recorder_first_name", "recorder_last_name", "water_collect_datetime", "water_control",
    "water_control_type", "water_depth", "water_vessel_material", "water_vessel_color",
    "water_vessel_label", "water_collect_notes", "was_filtered", "lat_manual", "long_manual",
    "survey_month", "survey_year", "season", "season_year", "survey_global_id",
]

SEDIMENT_REPORT = [
    "gid", "collection_type", "survey_date", "project_ids", "system_type", "site_id",
    "other_site_id", "general_location_name", "supervisor", "username",
    "recorder_first_name", "recorder_last_name", "core_datetime_start", "core_datetime_end",
    "core_label", "core_control", "core_method", "depth_core_collected", "core_length",
    "core_diameter", "core_notes", "subcores_taken", "purpose_other_cores", "lat_manual",
    "long_manual", "survey_month", "survey_year", "season", "season_year", "survey_global_id",
]

OUTLIER_REPORT = [
    "survey_date", "site_id", "general_location_name", "envmeas_depth", "envmeas_instrument",
    "system_type", "ysi_notes", "envmeas_notes", "env_measurements",
]

WATER_LISTING = [
    "collection_type", "survey_date", "project_ids", "site_id", "other_site_id",
    "general_location_name", "supervisor", "username", "recorder_first_name",
    "recorder_last_name", "water_collect_datetime", "water_control", "water_control_type",
    "water_depth", "water_vessel_material", "water_vessel_color", "water_vessel_label",
    "water_collect_notes", "was_filtered", "collection_global_id",
]

SEDIMENT_LISTING = [
    "collection_type", "survey_date", "project_ids", "site_id", "other_site_id",
    "general_location_name", "supervisor", "username", "recorder_first_name",
    "recorder_last_name", "core_datetime_start", "core_datetime_end", "core_label",
    "core_control", "core_method", "depth_core_collected", "core_length", "core_diameter",
    "core_notes", "subcores_taken", "purpose_other_cores", "collection_global_id",
]

OTHER_FILTER_LISTING = [
    "filter_type", "filter_type_other", "survey_date", "project_ids", "site_id",
    "other_site_id", "general_location_name", "supervisor", "username",
    "recorder_first_name", "recorder_last_name", "gid",
]

SITE_INVENTORY = [
    "id", "site_id", "general_location_name", "RecordsExist", "project_ids", "system_type",
    "watershed_code", "lon", "lat",
]

# ---------------------------------------------------------------------------
# Code lists
# ---------------------------------------------------------------------------

# Project code -> label, as the form exports them in ``Affiliated Projects``.
PROJECT_LABELS = {
    "prj_core": "Core Program",
    "prj_theme1": "Theme 1",
    "prj_lbb": "Larval Black Box (T1)",
    "prj_ale": "Alewife (T1)",
    "prj_fisheries": "Fisheries eDNA (T1)",
    "prj_theme2": "Theme 2",
    "prj_habs": "Harmful algal blooms (T2)",
    "prj_spmove": "Species on the move (T2)",
    "prj_theme3": "Theme 3",
    "prj_indexsites": "Index Sites (T3)",
    "prj_macroint": "Macrosystem Integration (T3)",
    "prj_microbio": "Microbial biosensors (T3)",
    "prj_commsci": "Community Science",
}

# Label given to a visit with no project.
DEFAULT_PROJECT = "Core Program"

# Project choices of the site-project filter; all are chosen by default.
PROJECT_CHOICES = [
    "Larval Black Box (T1)", "Alewife (T1)", "Fisheries eDNA (T1)",
    "Harmful algal blooms (T2)", "Species on the move (T2)", "Index Sites (T3)",
    "Macrosystem Integration (T3)", "Microbial biosensors (T3)", "Community Science (T3)",
    "Other",
]

# One-letter system code -> label.
SYSTEM_LABELS = {
    "P": "Pelagic", "C": "Coast", "E": "Estuary", "S": "Stream", "L": "Lake", "A": "Aquarium",
}

# Domain sort orders of ordered categories.
SEASON_LEVELS = ["Winter", "Spring", "Summer", "Fall"]
SYSTEM_LEVELS = ["Coast", "Estuary", "Stream", "Lake", "Aquarium", "other"]
MONTH_LEVELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
FILTER_TYPE_LEVELS = ["nitex", "gff", "supor", "cn", "other"]

COLLECTION_TYPES = ["water_sample", "sed_sample"]

# Display names and units of the reviewed variables.
VARIABLE_LABELS = {
    "env_measurements": "Environmental Measurements",
    "envmeas_depth": "Measurement Depth (M)",
    "water_temp": "Water Temperature (°C)",
    "salinity": "Salinity (Practical Salinity Unit)",
    "turbidity": "Turbidity (Formazin Nephelometric Unit)",
    "conductivity": "Conductivity (μS/cm)",
    "do": "Dissolved Oxygen (mg/L)",
    "par1": "PAR1 (μmoles/sec/m²)",
    "par2": "PAR2 (μmoles/sec/m²)",
    "water_depth": "Water Collection Depth (M)",
    "depth_core_collected": "Core Collection Depth (M)",
}

# Reviewed variables: default inclusive range, review limit and histogram truncation.
# ``review`` is (operator, limit); a reading strictly beyond it is listed for review.
MEASURED_VARIABLES = [
    "envmeas_depth", "water_temp", "salinity", "turbidity", "conductivity", "do", "par1", "par2",
]
COLLECTION_DEPTH_VARIABLES = ["water_depth", "depth_core_collected"]

VARIABLE_RANGES = {
    "envmeas_depth": (0.0, 60.0),
    "water_temp": (0.0, 60.0),
    "salinity": (0.0, 60.0),
    "turbidity": (0.0, 50.0),
    "conductivity": (0.0, 60000.0),
    "do": (0.0, 50.0),
    "par1": (0.0, 1500.0),
    "par2": (0.0, 60.0),
    "water_depth": (0.0, 100.0),
    "depth_core_collected": (0.0, 40.0),
}

REVIEW_LIMITS = {
    "envmeas_depth": (">", 50.0),
    "water_temp": (">", 50.0),
    "salinity": (">", 40.0),
    "turbidity": (">", 40.0),
    "conductivity": ("<", 100.0),
    "do": (">", 50.0),
    "par1": (">", 1000.0),
    "par2": (">", 40.0),
}

TRUNCATE_BELOW = {
    "water_temp": 50.0,
    "salinity": 50.0,
    "turbidity": 40.0,
    "conductivity": 100.0,
    "do": 50.0,
    "water_depth": 200.0,
}

# Accepted text formats of the visit and filter times.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy h:mm:ss a"]

# Tokens read as missing in exported CSV text.
NULL_TOKENS = ["", "NaN"]

SNAPSHOT_TABLE = "export_snapshot"

# In repeated exports the readings stand one header further on: the column that
# each landed reading column (by the name of its header) really holds.
SNAPSHOT_READINGS = {
    "flow_rate": "water_temp", "water_temp": "salinity", "salinity": "ph", "ph": "par1", "par1": "par2",
    "par2": "turbidity", "turbidity": "conductivity", "conductivity": "do", "do": "pheophytin",
    "pheophytin": "chla", "chla": "no3no2", "no3no2": "no2", "no2": "nh4", "nh4": "phosphate",
    "phosphate": "flow_rate",
}
