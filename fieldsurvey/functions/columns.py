"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldsurvey import schemas

# ---------------------------------------------------------------------------
# Text clean-up
# ---------------------------------------------------------------------------


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn ``''`` into null in the given (default: all string) columns.

    Spaces are not trimmed: ``' '`` stays a value.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    cols = list(cols)
    if not cols:
        return df
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def lowercase_codes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case code columns such as ``filter_type`` or ``collection_type``."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def trimmed(c: Column | str) -> Column:
    """Text without the white space around it (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_line_breaks(c: Column) -> Column:
    """Each CRLF, CR or LF becomes one space; the replacement character goes."""
    return F.regexp_replace(F.regexp_replace(c, r"\r\n|\r|\n", " "), "�", "")


# ---------------------------------------------------------------------------
# Times and dates
# ---------------------------------------------------------------------------

# Shapes of the two accepted time formats, checked before parsing.
_ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}$"
_US_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$"


def parse_timestamp(c: Column | str, strict: bool = True, what: str = "timestamp") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy h:mm:ss AM|PM`` to timestamp_ntz.

    Null (or empty) text stays null.  Any other text fails the job with an
    error naming ``what`` when ``strict``; otherwise it becomes null.  The
    result is a wall-clock time, independent of the session time zone.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.nullif(c, F.lit(""))
    iso_fmt, us_fmt = schemas.TIMESTAMP_FORMATS
    parsed = (
        F.when(text.rlike(_ISO_SHAPE), F.try_to_timestamp(text, F.lit(iso_fmt)))
        .when(text.rlike(_US_SHAPE), F.try_to_timestamp(F.upper(text), F.lit(us_fmt)))
        .cast("timestamp_ntz")
    )
    if not strict:
        return parsed
    error = F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(parsed, error.cast("timestamp_ntz")))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """``survey_date``, ``survey_month`` and ``survey_year`` of a visit time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "survey_date": F.to_date(ts),
        "survey_month": F.month(ts),
        "survey_year": F.year(ts),
    }


def format_timestamp(ts: Column | str) -> Column:
    """Render a time with six fractional digits, as the CSV sink writes it."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def month_label(date: Column | str, with_year: bool = False) -> Column:
    """``Jun`` or, with the year, ``Jun 2021``."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "MMM yyyy" if with_year else "MMM")


def season(date: Column | str) -> Column:
    """Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, Sep-Nov Fall."""
    date = F.col(date) if isinstance(date, str) else date
    m = F.month(date)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def season_year(season_col: Column | str, year: Column | str) -> Column:
    """``Winter 2021``; December stays in its calendar year; null if either part is."""
    season_col = F.col(season_col) if isinstance(season_col, str) else season_col
    year = F.col(year) if isinstance(year, str) else year
    return F.concat(season_col, F.lit(" "), year.cast("string"))


def add_seasons(df: DataFrame, date_col: str = "survey_date", year_col: str = "survey_year") -> DataFrame:
    """Add ``season`` and ``season_year`` columns."""
    df = df.withColumn("season", season(date_col))
    return df.withColumn("season_year", season_year("season", year_col))


# ---------------------------------------------------------------------------
# Codes
# ---------------------------------------------------------------------------


def decode_projects(c: Column | str, labels: Mapping[str, str] = schemas.PROJECT_LABELS) -> Column:
    """Replace each project code inside the text by its label.

    Separators and unknown codes stay as they are.
    """
    c = F.col(c) if isinstance(c, str) else c
    for code, label in labels.items():
        c = F.replace(c, F.lit(code), F.lit(label))
    return c


def system_code(site_id: Column | str) -> Column:
    """The fifth character of a site id; ``other`` for ``other`` in any case; null if too short."""
    site_id = F.col(site_id) if isinstance(site_id, str) else site_id
    return (
        F.when(F.lower(site_id) == "other", F.lit("other"))
        .otherwise(F.nullif(F.substring(site_id, 5, 1), F.lit("")))
    )


def system_label(code: Column | str, labels: Mapping[str, str] = schemas.SYSTEM_LABELS) -> Column:
    """Spell out a one-letter system code; anything else passes through."""
    code = F.col(code) if isinstance(code, str) else code
    out = None
    for k, v in labels.items():
        out = (F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v)))
    return out.otherwise(code)


def coordinate_fallback(manual: Column | str, gps: Column | str) -> Column:
    """Typed coordinate, or the GPS one when the typed value is null or 0."""
    manual = F.col(manual) if isinstance(manual, str) else manual
    gps = F.col(gps) if isinstance(gps, str) else gps
    return F.when(manual.isNull() | (manual == 0), gps).otherwise(manual)


def default_project(c: Column | str, default: str = schemas.DEFAULT_PROJECT) -> Column:
    """A missing or empty project list becomes the programme-wide label."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def project_text(c: Column | str) -> Column:
    """Project text as matched: commas become spaces, brackets go, lower case."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.translate(c, ",()", " "))


def project_text_py(s: str) -> str:
    """The same normalisation as :func:`project_text`, for a chosen name."""
    return s.replace(",", " ").replace("(", "").replace(")", "").lower()


def project_match(c: Column | str, projects: Iterable[str], case_sensitive: bool = False) -> Column:
    """True when the text contains any chosen project name as literal text.

    Without ``case_sensitive`` both sides are normalised as in :func:`project_text`.
    A null text never matches; an empty choice matches nothing.
    """
    c = F.col(c) if isinstance(c, str) else c
    projects = list(projects)
    if not projects:
        return F.lit(False)
    text = c if case_sensitive else project_text(c)
    names = projects if case_sensitive else [project_text_py(p) for p in projects]
    cond = None
    for name in names:
        term = text.contains(F.lit(name))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def soft_deleted(label: Column | str) -> Column:
    """True when a filter label says ``delete`` in any case; a null label is kept."""
    label = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.lower(label).contains("delete"), F.lit(False))


def variable_label(var: Column | str, labels: Mapping[str, str] = schemas.VARIABLE_LABELS) -> Column:
    """Display name and unit of a reviewed variable."""
    var = F.col(var) if isinstance(var, str) else var
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), var)


# ---------------------------------------------------------------------------
# Numbers
# ---------------------------------------------------------------------------


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round a double half-to-even on its binary value: ``rint(x * 10^d) / 10^d``."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_numeric(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column of a result half-to-even."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: round_half_even(c, digits) for c in cols})


def level_position(c: Column | str, levels: Iterable[str]) -> Column:
    """1-based place of a value in a domain order; unlisted values and nulls sort last."""
    c = F.col(c) if isinstance(c, str) else c
    arr = F.array(*[F.lit(v) for v in levels])
    return F.nullif(F.array_position(arr, c), F.lit(0))
