"""Parse the GHCN-Daily feed: one line per station and day, with station attributes on each line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.text import (
    field_value,
    trim_to_null,
    parse_date,
    parse_number,
    parse_text,
)
from stationlake.operators.columns import with_columns_evaluated_once
from stationlake.operators.nesting import nest
from stationlake.operators.versions import get_latest_versions
from stationlake.schemas import (
    DAILY_ELEMENTS,
    DAY_KEY,
    FILE_ORDER,
    GHCND_ATTRIBUTES,
    LINE_ORDER,
    PROVENANCE,
)
from stationlake.session import materialize
from stationlake.sources.csv_lines import (
    Layout,
    resolve_name_collisions,
    select_header_names,
    read_columns,
    parse_valid_lines,
)
from stationlake.sources.table import STORAGE_COLUMNS

LAYOUT = Layout("ghcnd", DAY_KEY, "STATION", "DATE", parse_date, header_lines=1)

STATION_COLUMNS = ("ghcn_id", *GHCND_ATTRIBUTES)

# Non-element header fields, the suffix of an element's flag field, the order of the flags in that
# field, and the sentinel for missing values.
IDENTITY_FIELDS = ("STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME")
FLAG_SUFFIX = "_ATTRIBUTES"
FLAGS = ("measurement_flag", "quality_flag", "source_flag")
MISSING_SENTINEL = -9999.0


def _parse_value(value: Column) -> Column:
    return F.nullif(parse_number(value), F.lit(MISSING_SENTINEL))


def _parse_tenths(value: Column) -> Column:
    return _parse_value(value) / 10


# Maps each standard column to its header field and parser.
_STANDARD_COLUMNS = {
    "latitude": ("LATITUDE", _parse_value),
    "longitude": ("LONGITUDE", _parse_value),
    "elevation": ("ELEVATION", _parse_value),
    "ghcn_name": ("NAME", parse_text),
    "tmin": ("TMIN", _parse_tenths),
    "tmax": ("TMAX", _parse_tenths),
    "precip": ("PRCP", _parse_tenths),
    "snow": ("SNOW", _parse_value),
}


def find_extra_elements(files: DataFrame) -> dict[str, str]:
    """Map column names to elements beyond the standard four, such as ``snwd`` to ``SNWD``."""
    known_fields = {
        *IDENTITY_FIELDS,
        *(field for field, _ in _STANDARD_COLUMNS.values()),
    }
    fields, overflow = select_header_names(files, LAYOUT)
    proposed = {
        field: field.lower()
        for field in fields
        if field not in known_fields and not field.endswith(FLAG_SUFFIX)
    }
    reserved = (
        "station_id",
        *DAY_KEY,
        *_STANDARD_COLUMNS,
        *PROVENANCE,
        *STORAGE_COLUMNS,
    )
    return resolve_name_collisions(proposed, reserved) | overflow


def parse_standard_lines(
    files: DataFrame, extra_elements: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse valid lines into rows with standard names and units. Extra elements stay unscaled."""
    column_specs = {
        **_STANDARD_COLUMNS,
        **{
            name: (field, _parse_value)
            for name, field in (extra_elements or {}).items()
        },
    }
    return read_columns(files, LAYOUT, column_specs)


def parse_and_materialize(files: DataFrame) -> DataFrame:
    """Run :func:`parse_standard_lines` with all elements and materialize the result for reuse."""
    return materialize(
        parse_standard_lines(files, find_extra_elements(files)), "daily-lines"
    )


def days(lines: DataFrame) -> DataFrame:
    """Return one daily observation per standardized line, keeping duplicates and provenance."""
    return lines.drop(*GHCND_ATTRIBUTES)


def stations(lines: DataFrame) -> DataFrame:
    """Return distinct station IDs and attributes, each with its latest source file and line.

    A station that moved has several rows.
    """
    per_file = lines.groupBy(*STATION_COLUMNS, *FILE_ORDER)
    return get_latest_versions(
        per_file.agg(F.max("line_number").alias("line_number")), STATION_COLUMNS
    )


def parse_nested(
    files: DataFrame, extra_elements: Mapping[str, str] | None = None
) -> DataFrame:
    """Nest each distinct station tuple's observations in ``obs``, ordered by file name and line."""
    lines = parse_standard_lines(files, extra_elements)
    fields = ("obs_date", *DAILY_ELEMENTS, *(extra_elements or ()))
    return nest(lines, STATION_COLUMNS, fields, ["file_name", "line_number"])


def unpivot_elements(files: DataFrame) -> DataFrame:
    """Unpivot each station-day's latest line to one row per unscaled element value, with flags."""
    lines = parse_valid_lines(files, LAYOUT).select(
        *DAY_KEY, "header", "fields", *LINE_ORDER
    )
    element = F.col("element")
    cells = (
        get_latest_versions(lines, DAY_KEY)
        .select("*", F.posexplode("header").alias("place", "element"))
        .filter(~element.isin(*IDENTITY_FIELDS) & ~element.endswith(FLAG_SUFFIX))
        .filter(F.array_position("header", element) == F.col("place") + 1)
    )
    flag_index = (
        F.array_position("header", F.concat(element, F.lit(FLAG_SUFFIX))).cast("int")
        - 1
    )
    values = with_columns_evaluated_once(
        cells,
        raw_value=_parse_value(field_value(F.get("fields", "place"))),
        flags=F.split(field_value(F.get("fields", flag_index)), ","),
    )
    return values.filter(F.col("raw_value").isNotNull()).select(
        *DAY_KEY,
        element,
        "raw_value",
        *(
            trim_to_null(F.get("flags", index)).alias(name)
            for index, name in enumerate(FLAGS)
        ),
    )
