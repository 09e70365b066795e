"""Parse the sub-daily feed: a ``# KEY: value`` preamble, a header, a units line, then readings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.text import (
    trim_to_null,
    parse_instant,
    parse_number,
    parse_text,
)
from stationlake.functions.units import Mappings
from stationlake.operators.columns import (
    with_columns_evaluated_once,
    lowercase_columns,
    rename_keys,
    rename_unit_suffix,
)
from stationlake.operators.nesting import nest
from stationlake.schemas import (
    FILE_ORDER,
    PROVENANCE,
    READING_KEY,
    READING_MEASURES,
    SYNOPTIC_ATTRIBUTES,
)
from stationlake.sources.csv_lines import (
    Layout,
    resolve_name_collisions,
    select_header_names,
    read_columns,
    parse_valid_lines,
    with_headers,
)
from stationlake.sources.table import STORAGE_COLUMNS

LAYOUT = Layout(
    "synoptic", READING_KEY, "Station_ID", "Date_Time", parse_instant, header_lines=2
)

# Preamble keys as they appear in the source files.
PREAMBLE_KEYS = (
    "STATION",
    "STATION NAME",
    "LATITUDE",
    "LONGITUDE",
    "ELEVATION [ft]",
    "STATE",
    "LOCAL_TIMEZONE",
)
KEY_COLUMNS = {
    "STATION": "station_id",
    "STATION NAME": "station_name",
    "STATE": "state_code",
}


def parse_preambles(files: DataFrame) -> DataFrame:
    """Return one row per file with its preamble values as strings, named by their source keys."""
    preamble_columns = (
        trim_to_null(
            F.regexp_extract("preamble", rf"(?md)^# *\Q{key}\E *:(.*)", 1)
        ).alias(key)
        for key in PREAMBLE_KEYS
    )
    return with_headers(files).select(*preamble_columns, *FILE_ORDER)


def stations(files: DataFrame) -> DataFrame:
    """Return one row of typed station attributes for each file whose preamble has a station ID."""
    renamed_df = lowercase_columns(
        rename_unit_suffix(rename_keys(parse_preambles(files), KEY_COLUMNS))
    )
    numeric_columns = ("latitude", "longitude", "elevation_ft")
    return renamed_df.filter(F.col("station_id").isNotNull()).withColumns(
        {name: parse_number(F.col(name)) for name in numeric_columns}
    )


def extra_measures(
    files: DataFrame,
    mappings: Mappings = Mappings(),
    file_heads: DataFrame | None = None,
) -> dict[str, str]:
    """Assign column names to header fields outside the standard measures, such as ``pressure``."""
    standard_fields = (LAYOUT.station_field, LAYOUT.time_field, *READING_MEASURES)
    fields, overflow = select_header_names(
        files, replace(LAYOUT, mappings=mappings), file_heads
    )
    candidate_names = {field: field for field in fields if field not in standard_fields}
    stored_columns = (*READING_KEY, *READING_MEASURES, *PROVENANCE, *STORAGE_COLUMNS)
    reserved_names = (*stored_columns, *SYNOPTIC_ATTRIBUTES, "obs_date", "wall_clock")
    return resolve_name_collisions(candidate_names, reserved_names) | overflow


def readings(
    files: DataFrame,
    extra_columns: Mapping[str, str] | None = None,
    mappings: Mappings = Mappings(),
) -> DataFrame:
    """Return one reading per valid line, including duplicates, with its source file and line.

    :param mappings: Header field aliases, and unit conversions based on each file's units line.
    """
    measures = {**{name: name for name in READING_MEASURES}, **(extra_columns or {})}
    columns = {name: (field, parse_number) for name, field in measures.items()}
    return read_columns(files, replace(LAYOUT, mappings=mappings), columns)


def unpivot_measures(files: DataFrame, mappings: Mappings) -> DataFrame:
    """Unpivot all measures to one row per numeric value, with source and mapped names and units."""
    source_column = F.col("source_column")
    cells = (
        parse_valid_lines(files, LAYOUT)
        .select("*", F.posexplode("header").alias("place", "source_column"))
        .filter(~source_column.isin(LAYOUT.station_field, LAYOUT.time_field))
        .filter(F.array_position("header", source_column) == F.col("place") + 1)
    )
    number = parse_number(F.get("fields", "place"))
    unit = parse_text(F.get("units", "place"))
    values = with_columns_evaluated_once(cells, number=number, source_unit=unit).filter(
        "number IS NOT NULL"
    )
    return values.select(
        "file_name",
        "line_number",
        source_column,
        *READING_KEY,
        "source_unit",
        mappings.name(source_column).alias("measure_name"),
        mappings.value(F.col("number"), F.col("source_unit")).alias("measure_value"),
        mappings.unit(F.col("source_unit")).alias("unit_name"),
    )


def read_nested_readings(
    files: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per station file, with its attributes and its readings in ``obs`` by line."""
    fields = ("date_time", *READING_MEASURES, *(extra_columns or ()))
    nested_df = nest(
        readings(files, extra_columns), ["file_name"], fields, ["line_number"]
    )
    empty_readings = F.array().cast(nested_df.schema["obs"].dataType)
    # Avoid a broadcast: the nested side holds the files' full contents, whatever their on-disk size.
    return (
        stations(files)
        .drop("received_at")
        .join(nested_df.hint("merge"), "file_name", "left")
        .withColumn("obs", F.coalesce("obs", empty_readings))
    )
