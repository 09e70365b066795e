"""Pre-load audits of raw files: inventory, missing stations, column profiles and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.text import is_plain_decimal, parse_number, parse_text
from stationlake.operators.columns import union_by_name
from stationlake.schemas import FILE_ORDER, LINE_ORDER, OTHER_FIELDS
from stationlake.session import materialize, use_small_file_packing
from stationlake.sources.csv_lines import (
    MAX_COLUMNS,
    Layout,
    parse_data_lines,
    resolve_name_collisions,
    read_columns,
    parse_valid_lines,
)
from stationlake.sources.raw_folder import is_data_file


def build_file_inventory(listing: DataFrame, data_files: DataFrame) -> DataFrame:
    """List each file with its size, whether it is a data file, and any earlier file it duplicates.

    Contents are compared by SHA-256, so only digests are shuffled.
    """
    digests = _compute_file_digests(data_files)
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min_by("file_name", F.struct(*FILE_ORDER)).alias("copy_of"),
            F.count("*").alias("file_count"),
        )
        .filter(F.col("file_count") > 1)
    )
    duplicates = digests.join(originals, "digest").filter(
        F.col("file_name") != F.col("copy_of")
    )
    return listing.join(
        duplicates.select("file_name", "copy_of"), "file_name", "left"
    ).select(
        "file_name",
        "size_bytes",
        is_data_file(F.col("file_name")).alias("is_data_file"),
        "copy_of",
    )


def _compute_file_digests(files: DataFrame) -> DataFrame:
    """Materialize each file's name, arrival time and ``digest`` so its content is read only once.

    Arrival times may come from a join with the folder's arrival table. Selecting them together with
    the digests would shuffle all file contents through that join, so they are selected separately.
    """
    digests = files.select(
        "file_name", F.unhex(F.sha2("file_text", 256)).alias("digest")
    )
    by_file = union_by_name(digests, files.select(*FILE_ORDER)).groupBy("file_name")
    merged = by_file.agg(
        *(F.max(name).alias(name) for name in ("received_at", "digest"))
    )
    with use_small_file_packing(files.sparkSession):
        return materialize(merged, "file-digests")


def find_missing_stations(crosswalk: DataFrame, listing: DataFrame) -> DataFrame:
    """Find crosswalk GHCN IDs with no ``<id>.csv`` file and count the stations mapped to each."""
    expected_ids = (
        crosswalk.filter(F.col("ghcn_id").isNotNull())
        .groupBy("ghcn_id")
        .agg(F.count_distinct("station_id").alias("wanted_by"))
    )
    has_file = F.concat("ghcn_id", F.lit(".csv")) == F.col("file_name")
    return expected_ids.join(listing, has_file, "left_anti")


def profile_column_usage(files: DataFrame, layout: Layout) -> DataFrame:
    """Profile each column's file count, position range, and non-empty and numeric value counts."""
    cells = parse_valid_lines(files, layout).select(
        "file_name", "fields", F.posexplode("header").alias("place", "column_name")
    )
    value = F.trim(F.get("fields", "place"))
    counts_by_position = cells.groupBy("file_name", "column_name", "place").agg(
        F.count_if(value != "").alias("values"),
        F.count_if(is_plain_decimal(value)).alias("numbers"),
    )
    first_occurrences = counts_by_position.groupBy("file_name", "column_name").agg(
        (F.min("place") + 1).alias("position"),
        F.min_by("values", "place").alias("values"),
        F.min_by("numbers", "place").alias("numbers"),
    )
    return first_occurrences.groupBy(
        F.lit(layout.feed).alias("feed"), "column_name"
    ).agg(
        F.count("*").alias("file_count"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        F.sum("values").alias("value_count"),
        F.sum("numbers").alias("numeric_count"),
    )


def find_rejected_lines(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw text, location and rejection reason of each data line that a load drops."""
    return (
        parse_data_lines(files, layout)
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit(layout.feed).alias("feed"),
            "file_name",
            "line_number",
            "reason",
            "line_text",
        )
    )


def scan_raw_columns(files: DataFrame, layout: Layout) -> DataFrame:
    """Read valid lines with all columns from all files, unscaled and with their original names.

    Intended for exploring an unfamiliar delivery. A column is parsed as numeric if most of its
    values are numbers, and as text otherwise.
    """
    profile = profile_column_usage(files, layout).orderBy(
        F.desc("file_count"), "column_name"
    )
    most_common = profile.take(MAX_COLUMNS + 1)
    usage = sorted(
        most_common[:MAX_COLUMNS], key=lambda row: (row.min_position, row.column_name)
    )
    parsers = {
        row.column_name: (
            parse_number if 2 * row.numeric_count > row.value_count else parse_text
        )
        for row in usage
        if row.column_name not in ("", layout.station_field, layout.time_field)
    }
    column_to_field = resolve_name_collisions(
        {field: field for field in parsers}, (*layout.key, *LINE_ORDER, OTHER_FIELDS)
    )
    column_specs = {
        name: (field, parsers[field]) for name, field in column_to_field.items()
    }
    if len(most_common) > MAX_COLUMNS:
        column_specs[OTHER_FIELDS] = ("", parse_text)
    return read_columns(files, layout, column_specs)
