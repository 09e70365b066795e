"""Split raw files into lines and parse each line against its own file's header.

Spark's CSV reader assumes one column order for all files and supports neither line numbers nor
preambles. Files are parsed with built-in string functions instead, without a shuffle: the header
is extracted once per file and attached to each of its lines.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.text import field_value, split_fields
from stationlake.functions.units import Mappings
from stationlake.operators.columns import with_columns_evaluated_once
from stationlake.schemas import FILE_ORDER, LINE_ORDER, OTHER_FIELDS

# Maximum number of header names that become columns; less common ones go to ``OTHER_FIELDS``.
MAX_COLUMNS = 200

_COMMENTS_AND_BLANKS = r"(?:(?:#[^\n]*+| *+)\n)*+"

FieldParser = Callable[[Column], Column]


@dataclass(frozen=True)
class Layout:
    """A feed's CSV layout. Valid lines have a station, a valid time and the header's field count."""

    feed: str
    key: tuple[str, str]
    station_field: str
    time_field: str
    parse_time: FieldParser
    header_lines: int
    mappings: Mappings = Mappings()

    def fits(self, header: Column) -> Column:
        """Check whether a header has the station and time fields, which rules out error pages."""
        has_station = F.array_contains(header, self.station_field)
        return has_station & F.array_contains(header, self.time_field)


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``text`` with normalized line endings, ``preamble`` and ``header`` names."""
    raw = F.col("file_text")
    without_bom = F.when(raw.startswith("\ufeff"), F.substr(raw, F.lit(2))).otherwise(
        raw
    )
    text = F.replace(F.concat(without_bom, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    files = with_columns_evaluated_once(files, text=text)
    files = with_columns_evaluated_once(
        files, preamble=F.regexp_extract("text", rf"\A{_COMMENTS_AND_BLANKS}", 0)
    )
    header_line = F.substring_index(F.substr("text", F.length("preamble") + 1), "\n", 1)
    header = F.transform(split_fields(F.col("header_line")), field_value)
    return files.withColumn("header_line", header_line).select(
        *FILE_ORDER, "text", "preamble", header.alias("header")
    )


def truncate_after_header(files: DataFrame) -> DataFrame:
    """Truncate each file after its header; preamble parsing and schema discovery need no more."""
    truncated_text = F.regexp_extract("text", rf"\A{_COMMENTS_AND_BLANKS}[^\n]*+", 0)
    return with_headers(files).select(*FILE_ORDER, truncated_text.alias("file_text"))


def parse_data_lines(
    files: DataFrame, layout: Layout, field_names: Iterable[str] = ()
) -> DataFrame:
    """Return one row per data line, with a rejection ``reason`` that is null for valid lines.

    ``places`` holds the indexes into ``fields`` of the station, the time and ``field_names``.
    Duplicate header names resolve to their first occurrence. ``units`` holds the fields of the
    units line, if the feed has one.
    """
    station_col, time_col = layout.key
    names = (layout.station_field, layout.time_field, *field_names)
    field_indexes = F.array(*(F.array_position("header", name) - 1 for name in names))
    header_pattern = rf"\A(?:{_COMMENTS_AND_BLANKS}[^\n]*+\n?){{{layout.header_lines}}}"
    units_pattern = rf"\A{_COMMENTS_AND_BLANKS}[^\n]*+\n{_COMMENTS_AND_BLANKS}([^\n]*+)"
    lines = with_headers(files).withColumn(
        "units_line", F.regexp_extract("text", units_pattern, 1)
    )
    if layout.mappings.names:
        lines = lines.withColumn("header", F.transform("header", layout.mappings.name))
    lines = lines.withColumns(
        {
            "units": split_fields(F.col("units_line")),
            "header_fits": layout.fits(F.col("header")),
            "places": field_indexes.cast("array<int>"),
            "head_length": F.regexp_count(
                F.regexp_extract("text", header_pattern, 0), F.lit("\n")
            ),
        }
    )
    line = F.col("line_text")
    lines = lines.select(
        "*", F.posexplode(F.split("text", "\n")).alias("index", "line_text")
    )
    lines = lines.filter(
        (F.col("index") >= F.col("head_length"))
        & (F.trim(line) != "")
        & ~line.startswith("#")
    )
    lines = with_columns_evaluated_once(lines, fields=split_fields(line))
    lines = with_columns_evaluated_once(
        lines,
        **{
            station_col: field_value(_get_field(0)),
            time_col: layout.parse_time(F.trim(_get_field(1))),
        },
    )
    reason = (
        F.when(~F.col("header_fits"), "bad_header")
        .when(F.size("fields") != F.size("header"), "field_count")
        .when(F.col(station_col) == "", "no_station")
        .when(F.col(time_col).isNull(), "bad_time")
    )
    return lines.select(
        *layout.key,
        *FILE_ORDER,
        (F.col("index") + 1).cast("long").alias("line_number"),
        line,
        "header",
        "fields",
        "places",
        "units",
        reason.alias("reason"),
    )


def parse_valid_lines(
    files: DataFrame, layout: Layout, field_names: Iterable[str] = ()
) -> DataFrame:
    """Return the rows of :func:`parse_data_lines` that pass validation."""
    return (
        parse_data_lines(files, layout, field_names)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def read_columns(
    files: DataFrame,
    layout: Layout,
    column_specs: Mapping[str, tuple[str, FieldParser]],
) -> DataFrame:
    """Return one typed row per valid line, with its source file and line number.

    ``column_specs`` maps each output column to its header field and parser. A column is null for
    files that lack its field. If included, ``OTHER_FIELDS`` collects all remaining fields.
    """
    typed_specs = {
        name: spec for name, spec in column_specs.items() if name != OTHER_FIELDS
    }
    field_names = [field for field, _ in typed_specs.values()]
    values = [
        layout.mappings.value(
            parser(_get_field(index)), F.trim(_get_field(index, "units"))
        ).alias(name)
        for index, (name, (_, parser)) in enumerate(
            typed_specs.items(), start=len(layout.key)
        )
    ]
    if OTHER_FIELDS in column_specs:
        known_fields = [layout.station_field, layout.time_field, *field_names]
        cells = F.zip_with(
            "header",
            "fields",
            lambda name, value: F.struct(
                name.alias("name"), field_value(value).alias("value")
            ),
        )
        values.append(
            F.filter(cells, lambda cell: ~cell["name"].isin(known_fields)).alias(
                OTHER_FIELDS
            )
        )
    return parse_valid_lines(files, layout, field_names).select(
        *layout.key, *values, *LINE_ORDER
    )


def _get_field(index: int, array_col: str = "fields") -> Column:
    return F.expr(f"get({array_col}, get(places, {index}))")


def select_header_names(
    files: DataFrame, layout: Layout, truncated_files: DataFrame | None = None
) -> tuple[list[str], dict[str, str]]:
    """Return the header names for a table's schema, and the ``OTHER_FIELDS`` column if needed.

    Above ``MAX_COLUMNS``, names found only in files with no valid lines are dropped first, followed
    by the least common names.

    :param truncated_files: The result of :func:`truncate_after_header`, if already available.
    """

    def get_most_common_names(headers: DataFrame) -> list[str]:
        names = headers.filter(layout.fits(F.col("header"))).select(
            F.explode("header").alias("name")
        )
        counts = names.filter(F.col("name") != "").groupBy("name").count()
        return [
            row.name
            for row in counts.orderBy(F.desc("count"), "name").take(MAX_COLUMNS + 1)
        ]

    headers = with_headers(files if truncated_files is None else truncated_files)
    headers = with_columns_evaluated_once(
        headers.select(F.col("header").alias("written")),
        header=F.transform("written", layout.mappings.name),
    )
    if len(names := get_most_common_names(headers)) > MAX_COLUMNS:
        names = get_most_common_names(
            parse_valid_lines(files, layout).select("file_name", "header").distinct()
        )
    return sorted(names[:MAX_COLUMNS]), (
        {OTHER_FIELDS: ""} if len(names) > MAX_COLUMNS else {}
    )


def resolve_name_collisions(
    proposed: Mapping[str, str], reserved: Collection[str]
) -> dict[str, str]:
    """Map unique column names to header fields, given a proposed name for each field.

    Spark column names are case-insensitive, so ``_`` is appended until a name is unique ignoring case.
    """
    used_names = {name.lower() for name in reserved}
    column_to_field = {}
    for field, name in proposed.items():
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_to_field[name] = field
    return column_to_field
