"""Lookups by station and date range, for a single request or a table of requests.

Unless ``strict_end`` is set, a range runs *through* the start of the day after its latest date:
a sub-daily lookup includes the closing midnight, and a daily lookup the whole following day.

Batch lookups use a binned range join to avoid comparing each request with all of a station's rows.
Each requested period is exploded into calendar bins and joined to observations on station and bin.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.times import (
    MICROS_PER_DAY,
    is_zone,
    local_date,
    time_bucket,
    utc_date,
    to_local_timestamp,
)
from stationlake.operators.columns import (
    column,
    with_columns_evaluated_once,
    get_other_columns,
    union_by_name,
)
from stationlake.operators.daily import unify_daily
from stationlake.operators.dates import DateRange, pad_date_ranges, within
from stationlake.operators.joins import (
    LOW_SALT_COUNT,
    HIGH_SALT_COUNT,
    skew_join,
    explode_range,
    can_broadcast,
    lookup_join,
    prefilter,
)
from stationlake.operators.nesting import nest
from stationlake.operators.requests import (
    DEFAULT_ZONE,
    normalize_station_ids,
    get_requested_station_ids,
    get_requested_periods,
    resolve,
)
from stationlake.operators.skew import find_hot_keys, split_by_key_values
from stationlake.operators.stations import get_common_zones
from stationlake.operators.timeline import compute_time_boundaries, with_running_totals
from stationlake.operators.versions import get_latest_versions, get_version_order
from stationlake.schemas import (
    DAY_KEY,
    LINE_ORDER,
    LINK_ATTRIBUTES,
    PROVENANCE,
    READING_KEY,
    STATION_DAY_KEY,
    SYNOPTIC_ATTRIBUTES,
)
from stationlake.session import materialize, run_concurrently

ANSWER_KEY = ("request_id", "station_id")

# Dates outside this range are clamped to the first or last bin, keeping open-ended requests cheap.
_BINNED_DATES = (datetime.date(1850, 1, 1), datetime.date(2100, 1, 1))
_DAYS_PER_BIN = 64

Dates = Iterable[datetime.date | str]


@dataclass(frozen=True)
class Request:
    """A validated request. Its filters use literals, so they push down to the Parquet scan."""

    station_ids: Sequence[str]
    zone_name: str
    min_date: datetime.date
    max_date: datetime.date
    start_micros: int
    end_micros: int
    strict_end: bool = False

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        station_ids: Iterable[str] | str,
        date_range: Dates | datetime.date | str,
        zone: str | None = None,
        strict_end: bool = False,
    ) -> Request:
        """Validate a request using the request table rules. Defaults to the session time zone."""
        ids = [station_ids] if isinstance(station_ids, str) else list(station_ids)
        dates = (
            [date_range]
            if isinstance(date_range, str | datetime.date)
            else list(date_range)
        )
        date_strings = [
            f"{day:%Y-%m-%d}" if isinstance(day, datetime.date) else day
            for day in dates
        ]
        zone = zone or spark.conf.get("spark.sql.session.timeZone")
        request_df = spark.range(1, numPartitions=1).select(
            F.lit(ids).cast("array<string>").alias("station_ids"),
            F.lit(date_strings).cast("array<string>").alias("date_range"),
            F.lit(zone).alias("tzone_out"),
        )
        bounds = (
            "min_date",
            "max_date",
            F.unix_micros("start_time"),
            F.unix_micros("end_time"),
        )
        parsed_df = resolve(request_df).select(
            "status", "station_ids", "zone_name", *bounds
        )
        status, *field_values = parsed_df.first()
        if status not in ("ok", "no_stations"):
            raise ValueError(
                f"Invalid request ({status}): dates {date_strings}, zone {zone!r}."
            )
        return cls(*field_values, strict_end)

    @property
    def years(self) -> tuple[int, int] | None:
        """The first and last storage year that can contain requested rows, in any time zone."""
        if not self.station_ids:
            return None
        starts_on_jan_1 = (self.min_date.month, self.min_date.day) == (1, 1)
        return self.min_date.year - starts_on_jan_1, self.max_date.year

    def select_readings(self, readings: DataFrame) -> DataFrame:
        """Filter readings to the requested stations and timestamp range."""
        start, end = (
            F.timestamp_micros(F.lit(micros))
            for micros in (self.start_micros, self.end_micros)
        )
        return self._select(readings, F.col("date_time"), start, end)

    def select_days(self, days: DataFrame) -> DataFrame:
        """Filter daily records to the requested stations and date range."""
        return self._select(
            days, F.col("obs_date"), F.lit(self.min_date), F.lit(self.max_date)
        )

    def _select(
        self, df: DataFrame, time_col: Column, start: Column, end: Column
    ) -> DataFrame:
        in_range = (time_col >= start) & (
            (time_col < end) if self.strict_end else (time_col <= end)
        )
        return df.filter(F.col("station_id").isin(list(self.station_ids)) & in_range)


def attach_stations(df: DataFrame, stations: DataFrame, salt_col: str) -> DataFrame:
    """Left join station attributes, repeating each row per distinct attribute tuple."""
    return lookup_join(
        df, _select_station_attributes(stations), ["station_id"], [salt_col], "left"
    )


def _select_station_attributes(stations: DataFrame) -> DataFrame:
    station_cols = ("station_id", *SYNOPTIC_ATTRIBUTES, *LINK_ATTRIBUTES)
    return stations.select(
        *(name for name in station_cols if name in stations.columns)
    ).distinct()


def sort_newest_first(df: DataFrame, time_col: Column | str) -> DataFrame:
    """Sort by time descending, then by station ID."""
    return df.orderBy(F.desc(time_col), "station_id")


def lookup_readings(
    request: Request, readings: DataFrame, stations: DataFrame, nested: bool = True
) -> DataFrame:
    """Run a sub-daily lookup, returning a row per station (``obs`` newest first) or flat rows."""
    matched_df = request.select_readings(readings)
    matched_df = matched_df.withColumn(
        "wall_clock", to_local_timestamp("date_time", F.lit(request.zone_name))
    )
    if not nested:
        flat_df = attach_stations(matched_df.drop(*PROVENANCE), stations, "date_time")
        return sort_newest_first(flat_df, "date_time")
    nested_df = _nest_readings(
        matched_df, ["station_id"], _get_measure_columns(readings), stations
    )
    return sort_newest_first(nested_df, F.col("obs")[0]["date_time"])


def lookup_days(
    request: Request, days: DataFrame, stations: DataFrame, nested: bool = True
) -> DataFrame:
    """Look up unified daily records, returning nested or flat rows like :func:`lookup_readings`."""
    matched_df = request.select_days(days)
    if not nested:
        return sort_newest_first(
            attach_stations(matched_df, stations, "obs_date"), "obs_date"
        )
    nested_df = _nest_days(
        matched_df, ["station_id"], get_other_columns(days, STATION_DAY_KEY), stations
    )
    return sort_newest_first(nested_df, F.col("obs")[0]["obs_date"])


def join_readings_to_periods(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each period to its station's readings from ``start_time`` to ``end_time`` inclusive."""
    return _PeriodBins(periods).pair(readings)


class _PeriodBins:
    """Periods exploded into UTC days, or into date bins if they are longer than one date bin."""

    def __init__(self, periods: DataFrame):
        start_date = utc_date("start_time")
        end_date = utc_date("end_time")
        is_long = F.datediff(end_date, start_date) > _DAYS_PER_BIN
        bin_ids = F.sequence(
            _time_bin(start_date, is_long), _time_bin(end_date, is_long), F.lit(2)
        )
        self.rows = materialize(
            periods.withColumn("time_bin", F.explode(bin_ids)), "periods"
        )
        self.stretches = _get_overall_date_range(self.rows, start_date, end_date)

    def pair(self, readings: DataFrame) -> DataFrame:
        """Join readings to their periods, prefiltering unrequested readings before any shuffle."""
        day = utc_date("date_time")
        bin_ids = F.array(_time_bin(day, F.lit(False)), _time_bin(day, F.lit(True)))
        binned_df = within(readings, "date_time", self.stretches).withColumn(
            "time_bin", F.explode(bin_ids)
        )
        join_keys = ["station_id", "time_bin"]
        if not can_broadcast(self.rows):
            binned_df = prefilter(binned_df, self.rows.select(join_keys))
        joined_df = skew_join(
            binned_df, self.rows, join_keys, ["date_time"], salts=HIGH_SALT_COUNT
        )
        return joined_df.filter("date_time BETWEEN start_time AND end_time")


def _time_bin(day: Column, is_long: Column) -> Column:
    """Return a bin ID: even for single days, odd for multi-day date bins."""
    return F.when(is_long, 2 * _date_bin(day) + 1).otherwise(2 * F.unix_date(day))


def _date_bin(day: Column | str) -> Column:
    min_date, max_date = map(F.lit, _BINNED_DATES)
    return F.floor(
        F.unix_date(F.least(F.greatest(day, min_date), max_date)) / _DAYS_PER_BIN
    )


def _get_overall_date_range(
    periods: DataFrame, start_col: Column | str, end_col: Column | str
) -> list[DateRange]:
    start, end = periods.agg(
        F.unix_date(F.min(start_col)), F.unix_date(F.max(end_col))
    ).first()
    return [] if start is None else [(start, end)]


def _with_reading_spans(periods: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each station's first and last reading time, used to clamp open-ended requests."""
    spans = readings.groupBy("station_id").agg(
        F.min("date_time").alias("first_time"), F.max("date_time").alias("last_time")
    )
    return lookup_join(
        periods, spans, ["station_id"], ["request_id"], "left", LOW_SALT_COUNT
    )


def _explode_day_bins(periods_with_spans: DataFrame) -> DataFrame:
    first_bin = time_bucket(F.greatest("start_time", "first_time"), MICROS_PER_DAY)
    last_bin = time_bucket(F.least("end_time", "last_time"), MICROS_PER_DAY)
    matched_df = periods_with_spans.filter("first_time IS NOT NULL")
    return matched_df.withColumn("day_bin", explode_range(first_bin, last_bin)).drop(
        "first_time", "last_time"
    )


def join_days_to_periods(days: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each period to its station's daily records from ``min_date`` through ``max_date``."""
    obs_bin, first_bin, last_bin = map(_date_bin, ("obs_date", "min_date", "max_date"))
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    period_bins = periods.withColumn(
        "date_bin", explode_range(first_bin, last_bin)
    ).hint("merge")
    joined_df = days.withColumn("date_bin", obs_bin).join(
        period_bins, ["station_id", "date_bin"]
    )
    return joined_df.filter(
        F.col("obs_date").between(F.col("min_date"), F.col("max_date"))
    )


def unify_requested(
    periods: DataFrame,
    reading_versions: DataFrame,
    stations: DataFrame,
    day_versions: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Join periods to unified daily records, unifying only the requested stations and date bins."""
    periods = materialize(periods, "periods")
    date_ranges = _get_overall_date_range(periods, "min_date", "max_date")
    # UTC offsets are under 24 hours, so one day of padding covers all readings on the local dates.
    bin_ids = explode_range(
        _date_bin(F.date_sub("min_date", 1)), _date_bin(F.date_add("max_date", 1))
    )
    requested_bins = periods.select("station_id", bin_ids.alias("date_bin")).distinct()
    requested_bins = materialize(
        requested_bins.join(links, "station_id", "left"), "wanted-bins"
    )

    def prefilter_to_bins(
        df: DataFrame, station_col: str, time_col: str, day: Column | str
    ) -> DataFrame:
        binned_df = within(df, time_col, pad_date_ranges(date_ranges, 1)).withColumn(
            "date_bin", _date_bin(day)
        )
        return prefilter(
            binned_df, requested_bins.select(station_col, "date_bin")
        ).drop("date_bin")

    days = unify_daily(
        prefilter_to_bins(reading_versions, *READING_KEY, utc_date("date_time")),
        prefilter(stations, requested_bins.select("station_id")),
        prefilter_to_bins(day_versions, *DAY_KEY, "obs_date"),
        requested_bins.select(links.columns).filter("ghcn_id IS NOT NULL").distinct(),
    )
    return join_days_to_periods(days, periods)


def join_readings_to_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each request to its matching readings and add their local time as ``wall_clock``."""
    matched_df, common_zones = run_concurrently(
        requests.sparkSession,
        lambda: join_readings_to_periods(readings, get_requested_periods(requests)),
        lambda: get_common_zones(requests, "tzone_out"),
    )
    return matched_df.withColumn(
        "wall_clock", to_local_timestamp("date_time", F.col("zone_name"), common_zones)
    )


def answer_subdaily(
    requests: DataFrame, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per request and station, with the stored readings nested newest first."""
    matched_df = join_readings_to_requests(requests, readings)
    return _nest_readings(
        matched_df, ANSWER_KEY, _get_measure_columns(readings), stations, requests
    )


def answer_daily(
    requests: DataFrame, days: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return one row per request and station, with unified daily records nested newest first."""
    matched_df = join_days_to_periods(
        days, get_requested_periods(requests, ignore_zone=True)
    )
    return nest_daily(
        requests, matched_df, get_other_columns(days, STATION_DAY_KEY), stations
    )


def nest_daily(
    requests: DataFrame,
    matched_df: DataFrame,
    element_cols: Sequence[str],
    stations: DataFrame,
) -> DataFrame:
    """Nest daily records that are already joined to request periods, newest first."""
    return _nest_days(matched_df, ANSWER_KEY, element_cols, stations, requests)


def answer_as_of(requests: DataFrame, reading_versions: DataFrame) -> DataFrame:
    """Return flat point-in-time results as of each request's ``requested_at``."""
    dedup_keys = (*ANSWER_KEY, "date_time")
    value_cols = ("wall_clock", *map(column, _get_measure_columns(reading_versions)))
    as_of_df = join_readings_to_requests(requests, reading_versions).filter(
        "received_at <= requested_at"
    )
    return get_latest_versions(
        as_of_df.select(*dedup_keys, *value_cols, "received_at"), dedup_keys
    ).drop("received_at")


def answer_in_station_time(
    requests: DataFrame, reading_versions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return current readings as flat rows, interpreting dates in each station's time zone.

    The end bound is exclusive and ``recency`` ranks readings newest first. Stations without a
    valid time zone default to UTC.
    """
    station_zone = F.when(is_zone(F.col("local_timezone")), F.col("local_timezone"))
    zones_df = stations.select(
        "station_id", "station_name", station_zone.alias("own_zone")
    )
    # UTC offsets are under 24 hours, so padding the UTC bounds by one day covers the local dates.
    periods = get_requested_periods(requests, ignore_zone=True).withColumns(
        {
            "start_time": F.timestamp_micros(
                F.unix_micros("start_time") - MICROS_PER_DAY
            ),
            "end_time": F.timestamp_micros(F.unix_micros("end_time") + MICROS_PER_DAY),
        }
    )
    periods = lookup_join(
        periods, zones_df, ["station_id"], ["request_id"], "left"
    ).withColumn("zone_name", F.coalesce("own_zone", F.lit(DEFAULT_ZONE)))
    local_time = to_local_timestamp(
        "date_time", F.col("zone_name"), get_common_zones(stations, "local_timezone")
    )
    day = F.col("wall_clock").cast("date")
    in_range = (day >= F.col("min_date")) & (day < F.col("max_date"))
    versions = prefilter(reading_versions, get_requested_station_ids(requests))
    return _rank_readings_by_recency(versions, periods, local_time, in_range).select(
        *ANSWER_KEY,
        "date_time",
        "recency",
        "station_name",
        "zone_name",
        "wall_clock",
        *map(column, _get_measure_columns(reading_versions)),
    )


def answer_in_pages(
    requests: DataFrame, reading_versions: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Return current readings nested newest first, in numbered pages of at most ``page_size``.

    Pagination bounds the size of each ``obs`` array regardless of how often a station reports.
    """
    versions = prefilter(reading_versions, get_requested_station_ids(requests))
    local_time = to_local_timestamp(
        "date_time", F.col("zone_name"), get_common_zones(requests, "tzone_out")
    )
    ranked_df = _rank_readings_by_recency(
        versions, get_requested_periods(requests), local_time, F.lit(True)
    )
    paged_df = ranked_df.withColumn("page", F.ceil(F.col("recency") / page_size))
    fields = ["date_time", "wall_clock", *_get_measure_columns(reading_versions)]
    return nest(paged_df, [*ANSWER_KEY, "page"], fields, ["date_time"], descending=True)


def _rank_readings_by_recency(
    versions: DataFrame, periods: DataFrame, local_time: Column, predicate: Column
) -> DataFrame:
    """Add ``wall_clock`` and ``recency`` to each period's current readings matching ``predicate``.

    Versions of non-skewed stations are deduplicated in the ranking window to avoid an extra
    shuffle. Versions of hot stations are deduplicated before the join replicates them per request.
    """
    period_bins = _PeriodBins(periods)
    versions = within(versions, "date_time", period_bins.stretches)
    hot_keys = find_hot_keys(versions, "station_id")
    regular_df, hot_df = split_by_key_values(versions, "station_id", hot_keys)

    def join_and_filter(readings: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(
            period_bins.pair(readings), wall_clock=local_time
        ).filter(predicate)

    order_cols = map(F.desc, ("date_time", *get_version_order(versions)))
    recency_window = Window.partitionBy(*ANSWER_KEY).orderBy(*order_cols)
    ranked_df = (
        join_and_filter(regular_df)
        .withColumn("newer_time", F.lag("date_time").over(recency_window))
        .filter("newer_time IS DISTINCT FROM date_time")
        .withColumn("recency", F.row_number().over(recency_window).cast("long"))
        .drop("newer_time")
    )
    if not hot_keys:
        return ranked_df
    ranked_hot_df = with_running_totals(
        join_and_filter(get_latest_versions(hot_df, READING_KEY)),
        ANSWER_KEY,
        "date_time",
        {"recency": F.lit(1)},
        compute_time_boundaries(hot_df, "date_time"),
        newest_first=True,
    )
    return union_by_name(ranked_df, ranked_hot_df)


def compute_request_coverage(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the days with readings per request and station, and assign a coverage status.

    Readings are aggregated once per station, time zone and day, even when requests overlap.
    """
    readings = prefilter(
        readings.select(*READING_KEY), get_requested_station_ids(requests)
    )
    periods = materialize(
        _with_reading_spans(get_requested_periods(requests), readings), "periods"
    )
    bin_keys = ["station_id", "zone_name", "day_bin"]
    period_bins = _explode_day_bins(periods)
    requested_bins = materialize(
        period_bins.select(*bin_keys).distinct(), "wanted-days"
    )
    binned_df = readings.withColumn("day_bin", time_bucket("date_time", MICROS_PER_DAY))
    reading_times = prefilter(binned_df, requested_bins.drop("zone_name")).distinct()
    obs_date = local_date(
        "date_time", F.col("zone_name"), get_common_zones(requested_bins, "zone_name")
    )
    daily_counts = (
        lookup_join(
            reading_times,
            requested_bins,
            ["station_id", "day_bin"],
            ["date_time"],
            salts=LOW_SALT_COUNT,
        )
        .groupBy(*bin_keys, obs_date.alias("obs_date"))
        .count()
    )
    coverage_df = (
        period_bins.join(daily_counts, bin_keys)
        .filter("obs_date >= min_date AND obs_date < max_date")
        .groupBy(*ANSWER_KEY)
        .agg(
            F.count_distinct("obs_date").alias("days_with_readings"),
            F.sum("count").alias("reading_count"),
        )
    )
    days_requested = F.datediff("max_date", "min_date").cast("long")
    status = (
        F.when(F.col("first_time").isNull(), "unknown_station")
        .when(F.col("days_with_readings") == 0, "empty")
        .when(F.col("days_with_readings") == days_requested, "complete")
        .otherwise("partial")
    )
    return (
        periods.join(coverage_df, list(ANSWER_KEY), "left")
        .fillna(0, ["days_with_readings", "reading_count"])
        .select(
            *ANSWER_KEY,
            days_requested.alias("days_requested"),
            "days_with_readings",
            "reading_count",
            status.alias("status"),
        )
    )


def _get_measure_columns(readings: DataFrame) -> list[str]:
    return get_other_columns(readings, (*READING_KEY, *PROVENANCE))


def _attach_station_attributes(
    nested_df: DataFrame, stations: DataFrame, requests: DataFrame | None
) -> DataFrame:
    """Add station attributes to nested results without reshuffling the arrays.

    Attributes too large to broadcast are first expanded to the grouping keys of the nested results.
    """
    attributes = _select_station_attributes(stations)
    if can_broadcast(attributes):
        return nested_df.join(F.broadcast(attributes), "station_id", "left")
    if requests is None:
        return nested_df.join(attributes, "station_id", "left")
    station_id = F.explode(normalize_station_ids(F.col("station_ids"))).alias(
        "station_id"
    )
    request_stations = requests.select("request_id", station_id).distinct()
    attributes_by_request = skew_join(
        request_stations, attributes, "station_id", ["request_id"]
    )
    return nested_df.join(attributes_by_request, list(ANSWER_KEY), "left")


def _nest_readings(
    matched_df: DataFrame,
    group_keys: Sequence[str],
    measure_cols: Sequence[str],
    stations: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    order_cols = [
        "date_time",
        *(name for name in LINE_ORDER if name in matched_df.columns),
    ]
    nested_df = nest(
        matched_df,
        group_keys,
        ["date_time", "wall_clock", *measure_cols],
        order_cols,
        descending=True,
    )
    return _attach_station_attributes(nested_df, stations, requests).select(
        *group_keys, *SYNOPTIC_ATTRIBUTES, "obs"
    )


def _nest_days(
    matched_df: DataFrame,
    group_keys: Sequence[str],
    element_cols: Sequence[str],
    stations: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    fields = ["obs_date", *element_cols]
    nested_df = nest(matched_df, group_keys, fields, ["obs_date"], descending=True)
    link_cols = [name for name in LINK_ATTRIBUTES if name in stations.columns]
    # Copy the link attributes into each daily struct only after the shuffle.
    obs = F.transform(
        "obs", lambda day: F.struct(*(day[f].alias(f) for f in fields), *link_cols)
    )
    enriched_df = _attach_station_attributes(nested_df, stations, requests)
    return enriched_df.select(*group_keys, *SYNOPTIC_ATTRIBUTES, obs.alias("obs"))
