"""Column groups and table schemas shared across the library.

There are two weather feeds. ``synoptic`` delivers sub-daily *readings* keyed by ``station_id``
and ``date_time``; ``ghcnd`` delivers quality-assured daily observations (*days*) keyed by
``ghcn_id`` and ``obs_date``.
Temperatures are in degrees Celsius, precipitation and snow in millimetres.
"""

READING_KEY = ("station_id", "date_time")
DAY_KEY = ("ghcn_id", "obs_date")
STATION_DAY_KEY = ("station_id", "obs_date")

READING_MEASURES = (
    "air_temp",
    "precip_increment",
    "relative_humidity",
    "wind_speed",
    "wind_direction",
)
CORE_ELEMENTS = ("tmin", "tmax", "precip")
DAILY_ELEMENTS = (*CORE_ELEMENTS, "snow")

SYNOPTIC_ATTRIBUTES = (
    "station_name",
    "latitude",
    "longitude",
    "elevation_ft",
    "state_code",
    "local_timezone",
)
GHCND_ATTRIBUTES = ("latitude", "longitude", "elevation", "ghcn_name")
LINK_ATTRIBUTES = ("ghcn_id", "elevation", "ghcn_name")

# Provenance columns of a loaded row, in the sort order used to determine its latest version.
FILE_ORDER = ("received_at", "file_name")
LINE_ORDER = (*FILE_ORDER, "line_number")

# Overflow column holding the names and values of fields beyond the column limit.
OTHER_FIELDS = "other_fields"

# Ingestion metadata columns, which are not part of the observation.
PROVENANCE = (*LINE_ORDER, "change_kind", OTHER_FIELDS)

RAW_FILES_SCHEMA = "file_name string, received_at timestamp, file_text string"

TABLE_SCHEMAS = {
    "synoptic_weather": (
        "station_id string, date_time timestamp, air_temp double, precip_increment double, "
        "relative_humidity double, wind_speed double, wind_direction double, received_at timestamp"
    ),
    "synoptic_meta": (
        "station_id string, station_name string, latitude double, longitude double, "
        "elevation_ft double, state_code string, local_timezone string, received_at timestamp"
    ),
    "ghcnd_weather": (
        "ghcn_id string, obs_date date, tmin double, tmax double, precip double, snow double, "
        "received_at timestamp"
    ),
    "ghcnd_meta": (
        "ghcn_id string, latitude double, longitude double, elevation double, ghcn_name string, "
        "received_at timestamp"
    ),
    "crosswalk": "station_id string, ghcn_id string",
    "synoptic_files": RAW_FILES_SCHEMA,
    "ghcnd_files": RAW_FILES_SCHEMA,
    "fetch_requests": (
        "request_id bigint, station_ids array<string>, date_range array<string>, "
        "tzone_out string, requested_at timestamp"
    ),
}
