"""Tests for in-place store updates."""

import pytest
from stationlake.plans import loading
from tests.support import (
    at,
    day,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_refresh_handles_extreme_utc_offsets_nulls_and_duplicates(
    session, request, tmp_path
):
    old_ts = at("2024-12-01")
    new_ts = at("2025-02-01")
    readings = [
        ("EAST", at("2024-08-01T11:00"), 10.0, old_ts),
        ("WEST", at("2024-08-01T10:00"), 20.0, old_ts),
        ("WEST", at("2024-08-01T10:00"), 21.0, new_ts),
        ("WEST", at("2024-08-01T10:00"), 21.0, new_ts),
        ("WEST", None, 30.0, new_ts),
        ("MUTE", None, 30.0, new_ts),
        (None, at("2024-08-01"), 30.0, new_ts),
    ]
    timezones = {
        "EAST": "Pacific/Kiritimati",
        "WEST": "Pacific/Pago_Pago",
        "MUTE": "UTC",
        None: "UTC",
    }
    columns = ("station_id", "date_time", "precip_increment", "received_at")
    data_dir = write_dataset(
        tmp_path,
        synoptic_weather=[dict(zip(columns, reading)) for reading in readings],
        synoptic_meta=[
            {"station_id": station, "local_timezone": timezones[station]}
            for station in timezones
        ],
        ghcnd_weather=[
            {"ghcn_id": "XA0001", "obs_date": date, "tmax": 5.0, "received_at": new_ts}
            for date in (day("1950-01-01"), day("2024-08-02"), None)
        ],
        crosswalk=[
            {"station_id": station, "ghcn_id": "XA0001"}
            for station in ("EAST", "EAST", None)
        ],
    )
    changes_df = loading.refresh_unified_daily(
        request.getfixturevalue(session), data_dir
    )
    assert collect_sorted_tuples(changes_df.drop("tmin", "old_tmin", "old_tmax")) == [
        ("EAST", day("1950-01-01"), "inserted", 5, None, None),
        ("EAST", day("2024-08-02"), "updated", 5, 10, 10),
        ("WEST", day("2024-07-31"), "updated", None, 21, 20),
    ]
