"""A small synthetic dataset of edge cases. All corrupted text in it was written for the tests.

It covers DST transitions at midnight, fractional seconds, dates before 1970, co-located stations,
stations at a pole and across the antimeridian, a hot key with a third of all readings, a daily
record with hundreds of duplicates, and a variety of malformed raw files.
"""

from __future__ import annotations

import datetime
import math
import random
from pathlib import Path

from tests.support import at, day, make_date_range, write_dataset

NAN = math.nan

# Sub-daily station ID -> (time zone, latitude, longitude, minutes between readings).
SUBDAILY_STATIONS = {
    "TOWER": ("America/Los_Angeles", 40.0, -105.0, 0.7),
    "CUBA": ("America/Havana", 40.005, -105.0, 180),
    "HOWE": ("Australia/Lord_Howe", -17.0, 179.999, 360),
    "NEPAL": ("Asia/Kathmandu", 40.1, -105.1, 300),
    "lower": ("Europe/Berlin", 40.012, -105.0, 600),
    "ÅRE": ("UTC", 89.999, 10.0, 840),
    "OFFSET": ("+02:00", -17.01, -179.99, 1440),
    "NO ZONE": (None, None, 3.0, 1440),
    "": ("Pacific/Kiritimati", NAN, 3.0, 2000),
}

# Daily station ID -> (latitude, longitude, start date, number of days).
DAILY = {
    "XA01": (40.0, -105.001, "2024-09-01", 130),
    "XA02": (40.1, -105.1, "2024-09-15", 120),
    "XA03": (40.1, -105.1, "2024-10-01", 100),
    "XA04": (40.1, -105.1, "2024-08-01", 150),
    "XA05": (40.2, -105.0, "2024-10-01", 100),
    "XA06": (40.3, -105.2, "2024-10-01", 100),
    "XA07": (40.02, -105.0, "2024-10-01", 100),
    "XB01": (-17.0, -179.999, "1967-01-01", 1900),
    "XB02": (-17.1, 179.9, "1968-01-01", 1200),
    "xb03": (89.999, -170.0, "2024-12-20", 20),
    "": (None, None, "2024-02-20", 20),
}

CROSSWALK = [
    ("TOWER", "XA01"),
    ("CUBA", "XA01"),
    ("CUBA", "XA01"),
    ("CUBA", None),
    ("NEPAL", "XA02"),
    ("HOWE", "XB01"),
    ("HOWE", "XB02"),
    ("NO ZONE", "XA05"),
    ("DAILY", "XA01"),
    ("OLD", "XB02"),
    ("lower", "xa03"),
    ("STRAY", "XA04 "),
    ("A:B", "NOWHERE"),
    ("ÅRE", None),
    (None, "XA06"),
    (None, None),
]

REQUESTS = [
    (["tower", "Cuba", "TOWER", None], ["2024-11-03"], "America/Los_Angeles"),
    (
        ["cuba", "howe", "unlisted"],
        [" 2024/11/4 ", "20241102", "2024-11-3"],
        "America/Havana",
    ),
    (
        ["nepal", "åre", "lower", " cuba", ""],
        ["2024-12-31", "2024-12-25"],
        "Asia/Kathmandu",
    ),
    (["howe", "offset", "no zone", "daily", "old"], ["1969-12-25", "2030-01-01"], None),
    (["cuba"], ["2024-03-10"], "America/Havana"),
    (["tower"], ["2024-11-02"], "Pacific/Kiritimati"),
    (["cuba"], ["2024-11-05"], "+02:00"),
    (["cuba"], ["2024-11-05"], "PST"),
    (["cuba"], ["2024-11-05"], "utc"),
    (["cuba"], ["2024-11-05"], ""),
    (["cuba"], ["2024-11-05", "2023-02-29"], "UTC"),
    (["cuba"], ["2024-11/05"], "UTC"),
    (["cuba"], ["2024-11-05T00"], "Nowhere/Town"),
    (["cuba"], ["2024-11-05", None], "UTC"),
    (["cuba"], [], "UTC"),
    (None, None, None),
    ([None], ["2024-11-05"], "UTC"),
    ([], ["2024-11-05"], "UTC"),
]

SYNOPTIC_FILES = {
    "CUBA.csv": (
        '\ufeff# STATION:  CUBA \r\n# STATION NAME: Cabo: Sur, "Faro"\r\n\r\n# LATITUDE: M\r\n'
        "# LONGITUDE: -105\r\n# ELEVATION [ft]:\r\n# LOCAL_TIMEZONE: America/Havana\r\n"
        'air_temp, "Station_ID" ,Date_Time,precip_increment,air_temp,wind.gust\r\n'
        "1,CUBA,2024-11-03T00:00:00Z,1,1,1\r\n"
        '"  21.5", CUBA ,2024-11-03T00:30:00-04:00,T,99,4\r\n'
        "22.5,CUBA,2024-11-03T00:30:00-0500,0.4,99,\r\n"
        "23.5,CUBA,2024-11-03T05:30:00Z,1e3,99,NaN\r\n"
        "   \r\n# a remark\r\n"
        "+3,cuba,2024-10-20T03:00:00Z,.5,99,5.\r\n"
        "7,CUBA,2024-10-20T03:00:00Z,0,99,1\r\n"
        "1,CUBA,2024-11-03T24:00:00Z,0,99,1\r\n"
        "1,CUBA,2024-11-03T23:59:60Z,0,99,1\r\n"
        "1,CUBA,2024-11-31T01:00:00Z,0,99,1\r\n"
        "1,CUBA,2024-11-03T01:00:00,0,99,1\r\n"
        '1,"",2024-11-03T01:00:00Z,0,99,1\r\n'
        '1,"CUBA,2024-11-03T01:00:00Z,0,99,1\r\n'
        "1,CUBA,2024-11-03T01:00:00Z,0,99,1,\r\n"
        '2,CUBA,2024-11-04T01:00:00+05:45,0,99,"1'
    ),
    "CUBA (1) [50%] #2.csv": (
        "# STATION: CUBA\n# LOCAL_TIMEZONE: Asia/Tokyo\nStation_ID,Date_Time,air_temp,Air_Temp\n"
        "\n,,Celsius,Celsius\nCUBA,2024-11-03T05:30:00Z,-0.0,1\nNEW,1969-12-31T23:59:59Z,5,1\n"
    ),
    "_HOWE.csv": (
        "# STATION: HOWE\n# STATION NAME: Île Ω\n# LOCAL_TIMEZONE: Mars/Base\n"
        "Station_ID,Date_Time,wind_speed\n,,m/s\nHOWE,2024-10-06T02:30:00+11:00,3\n"
    ),
    "bare 10:30.csv": "Station_ID,Date_Time\nunits\nNEPAL,2025-01-01T00:00:00Z\n",
    "clash.csv": (
        "Station_ID,Date_Time,local_timezone,obs_date,,gust `max` (m/s)\nunits\n"
        "CUBA,2024-12-01T00:00:00Z,UTC,1,2,3\n"
    ),
    "quiet.csv": "# STATION: QUIET\n# STATE: ZZ",
    "error.csv": "<html>\n<head></head>\n<body>Service unavailable, try later</body>\n</html>\n",
    "empty.csv": "",
    "empty too.csv": "",
}

_DAILY_HEADER = "STATION,DATE,LATITUDE,LONGITUDE,ELEVATION,NAME"

GHCND_FILES = {
    "XA01.csv": (
        f"{_DAILY_HEADER},TMAX,TMAX_ATTRIBUTES,PRCP,WT01,SNOW,TMAX\n"
        'XA01,2024-11-03,40,-105.001,-9999,"THE ""OLD"" MILL, ZZ","  154",",I,7,0700",-9999,1,3,1\n'
        'XA01,2024-11-03,40.0,-105.0010,,"THE ""OLD"" MILL, ZZ",155," T , ",12,,M,1\n'
        "XA01,2024-11-04,40.5,-105.001,1600,MOVED,-5,,-9999.0,,0,1\n"
        "XA01,2024-11-5,40.5,-105.001,1600,MOVED,1,,1,,0,1\n"
        "XA01,2023-02-29,40.5,-105.001,1600,MOVED,1,,1,,0,1\n"
        " ,2024-11-06,40.5,-105.001,1600,MOVED,1,,1,,0,1\n"
        'XA01,2024-11-07,40.5,-105.001,1600,"MOV'
    ),
    "XA01 (2).csv": '"TMIN","DATE","STATION"\r\n"-12","2024-11-04","XA01"\r\n7,1969-07-20,XB02\r\n',
    ".XA02.csv": f"{_DAILY_HEADER},SNWD\nXA02,2024-11-03,1,2,3,,40\nXA02,2024-11-03,1,2,3,,40\n",
    "clash.csv": "STATION,DATE,precip,SUN.h,`A` (b)\nXA05,2024-11-03,1,2,3\n",
    "XA05.csv": f"{_DAILY_HEADER}\n",
    "XA06.csv": "",
    "XB01.csv": "ID,DATE,TMAX\nXB01,2024-11-03,1\n",
}


def write(folder: Path) -> Path:
    """Write the dataset into ``folder``."""
    rng = random.Random(7)
    return write_dataset(
        folder,
        synoptic_weather=_add_duplicates_and_corrections(
            rng, _generate_readings(rng), "air_temp", "precip_increment"
        ),
        ghcnd_weather=_add_duplicates_and_corrections(
            rng, _generate_daily_records(rng), "tmax", "precip"
        ),
        synoptic_meta=_build_synoptic_stations(),
        ghcnd_meta=_build_ghcnd_stations(),
        crosswalk=[
            {"station_id": station_id, "ghcn_id": ghcn_id}
            for station_id, ghcn_id in CROSSWALK
        ],
        synoptic_files=_files(SYNOPTIC_FILES),
        ghcnd_files=_files(GHCND_FILES),
        fetch_requests=[
            {
                "request_id": request_id,
                "station_ids": station_ids,
                "date_range": dates,
                "tzone_out": timezone,
                "requested_at": at("2024-11-03T15:00", days=30 * request_id),
            }
            for request_id, (station_ids, dates, timezone) in enumerate(REQUESTS)
        ],
    )


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for station_id, interval_minutes in (
        {k: v[-1] for k, v in SUBDAILY_STATIONS.items()} | {"UNLISTED": 720}
    ).items():
        timestamp = at("2024-10-20")
        end = at("2025-01-03" if interval_minutes < 600 else "2024-12-27")
        if station_id == "TOWER":
            timestamp = at("2024-11-03T01:00:00.25")
            end = at("2024-11-03T23:00")
        while timestamp < end:
            is_stuck = at("2024-11-03T05:00") <= timestamp <= at("2024-11-03T21:00")
            air_temp = rng.choices(
                [round(rng.uniform(5, 9), 1), 30.0, -99.9], [40, 1, 1]
            )[0]
            row = {
                "air_temp": 7.7 if is_stuck else air_temp,
                "precip_increment": rng.choices(
                    [0.0, 0.1, 0.2, 12.5, -0.3], [20, 4, 4, 2, 1]
                )[0],
                "relative_humidity": rng.choices([55.0, 100.0, 104.0], [30, 5, 1])[0],
                "wind_speed": rng.choice([0.0, 2.5, 7.0]),
                "wind_direction": rng.choice([None, 10.0, 350.0, 180.0]),
            }
            if rng.random() < 0.2:
                row[rng.choice(list(row))] = rng.choice([None, NAN])
            delay = datetime.timedelta(
                seconds=rng.choice([-5, 60, 60, 7200, 7200.000001, 6e6])
            )
            row |= {
                "station_id": station_id,
                "date_time": timestamp,
                "received_at": timestamp + delay,
            }
            rows.append(row)
            timestamp += datetime.timedelta(
                minutes=interval_minutes * rng.choices([1, 2, 5], [30, 1, 1])[0]
            )
    return rows


def _generate_daily_records(rng: random.Random) -> list[dict]:
    rows = []
    for ghcn_id, (_, _, start_date, num_days) in DAILY.items():
        for date in make_date_range(start_date, num_days):
            if rng.random() < 0.02 or (ghcn_id, date.month) == ("XA04", 11):
                continue
            seasonal_temp = 10 * math.sin(date.toordinal() / 58.13) + 5 * math.sin(
                date.toordinal() / 2
            )
            tmax_sample = rng.choices(
                [round(18 + seasonal_temp + rng.gauss(0, 1), 1), 55.0, 70.0],
                [300, 1, 1],
            )
            row = {
                "tmin": rng.choices([round(seasonal_temp, 1), 40.0], [100, 1])[0],
                "tmax": tmax_sample[0],
                "precip": rng.choices([0.0, 0.9, 1.0, 14.2, -1.0], [20, 3, 5, 5, 0.2])[
                    0
                ],
                "snow": rng.choice([None, 0.0, 20.0]),
            }
            if rng.random() < 0.05:
                row[rng.choice(list(row))] = rng.choice([None, NAN])
            received_at = at("2024-12-25", days=rng.choice([0, 0, 0, 7, 9]))
            rows.append(
                row | {"ghcn_id": ghcn_id, "obs_date": date, "received_at": received_at}
            )
    for ghcn_id, start_date in (
        ("XC01", "2001-01-01"),
        ("XC01", "2001-04-01"),
        ("XC02", "2001-01-01"),
    ):
        signed_zero = -0.0 if ghcn_id == "XC02" else 0.0
        rows += [
            {
                "ghcn_id": ghcn_id,
                "obs_date": date,
                "tmin": signed_zero,
                "tmax": float(date.day),
            }
            for date in make_date_range(start_date, 22)
        ]
    return (
        rows + [{"ghcn_id": "XB01", "obs_date": day("1973-01-01"), "tmax": 3.0}] * 500
    )


def _add_duplicates_and_corrections(
    rng: random.Random, rows: list[dict], *measures: str
) -> list[dict]:
    """Return the rows in random order, with exact duplicates and later corrections added."""
    versions = list(rows)
    for row in rng.sample(
        [row for row in rows if "received_at" in row], len(rows) // 12
    ):
        for _ in range(rng.choice([1, 1, 3])):
            corrected_at = row["received_at"] + datetime.timedelta(
                hours=rng.choice([1, 9, 400])
            )
            correction = {rng.choice(measures): rng.choice([None, 0.0, 7.7, 25.0])}
            row = (
                row
                | {"received_at": corrected_at}
                | rng.choice([correction, correction, {}])
            )
            versions += [row] * rng.choice([1, 2])
    rng.shuffle(versions)
    return versions


def _build_synoptic_stations() -> list[dict]:
    rows = [
        {
            "station_id": station_id,
            "station_name": f"{station_id.title()} Field",
            "latitude": latitude,
            "longitude": longitude,
            "elevation_ft": None if timezone is None else 100.0,
            "state_code": {"T": "ZZ", "C": "ZZ", "H": "ZZ", "N": "ZZ", "l": "zz"}.get(
                station_id[:1]
            ),
            "local_timezone": timezone,
        }
        for station_id, (timezone, latitude, longitude, _) in SUBDAILY_STATIONS.items()
    ]
    overrides = [
        {},
        {},
        {"station_name": None},
        {"local_timezone": "UTC", "latitude": 1.0},
        {},
    ]
    earlier_versions = [
        rows[1] | override | {"received_at": at("2024-09-01", hours=4 * i)}
        for i, override in enumerate(overrides * 25)
    ]
    return (
        rows
        + earlier_versions
        + earlier_versions[:2]
        + [{"station_id": "SILENT", "local_timezone": "UTC"}]
    )


def _build_ghcnd_stations() -> list[dict]:
    rows = [
        {
            "ghcn_id": ghcn_id,
            "latitude": latitude,
            "longitude": longitude,
            "elevation": None if ghcn_id == "XA03" else 10.0 * num_days,
            "ghcn_name": f"SITE {ghcn_id}",
        }
        for ghcn_id, (latitude, longitude, _, num_days) in DAILY.items()
    ]
    return (
        rows
        + rows[:2]
        + [rows[0] | {"latitude": -3.0, "received_at": at("2024-01-01")}]
    )


def _files(file_texts: dict[str, str]) -> list[dict]:
    """Build file records with pairwise tied arrival times, plus copies with valid and ignored names."""
    copy_names = ["a copy.csv", "b.CSV", "c.csv.bak", "old/d.csv", "year=1/e.csv"]
    file_texts = file_texts | dict.fromkeys(copy_names, next(iter(file_texts.values())))
    arrival_times = (
        at("2025-01-02", microseconds=-(i // 2)) for i in range(len(file_texts))
    )
    return [
        {"file_name": name, "file_text": text, "received_at": received_at}
        for (name, text), received_at in zip(file_texts.items(), arrival_times)
    ]
