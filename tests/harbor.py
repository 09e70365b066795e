"""Raw files for a synthetic station network, small enough to verify results by hand.

The stations cover every combination of feeds: DOCK is in both, MESA and HILL are sub-daily only
(HILL has no crosswalk entry), FARM is daily only, and VOID is in neither. The daily station XA0004
has no crosswalk entry.
"""

from pathlib import Path

from tests.support import day, write_raw_file

CROSSWALK = [
    ("DOCK", "XA0001"),
    ("MESA", "XA0002"),
    ("FARM", "XA0003"),
    ("VOID", "XA0005"),
]


def build_preamble(
    station_id: str, name: str, latitude: float, longitude: float
) -> str:
    return (
        f"# STATION: {station_id}\n# STATION NAME: {name}\n# LATITUDE: {latitude}\n"
        f"# LONGITUDE: {longitude}\n# ELEVATION [ft]: 13.0\n# STATE: CA\n"
        "# LOCAL_TIMEZONE: America/Los_Angeles\n"
    )


SYNOPTIC_FILES = {
    "DOCK.csv": build_preamble("DOCK", "Harbor Field", 32.73, -117.18)
    + """Station_ID,Date_Time,air_temp,precip_increment
,,Celsius,Millimeters
DOCK,2024-08-01T06:59:00Z,18.0,0.0
DOCK,2024-08-01T00:00:00-07:00,19.0,0.1
DOCK,2024-08-01T21:00:00Z,26.0,0.2
DOCK,2024-08-02T07:00:00Z,20.0,
DOCK,2024-08-02T07:01:00Z,21.0,
DOCK,yesterday,22.0,
""",
    "MESA.csv": build_preamble("MESA", "Mesa Field", 32.81, -117.14)
    + """Station_ID,Date_Time,precip_increment,air_temp,pressure
,,Millimeters,Celsius,hPa
MESA,2024-08-01T20:00:00Z,0.0,29.0,1013.2
""",
    "HILL.csv": build_preamble("HILL", "Hillside, North", 32.9, -117.0)
    + """Station_ID,Date_Time,air_temp
,,Celsius
HILL,2024-08-01T19:00:00Z,31.0
HILL,2025-01-01T07:30:00Z,9.0
""",
}

GHCND_FILES = {
    "XA0001.csv": """STATION,DATE,LATITUDE,LONGITUDE,ELEVATION,NAME,PRCP,SNOW,TMAX,TMIN
XA0001,2024-08-01,32.74,-117.19,4.6,"HARBOR, CA XA",5,0,"  250",-9999
XA0001,2024-08-03,32.74,-117.19,4.6,"HARBOR, CA XA",0,0,240,180
""",
    "XA0003.csv": """STATION,DATE,LATITUDE,LONGITUDE,ELEVATION,NAME,TMIN,TMAX,SNOW,SNWD
XA0003,2024-08-01,32.87,-117.13,145.0,"INLAND, CA XA",170,300,0,25
""",
    "XA0004.csv": """STATION,DATE,LATITUDE,LONGITUDE,ELEVATION,NAME,PRCP
XA0004,2024-08-01,33.0,-116.0,900.0,"RIDGE, CA XA",12
""",
}

# station_id, obs_date, tmin, tmax, precip, snow, snwd
UNIFIED_DAYS = [
    ("DOCK", day("2024-07-31"), 18.0, 18.0, 0.0, None, None),
    ("DOCK", day("2024-08-01"), 19.0, 25.0, 0.5, None, None),
    ("DOCK", day("2024-08-02"), 20.0, 21.0, None, None, None),
    ("DOCK", day("2024-08-03"), 18.0, 24.0, 0.0, None, None),
    ("FARM", day("2024-08-01"), 17.0, 30.0, None, 0.0, 25.0),
    ("HILL", day("2024-08-01"), 31.0, 31.0, None, None, None),
    ("HILL", day("2024-12-31"), 9.0, 9.0, None, None, None),
    ("MESA", day("2024-08-01"), 29.0, 29.0, 0.0, None, None),
]


def write_raw(root: Path) -> Path:
    """Write the raw files for both feeds under ``root``."""
    for feed, files in (("synoptic", SYNOPTIC_FILES), ("ghcnd", GHCND_FILES)):
        for name, text in files.items():
            write_raw_file(root / "raw" / feed, name, text)
    return root
