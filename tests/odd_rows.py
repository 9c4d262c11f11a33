"""Small test datasets in which nearly every row is an edge case.

All names and records are synthetic, and the malformed ones are intentional.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.queries.datasets import SCHEMAS

NAN, INF = float("nan"), float("inf")
MAX_LENGTH_TEXT = "\U0001f3b5" * 256
OVERLONG_TEXT = "x" * 256 + " "
COMPOSED, DECOMPOSED = "Café", "Café"


def ms(moment: str) -> int:
    since_epoch = dt.datetime.fromisoformat(moment) - dt.datetime(1970, 1, 1)
    return since_epoch // dt.timedelta(milliseconds=1)


def make_event(
    event_time: str | None = "2024-12-30 10:00:00.796",
    came: str = "2024-12-30 11",
    **overrides,
) -> dict:
    """Build a play event for the default `song()` record, with optional field overrides."""
    return {
        "artist": "Mara",
        "song": "Tide",
        "length": Decimal("200.5"),
        "page": "NextSong",
        "userid": 1,
        "sessionid": 7,
        "firstname": "Ada",
        "gender": "F",
        "level": "free",
        "iteminsession": 0,
        "ts": ms(event_time) if event_time else None,
        "arrived_at": dt.datetime.fromisoformat(came),
        **overrides,
    }


def song(song_id: str | None = "S1", **overrides) -> dict:
    return {
        "song_id": song_id,
        "title": "Tide",
        "artist_id": "A1",
        "artist_name": "Mara",
        "duration": Decimal("200.6"),
        "year": 0,
        **overrides,
    }


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


ECHO_TRACK = {"song": "Echo", "artist": "Juno", "length": Decimal("100")}

EVENTS = [
    make_event(),
    make_event(),
    make_event(came="2025-01-09 03"),
    make_event(level="paid"),
    make_event(level=None, userid=2, gender=None),
    make_event("2024-12-30 10:00:00.999", userid=3, length=Decimal("200.49")),
    make_event("2024-12-30 10:30:00.796", **ECHO_TRACK),
    make_event("2024-12-30 11:00:00.797", level="paid", **ECHO_TRACK),
    make_event("2024-12-31 23:40", "2024-12-31 23:59:59.5", userid=2),
    make_event("2025-01-01 00:30", "2024-11-05 00", userid=2, level="paid"),
    make_event("2025-01-01 00:00", "2025-01-01 00", userid=2, **ECHO_TRACK),
    make_event("2024-03-10 02:30", "2024-03-10 02", userid=2**40, sessionid=-5),
    make_event("1970-01-01 00:00:00.001", "2025-01-20 00", userid=4),
    make_event("9999-12-31 23:59:59.999", userid=4, level="paid"),
    make_event(
        "2025-01-05 00:00", "2025-01-05 01", song=" tide ", length=Decimal("202.6")
    ),
    make_event(
        "2025-01-06 00:00", "2025-01-06 01:00:00.001", length=Decimal("202.60001")
    ),
    make_event(
        "2025-01-26 12:00", "2025-01-26 13", song=DECOMPOSED, length=Decimal("51")
    ),
    make_event(
        "2025-01-27 12:00", "2025-01-27 13", userid=5, song="Late", length=Decimal("60")
    ),
    make_event(
        "2024-12-26 12:00",
        "2024-12-25 00",
        userid=5,
        song="Late",
        length=Decimal("60.4"),
    ),
    make_event("2024-12-26 12:01", userid=5, song="Nameless", length=Decimal("70")),
    make_event("2024-12-26 12:02", userid=5, song="Long id", length=Decimal("80")),
    make_event("2024-12-26 12:03", userid=5, song=OVERLONG_TEXT, length=Decimal("90")),
    make_event("2024-12-26 12:04", userid=5, artist="Nobody"),
    make_event(
        "2024-12-27 09:00", userid=6, useragent=MAX_LENGTH_TEXT, lastname=OVERLONG_TEXT
    ),
    make_event(
        "2024-12-28 09:00", "2025-01-02 00", userid=6, location=OVERLONG_TEXT, gender=""
    ),
    make_event(None),
    make_event(userid=None),
    make_event(sessionid=None),
    make_event(song=None),
    make_event(length=None, artist=None),
    make_event(page="nextsong", iteminsession=None),
    make_event("2024-12-30 12:00", "2024-12-30 13", page="Home"),
    make_event("2024-12-30 12:00", "2024-12-30 13", page=None, iteminsession=1),
    {"arrived_at": dt.datetime(2025, 1, 15)},
]

SONGS = [
    song(artist_latitude=Decimal("-72.5"), artist_location=""),
    song(year=1999, duration=Decimal("300"), title="Aardvark"),
    song(
        "S2", title="Echo", artist_id="A2", artist_name="Juno", duration=Decimal("99.6")
    ),
    song(
        "S2", title="Echo", artist_id="A2", artist_name="Juno", duration=Decimal("99.6")
    ),
    song(
        "S3",
        title="Echo",
        artist_id="A3",
        artist_name="Juno",
        duration=Decimal("100.4"),
    ),
    song(
        None, title="Echo", artist_id="A2", artist_name="Juno", duration=Decimal("100")
    ),
    song("S5", title=COMPOSED, duration=Decimal("50")),
    song("S4", title=COMPOSED.upper(), duration=Decimal("52")),
    song(None, title="Nameless", artist_id=None, duration=Decimal("70")),
    song(OVERLONG_TEXT, title="Long id", duration=Decimal("80")),
    song("S6", title=OVERLONG_TEXT, duration=Decimal("90")),
    song("S7", artist_id="A3", artist_name=" TRIO ", duration=None),
    song("S8", artist_id="A0", artist_name="trio", title=None),
    song("", artist_id="A8", artist_name="  "),
    song("S9", artist_id="A9", artist_name=""),
    {},
]


def _make_log_line(**overrides) -> str:
    play = {
        "artist": "Mara",
        "song": "Tide",
        "length": 200.5,
        "page": "NextSong",
        "userId": "1",
    }
    return json.dumps(
        {**play, "sessionId": 7, "ts": ms("2025-01-31 23:59:59.9"), **overrides}
    )


LOGS = {
    "log_data/2025/01/31/23-a.json": [
        _make_log_line(),
        _make_log_line(),
        "",
        _make_log_line(userId=2, level="paid", x=[1]),
    ],
    "log_data/2025/02/01/00 b+c%20.json": [
        _make_log_line(userId="", length="200.49", status="200", registration=-0.5),
        _make_log_line(
            song="Echo", artist="Juno", length=100, userid="9", client={"page": "Home"}
        ),
        _make_log_line(
            userAgent=MAX_LENGTH_TEXT,
            location='tab\t"quote"',
            gender="",
            auth=True,
            method=12,
        ),
        " \t" + _make_log_line(sessionId=None) + " ",
        "{}",
    ],
    "log_data/2025/02/01/01-a.json": [
        _make_log_line(userId="n/a", artist=OVERLONG_TEXT),
        _make_log_line(userAgent=OVERLONG_TEXT, itemInSession=2**31),
        _make_log_line(status=200.5),
        _make_log_line(length=10**18),
        _make_log_line(sessionId=[7]),
        _make_log_line()[:-1],
        _make_log_line() + _make_log_line(),
        _make_log_line() + "," + _make_log_line(),
        _make_log_line() + "]} trailing",
        f"[{_make_log_line()}]",
        "{'page': 'NextSong'}",
        "null",
        '"text"',
        _make_log_line(userId=3),
    ],
    "log_data/2025/02/01/02-a.json": [
        '\ufeff{"ts":1}',
        '\ufeff{"ts":2}',
        '{"ts":3}],"x":[1',
        '{"ts":2}],"sealed":true} junk',
        '1],"enclosed":[{"ts":5}',
        '{"ts":5},"":{"ts":6}',
        '{"ts":5}},{"x":null}]} junk',
        '{"ts":7,\r"song":"cr"}',
        '{"ts":13}\r{"ts":14}',
        '{"song":12345678.9}\r',
        '{"length":{"a":1,"a":2}}',
        "\u3000",
        _make_log_line(page="Home", status="ok"),
    ],
    "log_data/2025/02/010/02-a.json": [_make_log_line(userId=4)],
    "log_data/2025/02/02/00-blank.json": ["", "  "],
    "Log_data/2025/02/01/00-a.json": [_make_log_line(userId=5)],
}


# Literals that a text column must preserve verbatim. DuckDB normalizes them, so LOGS omits them.
JSON_LITERALS = [
    "12345678.9",
    "1.50",
    "1e3",
    "1e400",
    "-0",
    '[1.50,{"a":"1\\"2","b":-2E+3}]',
]


def _make_song_json(song_id: str | None, indent: int | None = None, **overrides) -> str:
    return json.dumps(song(song_id, **overrides), default=float, indent=indent)


SONG_FILES = [
    (
        "song_data/A/A/1.json",
        3,
        _make_song_json("S1", indent=2, year="2001", artist_latitude=""),
    ),
    ("song_data/A/B/2.json", 2, _make_song_json("S1", year=2002)),
    ("song_data/B/3.json", 1, _make_song_json("S5", title=COMPOSED, duration="50.4")),
    (
        "song_data/C/C/4.json",
        1,
        _make_song_json("N2", title="Late", duration=60, artist_id=None),
    ),
    ("song_data/C/C/5.json", 1, _make_song_json("N2", title="Late", duration=60.2)),
    ("song_data/C/C/6.json", 1, _make_song_json("N3", title="Late", duration=59.5)),
    ("song_data/C/C/7.json", 1, _make_song_json(None, title="Late", duration=60)),
    ("song_data/C/C/8.json", 1, _make_song_json("N4", title="Nameless", duration=70)),
    ("song_data/D/D/9.json", 9, _make_song_json("S1", duration="3:41")),
    (
        "song_data/D/D/10.json",
        1,
        '{"Title": "Tide", "release": {"title": "x"}, "song_id": "S9"}',
    ),
    ("song_data/D/D/11.json", 1, _make_song_json("N5", indent=1)[:-9]),
    ("song_data/D/D/12.json", 1, _make_song_json("N6") + "\n" + _make_song_json("N7")),
    ("song_data/D/D/13.json", 1, " \r\n"),
]

_PAYMENT_HEADER = "payment_id;customer_id;staff_id;rental_id;amount;payment_date"
PAYMENTS = {
    "payment/2023-12-a.csv": [
        _PAYMENT_HEADER,
        "1;1;1;1;2.675;2023-12-31 23:30:00-05",
        "2;1;1;;-0.005;2024-03-01 01:00:00+02",
        "2;1;1;;-0.005;2024-03-01 01:00:00+02",
        "3; 02 ;1;1; +4.99 ; 2024-03-10 02:30:00.5 ",
        "",
        "  ",
        "4;2;1;1;4,99;2024-05-01 05:29:59.999999+05:30",
        "5;x;1;1;1;2024-06-01 00:00:00+00",
    ],
    "payment/2024-03-a.csv": [
        _PAYMENT_HEADER,
        "1;1;1;1;2.675;2023-12-31 23:30:00-05",
        "1;1;1;1;2.675;2023-12-31 23:30:00-05;",
        "6;3;2;1;1.00;2024-02-30 10:00:00",
        "7;3;2;1;1.00;2024-02-29",
        "8;3;2;1;1e3;2024-07-01 24:00:00",
        "9;3;2;1;;2024-08-01 10:00:00",
        "9223372036854775808;3;2;1;.5;2024-09-01 10:00:00",
        '"10;3;2;1;1;2024-09-01 10:00:00',
        "#11;3;2;1",
        ",12",
        '"a,b",c',
        "\u3000",
        "\u00a0 ",
        "13;3;2;1;1234567890123456.78;2024-10-01 10:00:00",
        "14;3;2;1;0.00499999999999999999;2024-11-01 10:00:00",
        ";;;;;",
        _PAYMENT_HEADER,
    ],
    "payment/2024-12-a.csv": [_PAYMENT_HEADER],
}

_AIRPORT_HEADER = (
    "ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,iata_code,"
    "local_code,latitude,longitude"
)
AIRPORTS = {
    "airports/a.csv": [
        _AIRPORT_HEADER,
        'A1,helipad,"""Old"" Field, East", 12 ,NA,US,US-A,,"",007,1.5,-0.0',
        'A1,helipad,"""Old"" Field, East",+12,NA,US,US-A,,,007,1.50,0',
        "",
        "\u3000",
        "A2,HELIPAD,  back\\slash ,-3,EU,FR,FR-B,#town,,1d,,2",
        f"A3,strip,{OVERLONG_TEXT},1,EU,FR,FR-B,,,,3,4",
    ],
    "airports/deeper/b.csv": [
        _AIRPORT_HEADER,
        "A4,strip,Short,5",
        "A5,,,,,,,,,,,,,,checked",
    ],
}


def _make_arrival(**overrides) -> dict:
    numbers = {
        "i94yr": 2024,
        "i94mon": 3,
        "i94cit": 101,
        "i94res": 101,
        "i94mode": 1,
        "i94visa": 2,
    }
    trip = {"arrdate": 23400, "depdate": 23407, "i94bir": 0.0, "admnum": 5e10}
    strings = {
        "i94port": "ORD",
        "i94addr": "IL",
        "gender": "F",
        "airline": "",
        "fltno": "01",
    }
    return {"cicid": 1, **numbers, **trip, **strings, "visatype": "B2", **overrides}


ARRIVALS = [
    _make_arrival(),
    _make_arrival(),
    _make_arrival(depdate=NAN),
    _make_arrival(depdate=None),
    _make_arrival(cicid=2, depdate=INF, i94bir=-0.0, i94cit=101.5, i94mode=-0.0),
    _make_arrival(
        cicid=3, depdate=23399, i94res=102, i94port="ord", i94addr="", i94visa=INF
    ),
    _make_arrival(cicid=4, i94res=1e19, i94port="XXX", i94visa=4, i94mode=2),
    _make_arrival(cicid=5, i94mon=3.5, i94port="CUT", i94res=NAN),
    _make_arrival(cicid=6, i94mon=13, i94addr="ZZ"),
    _make_arrival(cicid=7, i94yr=NAN, i94mon=12, i94port="CUT"),
    {},
]

LABEL_TEXT = (
    "value i94model 0 = 'Header'\r\n\t1 = 'A\tir'\r\n\t2 = 'Sea'\r\n\t2 = 'Ship'\r\n"
    "\t3 = 'a=b'\r\n\t9 = 'Not reported' ;\r\n"
    "value $i94prtl\n 'ORD' = ' O''HARE , IL   '\n 'XXX' = ''\n 'CUT' = 'one;two'\n"
    " 'ZZZ' = 'lost'\n;\n"
    "value i94\tcntyl\n101 = 'ALBA'\n102 = ''\n= 'no code'\nno sign\n;\n"
    "value i94addrl\n'IL' = 'never closed'\n"
)
LABEL_FILES = {
    "labels/2022-01.sas": "",
    "labels/2023-01.sas": "/* i94cntyl; */ value i94cntyl\n101 = 'OLD';\ni94addrl\n'IL'='Old';",
    "labels/2024-01.sas": LABEL_TEXT,
}

DEMOGRAPHICS = [
    {"state_code": state, "city": city, "total_population": population}
    for state, city, population in [
        ("IL", "Ohare", "900"),
        ("IL", "Ohare", " 1000 "),
        ("IL", "ohare", "n/a"),
        ("IL", None, "5"),
        ("ZZ", "Ohare", "0"),
        ("QQ", None, "7"),
        (None, "Ohare", "1"),
    ]
]

TEMPERATURES = [
    {"dt": day, "average_temperature": celsius, "city": city, "country": country}
    for day, celsius, city, country in [
        ("2015-03-01", "1.5", " ohare", "Orvessia"),
        ("2015-03-01", "1.5", " ohare", "Orvessia"),
        ("2016-03-31", " -3 ", "OHARE", "Orvessia"),
        ("2016-03-32", "50", "OHARE", "Orvessia"),
        ("2016-3-1", "50", "OHARE", "Orvessia"),
        ("2016-03-01", "NaN", "OHARE", "Orvessia"),
        ("2016-03-01", "50", "OHARE", "orvessia"),
        (None, None, None, None),
    ]
]


def _to_line_records(files: dict[str, list[str]]) -> list[dict]:
    numbered_lines = [
        (key, *line) for key, lines in files.items() for line in enumerate(lines, 1)
    ]
    return [
        dict(zip(("file_key", "line_no", "line"), row))
        for row in reversed(numbered_lines)
    ]


def write(output_dir: Path, like: Path) -> str:
    """Write all datasets as Parquet, using schemas and a sas7bdat file from directory `like`."""
    sas = max(
        pq.read_table(like / "arrival_files.parquet")["content"].to_pylist(), key=len
    )
    sas_files = {
        "a/whole.sas7bdat": sas,
        "a/cut.sas7bdat": sas[:-100],
        "b.sas7bdat": b"timed out",
    }
    sas_files["empty.sas7bdat"] = b""
    tables = {
        "listen_events": EVENTS,
        "song_catalog": SONGS,
        "event_lines": _to_line_records(LOGS),
        "song_files": [
            {"file_key": key, "arrived_at": dt.datetime(2025, 2, day), "body": body}
            for key, day, body in SONG_FILES
        ],
        "payment_lines": _to_line_records(PAYMENTS),
        "airport_lines": _to_line_records(AIRPORTS),
        "arrivals": ARRIVALS,
        "arrival_files": [
            {"file_key": key, "content": data} for key, data in sas_files.items()
        ],
        "label_files": [
            {"file_key": key, "body": body} for key, body in LABEL_FILES.items()
        ],
        "city_demographics": DEMOGRAPHICS,
        "city_temperatures": TEMPERATURES,
    }
    for name, rows in tables.items():
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
