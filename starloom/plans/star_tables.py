"""Table specs for the listening warehouse and the JSON feeds that populate its staging tables."""

from starloom.schema import Field, TableSpec, text
from starloom.sources.json_records import JsonFeed

# Lengths, durations and coordinates are stored with no decimal places.
INTEGRAL_DECIMAL = "decimal(18,0)"

# Log record keys and their types, in column order. Column names are the lowercased keys.
EVENT_KEYS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "int",
    "lastName": "string",
    "length": INTEGRAL_DECIMAL,
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": INTEGRAL_DECIMAL,
    "sessionId": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "bigint",
}

STAGING_EVENTS = TableSpec(
    "staging_events",
    tuple(
        text(key.lower()) if type_name == "string" else Field(key.lower(), type_name)
        for key, type_name in EVENT_KEYS.items()
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Field("num_songs", "int"),
        text("artist_id"),
        text("artist_name"),
        Field("artist_latitude", INTEGRAL_DECIMAL),
        Field("artist_longitude", INTEGRAL_DECIMAL),
        text("artist_location"),
        text("song_id"),
        text("title"),
        Field("duration", INTEGRAL_DECIMAL),
        Field("year", "int"),
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        text("playid", required=True, max_length=32),
        Field("start_time", "timestamp_ntz", required=True),
        Field("userid", "bigint", required=True),
        text("level"),
        text("songid"),
        text("artistid"),
        Field("sessionid", "bigint"),
        text("location"),
        text("user_agent"),
    ),
    key=("playid",),
)

USERS = TableSpec(
    "users",
    (
        Field("userid", "bigint", required=True),
        text("first_name"),
        text("last_name"),
        text("gender"),
        text("level"),
    ),
    key=("userid",),
)

SONGS = TableSpec(
    "songs",
    (
        text("songid", required=True),
        text("title"),
        text("artistid"),
        Field("year", "int"),
        Field("duration", INTEGRAL_DECIMAL),
    ),
    key=("songid",),
)

# Downstream consumers expect the misspelled column name `lattitude`.
ARTISTS = TableSpec(
    "artists",
    (
        text("artistid", required=True),
        text("name"),
        text("location"),
        Field("lattitude", INTEGRAL_DECIMAL),
        Field("longitude", INTEGRAL_DECIMAL),
    ),
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("hour", "int"),
        Field("day", "int"),
        Field("week", "int"),
        text("month"),
        Field("year", "int"),
        text("weekday"),
    ),
    key=("start_time",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)

EVENT_FEED = JsonFeed(STAGING_EVENTS, tuple(f"$.{key}" for key in EVENT_KEYS))
SONG_FEED = JsonFeed(STAGING_SONGS, whole_files=True)
