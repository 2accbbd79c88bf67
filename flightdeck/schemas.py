"""Declared schemas of the inputs and of the files the jobs land.

Every reader passes one of these to ``spark.read.schema(...)`` so that no job depends on schema
inference, and column types are fixed once at the source.
"""

from pyspark.sql import types as T

# The nineteen feed attributes of one tracked aircraft at one poll, in landing order.
FEED_FIELDS = [
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("icao_24bit", T.StringType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("ground_speed", T.IntegerType()),
    T.StructField("squawk", T.StringType()),
    T.StructField("aircraft_code", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("origin_airport_iata", T.StringType()),
    T.StructField("destination_airport_iata", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("airline_iata", T.StringType()),
    T.StructField("on_ground", T.IntegerType()),
    T.StructField("vertical_speed", T.IntegerType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("airline_icao", T.StringType()),
]

FLIGHT_TIME_FIELDS = [
    T.StructField("departure_time", T.DoubleType()),
    T.StructField("arrival_time", T.DoubleType()),
]

FLIGHT_POSITIONS = T.StructType(
    [T.StructField("snapshot_epoch", T.LongType())]
    + FEED_FIELDS
    + FLIGHT_TIME_FIELDS
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

POSITION_COLUMNS = FLIGHT_POSITIONS.fieldNames()

# The feed of a followed fleet carries no flight times.
FLEET_POSITIONS = T.StructType(
    [f for f in FLIGHT_POSITIONS.fields if f.name not in ("departure_time", "arrival_time")]
)

FLIGHT_DETAILS = T.StructType(
    [
        T.StructField("snapshot_epoch", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

AIRPORTS_RAW = T.StructType(
    [
        T.StructField("airport_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("timezone", T.DoubleType()),
        T.StructField("dst", T.StringType()),
        T.StructField("tz_database_time_zone", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

AIRLINES = T.StructType(
    [
        T.StructField("airline_seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "code",
            T.StructType([T.StructField("iata", T.StringType()), T.StructField("icao", T.StringType())]),
        ),
        T.StructField("country", T.StringType()),
    ]
)

# The flat shape some directory exports use: one object per airline with upper-case keys.
AIRLINES_FLAT = T.StructType(
    [
        T.StructField("airline_seq", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Code", T.StringType()),
        T.StructField("ICAO", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

AIRLINE_DIRECTORY = T.StructType(
    [
        T.StructField("airline_seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

COUNTRY_CONTINENTS = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("continent", T.StringType())]
)

AIRPORT_DIMENSION = T.StructType(
    [
        T.StructField("iata", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

_EPOCH = T.LongType()
_TIMES = T.StructType([T.StructField("departure", _EPOCH), T.StructField("arrival", _EPOCH)])

def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


# The parts of a flight detail document that the jobs read. Fields left out (identification,
# the trail of past positions, ...) are skipped by the parser without being materialised; a
# truncated document still fails to parse and lands in the corrupt-record field.
DETAIL_PAYLOAD = _struct(
    aircraft=_struct(model=_struct(code=T.StringType(), text=T.StringType())),
    airline=_struct(name=T.StringType(), code=_struct(iata=T.StringType(), icao=T.StringType())),
    airport=_struct(
        origin=_struct(
            code=_struct(iata=T.StringType()),
            position=_struct(latitude=T.DoubleType(), longitude=T.DoubleType(), country=_struct(name=T.StringType())),
        ),
        destination=_struct(code=_struct(iata=T.StringType())),
    ),
    time=_struct(scheduled=_TIMES, real=_TIMES, estimated=_TIMES),
)

INDICATOR_COUNTS = T.StructType(
    [T.StructField("indicator", T.StringType()), T.StructField("n_rows", T.LongType())]
)
