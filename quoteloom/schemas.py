"""Fixed schemas of every table the jobs read or write.

Reading with an explicit schema skips inference, keeps types stable from run to
run and lets the Parquet reader prune columns before any row is decoded.
"""

from pyspark.sql import types as T

# One row per vendor call that reached the landing area.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("output_size", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The tracked symbol universe; a symbol is tracked on d when
# added_on <= d and (removed_on is NULL or removed_on > d).
TICKER_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("removed_on", T.DateType()),
    ]
)

# The serving table, keyed by (date, symbol); date is the bar's day as
# midnight UTC.  Column order is the table's; writers always match by name.
SERVED_COLUMNS = [
    "date", "symbol", "category", "open", "high", "low", "close", "volume",
    "avg_price", "ma3", "ma5", "ma15", "ma30",
]
SERVED_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampType()), T.StructField("symbol", T.StringType()),
     T.StructField("category", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SERVED_COLUMNS[3:]]
)

# Refresh triggers as a scheduler logged them.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("zone", T.StringType()),
        T.StructField("max_days", T.IntegerType()),
        T.StructField("default_mark", T.DateType()),
        T.StructField("symbols", T.ArrayType(T.StringType())),
    ]
)

# Shape of a vendor response body.  Field values are read as strings and
# typed afterwards, so that one damaged value never hides the whole body.
SERIES_KEY = "Time Series (Daily)"
META_KEY = "Meta Data"
CORRUPT_COLUMN = "_corrupt_body"
BODY_COLUMN = "body"
_BODY = T.StructType(
    [
        T.StructField(META_KEY, T.StringType()),
        T.StructField(SERIES_KEY, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    ]
)
# Bodies are read as the one element of a list, which shows text around an object.
WRAPPED_BODY_SCHEMA = T.StructType(
    [T.StructField(BODY_COLUMN, T.ArrayType(_BODY)), T.StructField(CORRUPT_COLUMN, T.StringType())]
)

# Vendor field names of one daily bar and the bar columns they fill.
BAR_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
MEASURES = ["open", "high", "low", "close", "volume"]

# Column order of a staged (extracted) batch.
STAGED_COLUMNS = ["date", "symbol", "open", "close", "high", "low", "volume", "avg_price"]
AVERAGE_COLUMNS = ["ma3", "ma5", "ma15", "ma30"]
