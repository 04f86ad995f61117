"""Column layouts and Spark schemas of the feed and the relational store."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 data columns of the flat inspection feed, in feed order.
FEED_COLUMNS: tuple[str, ...] = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "grade_date",
    "record_date",
    "inspection_type",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
    "nta",
    "location",
)

# Lineage columns carried beside the data: the window file a row came in
# and the row's position in fetch order.
FILE_COL = "_file"
SEQ_COL = "_seq"
LINEAGE_COLUMNS: tuple[str, ...] = (FILE_COL, SEQ_COL)

# Columns describing an establishment (the restaurants table), in order.
RESTAURANT_COLUMNS: tuple[str, ...] = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "latitude",
    "longitude",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
    "nta",
)

# A visit is identified by establishment, date and type.
VISIT_KEY: tuple[str, ...] = ("camis", "inspection_date", "inspection_type")

# Visit attributes stored with each visit, after the key.
VISIT_COLUMNS: tuple[str, ...] = ("action", "score", "grade", "grade_date", "record_date")

DATE_COLUMNS: tuple[str, ...] = ("inspection_date", "grade_date", "record_date")

# Columns whose values must be numeric text in a raw row; a fractional value
# such as 12.5 still passes as an integer.
INTEGER_COLUMNS: tuple[str, ...] = (
    "camis",
    "zipcode",
    "phone",
    "score",
    "community_board",
    "council_district",
    "census_tract",
    "bin",
    "bbl",
)
FLOAT_COLUMNS: tuple[str, ...] = ("latitude", "longitude")

# Columns whose words are title-cased during cleaning.
CAPITALISED_COLUMNS: tuple[str, ...] = ("dba", "boro", "street", "inspection_type")

# Grade letters the dashboards know.
KNOWN_GRADES: tuple[str, ...] = ("A", "B", "C", "Z", "P", "N")
MAP_GRADES: tuple[str, ...] = ("A", "B", "C")

# Bounding box of the map view: latitude and longitude ranges, inclusive.
MAP_LAT_RANGE = ("40.4", "41.0")
MAP_LON_RANGE = ("-74.3", "-73.7")

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
    + [
        T.StructField(FILE_COL, T.StringType(), True),
        T.StructField(SEQ_COL, T.LongType(), True),
    ]
)

RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])

RESTAURANTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RESTAURANT_COLUMNS[:8]]
    + [
        T.StructField("latitude", T.DecimalType(10, 7), True),
        T.StructField("longitude", T.DecimalType(10, 7), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in RESTAURANT_COLUMNS[10:]]
    + [
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

VIOLATIONS_SCHEMA = T.StructType(
    [
        T.StructField("violation_code", T.StringType(), True),
        T.StructField("violation_description", T.StringType(), True),
        T.StructField("critical_flag", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

INSPECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("camis", T.StringType(), True),
        T.StructField("inspection_date", T.DateType(), True),
        T.StructField("inspection_type", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("score", T.ShortType(), True),
        T.StructField("grade", T.StringType(), True),
        T.StructField("grade_date", T.DateType(), True),
        T.StructField("record_date", T.DateType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

INSPECTION_VIOLATIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("inspection_id", T.LongType(), True),
        T.StructField("violation_code", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

STORE_SCHEMAS: dict[str, T.StructType] = {
    "restaurants": RESTAURANTS_SCHEMA,
    "violations": VIOLATIONS_SCHEMA,
    "inspections": INSPECTIONS_SCHEMA,
    "inspection_violations": INSPECTION_VIOLATIONS_SCHEMA,
}

# Primary keys of the store tables, used by insert-if-absent loads.
STORE_KEYS: dict[str, tuple[str, ...]] = {
    "restaurants": ("camis",),
    "violations": ("violation_code",),
    "inspections": VISIT_KEY,
    "inspection_violations": ("inspection_id", "violation_code"),
}

STORE_TABLES: tuple[str, ...] = ("restaurants", "violations", "inspections", "inspection_violations")
