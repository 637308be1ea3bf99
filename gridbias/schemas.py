"""Declared schemas and column lists of the raw inputs and the refined layers."""

from pyspark.sql import types as T

# The 19 record fields the loader keeps from each search result, in stored order.
RECORD_FIELDS = [
    "occurrenceKey", "species", "genus", "family", "order", "class", "kingdom",
    "decimalLatitude", "decimalLongitude", "countryCode", "stateProvince",
    "eventDate", "year", "month", "day", "recordedBy", "institutionCode",
    "basisOfRecord", "occurrenceStatus",
]

KEY = "occurrenceKey"
DOUBLE_FIELDS = ["decimalLatitude", "decimalLongitude"]
INT_FIELDS = ["year", "month", "day"]

DOCS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RECORD_FIELDS]
    + [T.StructField("_ingested_at", T.TimestampType()), T.StructField("_id", T.StringType())]
)

PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("harvest_id", T.LongType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("harvest_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("requested_total", T.LongType()),
    T.StructField("resume_from", T.LongType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("class_key", T.IntegerType()),
    T.StructField("trigger", T.StringType()),
])

BOXES_SCHEMA = T.StructType([
    T.StructField("box_order", T.IntegerType()),
    T.StructField("continent", T.StringType()),
    T.StructField("lat_bin_min", T.IntegerType()),
    T.StructField("lat_bin_max", T.IntegerType()),
    T.StructField("lon_bin_min", T.IntegerType()),
    T.StructField("lon_bin_max", T.IntegerType()),
])

# Bronze: the record fields with numbers coerced, plus the two store columns.
BRONZE_COLUMNS = RECORD_FIELDS + ["_ingested_at", "_id"]
SILVER_EXTRA = ["lat_bin", "lon_bin", "grid_cell", "country_clean", "hemisphere", "observer_key"]
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_EXTRA

STAGING_COLUMNS = [
    "occurrence_id", "species", "genus", "family", "taxon_order", "taxon_class", "kingdom",
    "latitude", "longitude", "country", "state_province", "grid_cell", "lat_bin", "lon_bin",
    "hemisphere", "year", "month", "day", "event_date", "recorded_by", "institution_code",
    "basis_of_record", "occurrence_status",
]

LINEAGE = ["genus", "family", "taxon_order", "taxon_class", "kingdom"]

CONTINENTS = ["North America", "South America", "Europe", "Africa", "Asia", "Oceania",
              "Antarctica", "Other"]
CATEGORIES = ["Severely undersampled", "Moderately undersampled", "Near average", "Oversampled"]
