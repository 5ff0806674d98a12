"""Schemas for each pipeline stage, from feed to store.

A *payload* is one landed HTTP response. A *listing* is one record of a daily snapshot: eight raw
string fields with column names standardized across feeds. A *posting* is a cleaned listing, and
the store holds one per id.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENDPOINT_SCHEMA = StructType(
    [
        StructField("endpoint_id", LongType(), nullable=False),
        StructField("feed", StringType(), nullable=False),
        StructField("url", StringType(), nullable=False),
    ]
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_id", LongType(), nullable=False),
        StructField("endpoint_id", LongType(), nullable=False),
        StructField("run_date", DateType(), nullable=False),
        StructField("fetched_at", TimestampType(), nullable=False),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Composite key that identifies a snapshot, and therefore a daily load.
FEED_DAY_KEYS = ("feed", "run_date")

CONTENT_FIELDS = (
    "position_title",
    "date_posted",
    "company",
    "location",
    "tags",
    "salary_min",
    "salary_max",
)
LISTING_FIELDS = ("id", *CONTENT_FIELDS)

LISTING_SCHEMA = StructType(
    [
        StructField("feed", StringType(), nullable=False),
        StructField("run_date", DateType(), nullable=False),
        *(StructField(name, StringType()) for name in LISTING_FIELDS),
    ]
)
LISTING_COLUMNS = tuple(LISTING_SCHEMA.fieldNames())

POSTING_SCHEMA = StructType(
    [
        StructField("id", StringType(), nullable=False),
        StructField("date_posted", DateType()),
        StructField("salary_min", DoubleType()),
        StructField("average_salary", DoubleType()),
        StructField("salary_max", DoubleType()),
        StructField("job_industry", StringType()),
        StructField("level", StringType(), nullable=False),
        StructField("remote", StringType(), nullable=False),
        StructField("job_title", StringType()),
        StructField("company", StringType()),
        StructField("location", StringType()),
    ]
)
POSTING_COLUMNS = tuple(POSTING_SCHEMA.fieldNames())
REQUIRED_COLUMNS = tuple(field.name for field in POSTING_SCHEMA if not field.nullable)
