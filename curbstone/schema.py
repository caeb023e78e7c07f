"""Schemas of the input tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 24 ticket columns published by the city, in source order.
SOURCE_FIELDS = (
    StructField("summons_number", LongType()),
    StructField("plate_id", StringType()),
    StructField("registration_state", StringType()),
    StructField("plate_type", StringType()),
    StructField("issue_date", StringType()),
    StructField("violation_code", IntegerType()),
    StructField("vehicle_body_type", StringType()),
    StructField("vehicle_make", StringType()),
    StructField("issuing_agency", StringType()),
    StructField("street_code1", IntegerType()),
    StructField("street_code2", IntegerType()),
    StructField("street_code3", IntegerType()),
    StructField("vehicle_expiration_date", LongType()),
    StructField("violation_precinct", IntegerType()),
    StructField("issuer_precinct", IntegerType()),
    StructField("issuer_code", IntegerType()),
    StructField("violation_time", StringType()),
    StructField("violation_county", StringType()),
    StructField("street_name", StringType()),
    StructField("law_section", IntegerType()),
    StructField("sub_division", StringType()),
    StructField("vehicle_year", IntegerType()),
    StructField("feet_from_curb", IntegerType()),
    StructField("violation_description", StringType()),
)
SOURCE_COLUMNS = tuple(field.name for field in SOURCE_FIELDS)
INTEGER_TYPES = {
    field.name: field.dataType
    for field in SOURCE_FIELDS
    if field.dataType != StringType()
}

# Vehicles need a composite key because the same plate can be registered in more than one state.
VEHICLE_KEY = ("plate_id", "registration_state")

TICKETS = StructType([*SOURCE_FIELDS, StructField("fiscal_year", IntegerType())])

TICKET_FEED = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *SOURCE_FIELDS,
    ]
)

EXTRACT_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

HOLIDAYS = StructType([StructField("public_holiday", StringType())])

SPELLING_RULES = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("column_name", StringType()),
        StructField("spelling", StringType()),
        StructField("replacement", StringType()),
    ]
)
