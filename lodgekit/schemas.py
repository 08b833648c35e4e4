"""Declared schemas of the input tables and the published reports."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PCT = DecimalType(5, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ALLOCATION_RULES = _schema(
    ("id", StringType()),
    ("name", StringType()),
    ("status", StringType()),
    ("updated_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
    ("location", StringType()),
    ("location_type", StringType()),
    ("booking_type", StringType()),
    ("scholar_pct", PCT),
    ("wp_pct", PCT),
    ("hydra_pct", PCT),
    ("coaching_pct", PCT),
)

DENY_NAMES = _schema(("name", StringType()), ("list_kind", StringType()))

RESIDENCES = _schema(
    ("uuid", StringType()),
    ("residence_name", StringType()),
    ("core_residence_name", StringType()),
    ("residence_category", StringType()),
    ("estate_gender", StringType()),
    ("room_count", IntegerType()),
    ("bed_count", IntegerType()),
    ("micromarket_id", StringType()),
)

MICROMARKETS = _schema(
    ("uuid", StringType()),
    ("micromarket_name", StringType()),
    ("city_id", StringType()),
)

RESIDENCE_CAPTURES = _schema(
    ("uuid", StringType()),
    ("published_at", TimestampNTZType()),
    *[(f.name, f.dataType) for f in RESIDENCES if f.name != "uuid"],
)

CITIES = _schema(("uuid", StringType()), ("city_name", StringType()))

TABLES = {
    "allocation_rules": ALLOCATION_RULES,
    "deny_names": DENY_NAMES,
    "residences": RESIDENCES,
    "micromarkets": MICROMARKETS,
    "cities": CITIES,
    "residence_captures": RESIDENCE_CAPTURES,
}

RULE_COLUMNS = [f.name for f in ALLOCATION_RULES]

# Columns of the allocation report, in published order.
ALLOCATION_REPORT_COLUMNS = [
    "uuid",
    "name",
    "scholar_pct",
    "wp_pct",
    "hydra_pct",
    "coaching_pct",
    "location_type",
    "location_name",
    "booking_type",
    "s21",
    "scholar",
    "working_professional",
    "hydra",
    "coaching",
]

# Headers of the delimited allocation report, for the same columns.
ALLOCATION_REPORT_HEADERS = [
    "uuid",
    "name",
    "scholar%",
    "wp%",
    "hydra%",
    "coaching%",
    "location_type",
    "location_name",
    "booking_type",
    "S21",
    "Scholar",
    "Working Professional",
    "Hydra",
    "Coaching",
]

# Columns of the property roster, in published order.
PROPERTY_ROSTER_COLUMNS = [
    "residence_name",
    "core_residence_name",
    "residence_category",
    "gender",
    "room_count",
    "bed_count",
    "micromarket_name",
    "micromarket_id",
    "city_name",
]
