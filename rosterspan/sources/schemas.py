"""Schemas for all source tables.

``_local`` columns hold local time at the person's base; all other timestamps are UTC. In a versioned
table, a row is valid over ``[valid_from, valid_to)``, and a null ``valid_to`` means it is open-ended.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_versioned_schema(**types: DataType) -> StructType:
    return columns(**types, valid_from=TIME, valid_to=TIME)


SCHEDULING_TABLES = {
    "activity_status": _build_versioned_schema(
        status_id=LONG,
        person_id=TEXT,
        code_id=LONG,
        bid_period=TEXT,
        role=TEXT,
        active=TEXT,
        begin_utc=TIME,
        end_utc=TIME,
        begin_local=TIME,
        end_local=TIME,
        created_utc=TIME,
    ),
    "activity_code": columns(code_id=LONG, code=TEXT),
    "bid_period": columns(bid_period=TEXT, role=TEXT, start_date=DATE, end_date=DATE),
    "person": columns(
        person_id=TEXT, seniority_date=DATE, hire_date=DATE, profile=TEXT
    ),
    "person_category": _build_versioned_schema(
        person_id=TEXT, category=TEXT, effective_date=DATE, expiry_date=DATE
    ),
    "seniority": columns(
        person_id=TEXT, seniority_no=INT, effective_date=DATE, expiry_date=DATE
    ),
    "monthly_quota": columns(
        person_id=TEXT,
        bid_period=TEXT,
        standby_count=INT,
        standby_allowed=INT,
        pickup_limit_minutes=INT,
        guarantee_minutes=INT,
    ),
    "trip": _build_versioned_schema(
        trip_id=LONG, bid_period=TEXT, pairing_no=TEXT, trip_date=DATE, action=TEXT
    ),
    "trip_duty": _build_versioned_schema(
        trip_id=LONG,
        duty_seq=INT,
        sched_report_utc=TIME,
        actual_release_utc=TIME,
        sched_report_local=TIME,
        sched_release_local=TIME,
        layover_minutes=INT,
    ),
    "trip_leg": _build_versioned_schema(
        trip_id=LONG,
        duty_seq=INT,
        leg_seq=INT,
        person_id=TEXT,
        action=TEXT,
        flight_leg_id=LONG,
        flight_history_id=LONG,
        ground_leg_id=LONG,
        other_leg_id=LONG,
    ),
    "standby_request": columns(
        person_id=TEXT,
        bid_period=TEXT,
        begin_local=TIME,
        end_local=TIME,
        preference_no=INT,
        request_type=TEXT,
        expire_count=INT,
    ),
    "standby_slot": columns(
        slot_id=LONG,
        recorded_utc=TIME,
        source_seq=LONG,
        state=TEXT,
        category=TEXT,
        begin_local=TIME,
        end_local=TIME,
        target_days=INT,
        inverse_days=INT,
        priority=INT,
        fatigue_flag=TEXT,
        posted_local=TIME,
        posted_by=TEXT,
        person_id=TEXT,
        person_days=INT,
        awarded_local=TIME,
        awarded_by=TEXT,
        seniority_insert=TEXT,
        preference_no=INT,
        preference_flag=TEXT,
        prior_rest_minutes=INT,
        after_day_off=TEXT,
        history_type=TEXT,
        created_utc=TIME,
        updated_utc=TIME,
    ),
}

SCHEMAS = {
    **SCHEDULING_TABLES,
    "events": columns(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=DOUBLE, props=TEXT
    ),
    "documents": columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT),
    "labels": columns(doc_id=LONG, quality=INT),
}

# The key columns that identify a record across its versions.
RECORD_KEYS = {
    "activity_status": ("status_id",),
    "trip": ("trip_id",),
    "trip_duty": ("trip_id", "duty_seq"),
    "trip_leg": ("trip_id", "duty_seq", "leg_seq"),
}


def require_columns(table: str, actual_schema: StructType) -> None:
    """Validate a table's schema, raising ``SchemaMismatch`` with every missing or mistyped column."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            expected = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, expected {expected}"
            )
    if errors:
        raise SchemaMismatch(f"table {table}: {'; '.join(errors)}")
