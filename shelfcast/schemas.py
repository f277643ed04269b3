"""Schemas for all tables, from the raw feed to the saved forecasts."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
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

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The feed and its daily store.
LANDED_FEED = _build_schema(record_no=LONG, fetched_at=TIME, body=TEXT)
FEED_FILES = _build_schema(file_key=LONG, days=ArrayType(DATE))
FEED = _build_schema(
    id=TEXT,
    checkoutyear=LONG,
    bibnumber=LONG,
    itembarcode=TEXT,
    itemtype=TEXT,
    collection=TEXT,
    callnumber=TEXT,
    itemtitle=TEXT,
    subjects=TEXT,
    checkoutdatetime=TIME,
)
DAY_FOLDERS = _build_schema(
    FEED, record_no=LONG, year=INT, month=INT, day=INT, load=INT
)
EXPORTED_STORE = _build_schema(FEED, folder_day=DATE, file_no=INT)
MIRROR_INDEX = _build_schema(index_day=DATE, mirrored=FLAG, last_update=DATE)
DAY_COVERAGE = _build_schema(
    checkout_day=DATE,
    records=LONG,
    late_records=LONG,
    first_fetched=TIME,
    last_fetched=TIME,
)

# The keyed event table and its inputs.
EVENT = _build_schema(
    event_id=TEXT,
    event_datetime=TIME,
    item_bibnum=LONG,
    item_title=TEXT,
    item_callnum=TEXT,
    item_type=TEXT,
    item_collection=TEXT,
    item_subjects=TEXT,
)
EVENT_UPDATES = _build_schema(_build_schema(update_no=LONG, batch_no=INT), EVENT)
BULK_LINES = _build_schema(line_no=LONG, line_text=TEXT)
# Lineage columns. Each load type populates its own columns and leaves the others null.
ORIGIN = _build_schema(
    batch_no=INT, update_no=LONG, line_no=LONG, record_no=LONG, fetched_at=TIME
)
LOADED_EVENTS = _build_schema(EVENT, ORIGIN, offered_rows=LONG)

# Maps each event column to its source column in the feed.
EVENT_SOURCES = {
    "event_id": "id",
    "event_datetime": "checkoutdatetime",
    "item_bibnum": "bibnumber",
    "item_title": "itemtitle",
    "item_callnum": "callnumber",
    "item_type": "itemtype",
    "item_collection": "collection",
    "item_subjects": "subjects",
}
# Maximum length, in characters, of each length-limited event column.
EVENT_LENGTHS = {
    "event_id": 32,
    "item_callnum": 64,
    "item_type": 16,
    "item_collection": 16,
}

# Quarantine.
BAD_RECORDS = _build_schema(record_no=LONG, reason=TEXT, body=TEXT)
BAD_LINES = _build_schema(line_no=LONG, reason=TEXT, line_text=TEXT)
REJECTED_EVENTS = _build_schema(EVENT, ORIGIN, reason=TEXT, copies=LONG)

# Feature tables.
TITLE_ID = "item_bibnum"
CODES = ("item_type", "item_collection")
ATTRIBUTES = (*CODES, "item_title", "item_subjects")
_DESCRIPTION = _build_schema(**dict.fromkeys(ATTRIBUTES, TEXT))
CHECKOUT = _build_schema(
    event_id=TEXT, event_datetime=TIME, item_bibnum=LONG, item_callnum=TEXT
)
LOADED_CHECKOUTS = _build_schema(CHECKOUT, batch_no=INT)
CATALOG = _build_schema(
    _build_schema(item_bibnum=LONG, first_6mo_checkouts=LONG, first_checkout=TIME),
    _DESCRIPTION,
)

# Prediction requests and model outputs.
REQUEST_ID = "request_id"
REQUESTS = _build_schema(
    _build_schema(request_id=LONG, release_date=DATE), _DESCRIPTION
)
PREDICTIONS = _build_schema(
    request_id=LONG, known_type=FLAG, known_collection=FLAG, prediction=DOUBLE
)
COPY_RECOMMENDATIONS = _build_schema(request_id=LONG, prediction=DOUBLE, copies=LONG)
BLOCK_FORECASTS = _build_schema(
    run_no=INT, request_id=LONG, titles_seen=LONG, last_block=DATE, prediction=DOUBLE
)
REGRESSOR_SCORES = _build_schema(regressor=TEXT, titles=LONG, mse=DOUBLE, r2=DOUBLE)
_TOPIC_SHARE = _build_schema(
    topic=INT, topic_terms=TEXT, known_terms=LONG, share=DOUBLE
)
TITLE_TOPICS = _build_schema(_build_schema(item_bibnum=LONG), _TOPIC_SHARE)
REQUEST_TOPICS = _build_schema(_build_schema(request_id=LONG), _TOPIC_SHARE)
