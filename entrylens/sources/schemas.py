"""Schema definitions for the archive's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FACETS = ("people", "places", "topics")
TRANSCRIPT = "transcript"
FIELDS = (*FACETS, TRANSCRIPT)
TEXT_COLUMNS = ("text_only_transcript", *FACETS)
NEIGHBOR_COLUMNS = ("closest_0", "closest_1", "closest_2", "closest_3")

# Maps the entry export's CSV headers, in file order, to column names.
EXPORT_HEADERS = {
    "Internal ID": "internal_id",
    "Document Type": "document_type",
    "Parent ID": "parent_id",
    "Order": "entry_order",
    "Parent Name": "parent_name",
    "UUID": "uuid",
    "Name": "entry_name",
    "Website URL": "website_url",
    "Short URL": "short_url",
    "Image URL": "image_url",
    "Original Transcript": "original_transcript",
    "Text Only Transcript": "text_only_transcript",
    "People": "people",
    "Places": "places",
    "First Date": "first_date",
    "Dates": "dates",
    "Topics": "topics",
}
ENTRY_COLUMNS = tuple(EXPORT_HEADERS.values())
ENTRY_NUMERIC_COLUMNS = ("internal_id", "parent_id", "entry_order")

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input is missing an expected column or has a column of the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ENTRIES = _build_schema(
    **{
        name: _LONG if name in ENTRY_NUMERIC_COLUMNS else _TEXT
        for name in ENTRY_COLUMNS
    }
)
EMOTION_CATEGORIES = _build_schema(emotion=_TEXT, category=_TEXT)
STOP_WORDS = _build_schema(word=_TEXT)
NEIGHBOR_LISTS = _build_schema(
    facet=_TEXT, internal_id=_LONG, **dict.fromkeys(NEIGHBOR_COLUMNS, _LONG)
)
LONG_PROFILES = _build_schema(
    internal_id=_LONG, category=_TEXT, position=IntegerType(), value=DoubleType()
)
EXPORT_RECORDS = _build_schema(record_id=_LONG, file_name=_TEXT, record_text=_TEXT)
VIEW_REQUESTS = _build_schema(
    request_id=_LONG, requested_at=_TIME, internal_id=_LONG, facet=_TEXT
)
REVISIONS = _build_schema(
    revision_id=_LONG,
    internal_id=_LONG,
    edited_at=_TIME,
    received_at=_TIME,
    change_type=_TEXT,
    **dict.fromkeys(TEXT_COLUMNS, _TEXT),
)


def source_column(field: str) -> str:
    """Return the name of the entry column that holds a field's text."""
    return "text_only_transcript" if field == TRANSCRIPT else field


def build_score_schema(columns: list[str]) -> StructType:
    """Build the emotion score schema: a string uuid column, with every other column a double."""
    if "uuid" not in (name.lower() for name in columns):
        raise SchemaError("Emotion scores need a uuid column")
    return StructType(
        [
            StructField(name, _TEXT if name.lower() == "uuid" else DoubleType())
            for name in columns
        ]
    )


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: _TIME if field.dataType == TimestampType() else field.dataType
        for field in actual
    }
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
