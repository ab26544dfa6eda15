"""Input table schemas and the column headers used in extracts and reports."""

from collections.abc import Iterable
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class ValueKind(Enum):
    """Logical type that determines how a cell's text is parsed."""

    TEXT = auto()
    WHOLE_NUMBER = auto()
    NUMBER = auto()
    DAY_SERIAL = auto()


class SheetColumn(NamedTuple):
    """Definition of a source sheet column: canonical name, source header and logical type."""

    name: str
    header: str
    kind: ValueKind = ValueKind.TEXT

    @property
    def data_type(self) -> DataType:
        """The Spark data type of the loaded column."""
        if self.kind is ValueKind.TEXT:
            return StringType()
        return LongType() if self.kind is ValueKind.WHOLE_NUMBER else DoubleType()


# Columns of a worklist extract, in the source system's export order.
INCIDENT_SHEET = (
    SheetColumn("task_text", "Task text"),
    SheetColumn("sales_office", "Sales Office"),
    SheetColumn("sales_group", "Sales Group"),
    SheetColumn("sales_district", "Sales district"),
    SheetColumn("plant", "Plant"),
    SheetColumn("sold_to_party", "Sold-to party"),
    SheetColumn("customer_name", "Name 1"),
    SheetColumn("ship_to_party", "Ship-to party"),
    SheetColumn("ticket", "Ticket"),
    SheetColumn("document_no", "IDOC/SD Document"),
    SheetColumn("work_item_text", "Work item text"),
    SheetColumn("id", "ID", ValueKind.WHOLE_NUMBER),
    SheetColumn("product_code", "Product Code"),
    SheetColumn("command_order_no", "Command Order No."),
    SheetColumn("truck_type", "Truck Type"),
    SheetColumn("start_date", "Date", ValueKind.DAY_SERIAL),
    SheetColumn("delivery_quantity", "Delivery quantity", ValueKind.NUMBER),
    SheetColumn("unit", "Base Unit of Measure"),
    SheetColumn("ticket_date", "Ticket Date", ValueKind.DAY_SERIAL),
    SheetColumn("agent", "Actual (last) agent"),
    SheetColumn("object_type", "Object Type"),
    SheetColumn("end_date", "OK - Actual End Date of Work Item", ValueKind.DAY_SERIAL),
    SheetColumn("stronghold", "Stronghold"),
)

# Columns of the manually maintained plant lookup.
PLANT_SHEET = (
    SheetColumn("plant", "Plant"),
    SheetColumn("coordinator", "BILLING COORDINATORS"),
    SheetColumn("region", "REGION"),
    SheetColumn("market_name", "MARKET_NAME"),
    SheetColumn("stronghold", "STRONGHOLD"),
)

SHEET_COLUMN_NAMES = tuple(column.name for column in INCIDENT_SHEET)
SHEET_HEADERS = tuple(column.header for column in INCIDENT_SHEET)
TEXT_COLUMN_INDEX = SHEET_COLUMN_NAMES.index("work_item_text")


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _column_types(sheet: Iterable[SheetColumn]) -> dict[str, DataType]:
    return {column.name: column.data_type for column in sheet}


INCIDENTS = _build_schema(
    **_column_types(INCIDENT_SHEET),
    report_month=StringType(),
    extracted_at=TimestampNTZType(),
)
PLANTS = _build_schema(**_column_types(PLANT_SHEET))
PLANT_SNAPSHOTS = _build_schema(saved_month=StringType(), **_column_types(PLANT_SHEET))
TEAM_AGENTS = _build_schema(agent=StringType())
TASK_CATEGORIES = _build_schema(
    entry_no=LongType(), category=StringType(), task_text=StringType()
)
EXTRACT_FILES = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    report_month=StringType(),
    received_at=TimestampNTZType(),
)
EXTRACT_RECORDS = _build_schema(
    file_id=LongType(), record_no=LongType(), record_text=StringType()
)
INCIDENT_WORKBOOKS = _build_schema(
    workbook_id=LongType(),
    file_name=StringType(),
    report_month=StringType(),
    received_at=TimestampNTZType(),
    content=BinaryType(),
)
PLANT_WORKBOOKS = _build_schema(
    workbook_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    content=BinaryType(),
)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names in ``names`` that are missing from the DataFrame."""
    existing_columns = set(df.columns)
    return [name for name in names if name not in existing_columns]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any missing columns, prefixed with ``table_name``."""
    if missing := missing_columns(df, names):
        raise ValueError(
            f"{table_name}: required columns {missing} are missing; found {df.columns}"
        )


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark resolves it literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"
