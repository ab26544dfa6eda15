"""Eighteen synthetic incidents, small enough to compute every expected report by hand."""

from pyspark.sql import SparkSession

from tallyard.operators.detail import ReportScope
from tallyard.schema import PLANTS
from tests.support.tables import make_incident, make_dataframe

AGENTS = ("A", "B", "C")

CONTRACT = "COMMAND - Assign Contract"
APEX_CONTRACT = "JWS/APEX - Assign Contract"
PRICING = "COMMAND - Pricing Incomplete"
INTERFACE = "COMMAND - Interface Errors"
STPO = "JWS/APEX - STPO Errors"
INVENTORY_TASK = "COMMAND - Ticket not Goods Issued"
APEX_INVENTORY_TASK = "JWS/APEX - Ticket not Goods Issued"
LOCK_MESSAGE = "Order 7 IS currently being-processed"

_COLUMNS = (
    *("agent", "plant", "task_text", "work_item_text", "id"),
    *("start_date", "end_date", "delivery_quantity", "unit", "object_type"),
)
_ROWS = [
    (
        "A",
        "101",
        CONTRACT,
        "Contract 4001 missing",
        1,
        45870,
        45872,
        1,
        "YD3",
        "COMPLETED",
    ),
    (
        "A",
        "0101",
        APEX_CONTRACT,
        "CONTRACT D245: missing!",
        1,
        45870,
        45874,
        2,
        "TON",
        "COMPLETED",
    ),
    ("A", "101", INVENTORY_TASK, "Stock low", 3, 45870, 45869, 10, "TON", "READY"),
    ("A", "101", APEX_INVENTORY_TASK, "Stock low", 4, 45870, None, 30, "TON", "READY"),
    (
        "A",
        "102.0",
        APEX_INVENTORY_TASK,
        "Stock low",
        5,
        45870.75,
        45872.25,
        60,
        "TON",
        "COMPLETED",
    ),
    ("A", "103", "apex to command handoff", None, 6, 45870, 45870, None, "EA", None),
    (
        "A",
        "102",
        PRICING,
        "Price 12 missing",
        None,
        45870,
        45877,
        4,
        "YD3",
        "COMPLETED",
    ),
    ("B", "103", INVENTORY_TASK, "Stock low", 8, 45870, 45871, 8, "YD3", "COMPLETED"),
    ("B", "104", INVENTORY_TASK, "Stock low", 9, 45870, 45872, 5, "YD3", "READY"),
    ("B", "103", APEX_INVENTORY_TASK, "Stock low", 10, 45870, 45876, 7, "EA", "READY"),
    ("C", "101", STPO, "Order blocked", 11, 45870, 45871, 1, "TO", "COMPLETED"),
    ("C", "102", INTERFACE, "12345", 12, 45870, 45871, 1, "TO", "READY"),
    ("C", "103", PRICING, "Price missing", 13, 45870, 45871, 1, "TO", "COMPLETED"),
    ("A", "101", CONTRACT, LOCK_MESSAGE, 14, 45870, 45871, 1, "TO", "READY"),
    ("A", "999", CONTRACT, "No plant", 15, 45870, 45871, 1, "TO", "READY"),
    ("A", "101D", CONTRACT, "Bad plant", 16, 45870, 45871, 1, "TO", "READY"),
    ("Z", "101", CONTRACT, "Not listed", 17, 45870, 45871, 1, "TO", "READY"),
    (None, "101", CONTRACT, "No agent", 18, 45870, 45871, 1, "TO", "READY"),
]

# Each incident's ticket is its 1-based row number.
INCIDENT_ROWS = [
    make_incident(**dict(zip(_COLUMNS, row)), ticket=str(row_no))
    for row_no, row in enumerate(_ROWS, 1)
]
PLANT_ROWS = [
    {"plant": "101", "coordinator": "COORD_1", "region": "WEST"},
    {"plant": "102", "coordinator": "COORD_1", "region": "WEST"},
    {"plant": "103", "coordinator": "COORD_2", "region": "EAST"},
    {"plant": "104", "coordinator": "COORD_2", "region": None},
    {"plant": "105", "coordinator": "COORD_3", "region": "EAST"},
]

EXPECTED_SCORECARD = [
    ("A", 2.0, 5, 3, "Contract", 2, "28.57%", "contract missing", 2),
    ("B", 3.0, 3, 2, "No Category", 0, "0.0%", "Unknown", 0),
    ("C", 1.0, 3, 3, "Interface", 1, "33.33%", "", 1),
]
EXPECTED_ROW_COUNTS = {
    "Resumen": 13,
    "APEX": 6,
    "COMMAND": 8,
    "Billing Coordinators": 3,
    "Plants": 8,
    "Issues": 3,
    "Inventory": 3,
}


def scope(spark: SparkSession, agents=AGENTS, plants=PLANT_ROWS) -> ReportScope:
    return ReportScope(make_dataframe(spark, plants, PLANTS), agents)


def with_report_month(month: str, rows=INCIDENT_ROWS) -> list[dict]:
    return [{**row, "report_month": month} for row in rows]
