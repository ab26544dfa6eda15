"""Default business rules. Each can be overridden through an operator parameter."""

# Messages containing this phrase report a record lock, not a billing problem.
LOCK_PHRASE = "is currently being processed"

INCIDENT_SHEET_NAME = "DB"
COMPLETED = "COMPLETED"

OTHER = "Other"
INVENTORY = "Inventory"
NO_CATEGORY = "No Category"
UNKNOWN_ISSUE = "Unknown"

# Task texts by category, exactly as they appear in the worklist.
TAXONOMY = {
    "Contract": (
        "Error Shipto related to Contract",
        "JWS/APEX - Assign Contract",
        "COMMAND - Assign Contract",
        "COMMAND - Process Error Shipto/Contract",
        "JWS/APEX - Process Error Shipto/Contract",
    ),
    "Pricing": (
        "COMMAND - Pricing Incomplete",
        "JWS/APEX - Pricing Incomplete",
        "JWS/APEX - Shipment cost not transferred",
        "COMMAND - Shipment cost not transferred",
        "No Accounting Document for Billing Doc",
    ),
    "Interface": (
        "JWS/APEX - Interface Errors",
        "COMMAND - Interface Errors",
        "JWS/APEX - Process Valuation type error",
    ),
    "Incomplete": (
        "JWS/APEX - Incomplete Deliveries",
        "JWS/APEX - Incomplete Orders",
        "JWS/APEX - Ticket Inco Terms",
        "COMMAND - Incomplete Orders",
        "COMMAND - Ticket Inco Terms",
        "COMMAND - Incomplete Deliveries",
    ),
    "STPO": ("JWS/APEX - STPO Errors",),
    "Inventory": (
        "COMMAND - Ticket not Goods Issued",
        "JWS/APEX - Ticket not Goods Issued",
    ),
}

# Category columns of the issue mix and the crosstab, in output order.
MIX_CATEGORIES = ("Contract", "Interface", "Inventory", "Pricing", "STPO", "Incomplete")
CROSSTAB_CATEGORIES = tuple(sorted([*TAXONOMY, OTHER]))

# Tokens that identify the source system in a task text.
APEX = "APEX"
COMMAND = "COMMAND"

# Tasks and units in the inventory report, and the stock units used by each source system.
INVENTORY_TASKS = TAXONOMY[INVENTORY]
INVENTORY_UNITS = ("TON", "TO", "YD3")
SOURCE_UNITS = {APEX: ("TON", "TO"), COMMAND: ("YD3",)}
