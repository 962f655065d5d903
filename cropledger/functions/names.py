"""Vocabulary of the accounts: element labels, wide column names and their orders."""

from __future__ import annotations

# Panel labels after recoding, in the order the account grids list them.
ACCOUNT_LABELS = (
    "Opening stocks",
    "Production",
    "Export",
    "Import",
    "Stock Variation",
    "Food",
    "Feed",
    "Seed",
    "Processed",
    "Other uses",
    "Tourist consumption",
    "Loss",
    "Residuals",
)

# Published element labels that the panel unifies, as published -> unified.
LABEL_RECODES = {
    "Export Quantity": "Export",
    "Import Quantity": "Import",
    "Food supply quantity (tonnes)": "Food",
    "Processing": "Processed",
    "Losses": "Loss",
    "Other uses (non-food)": "Other uses",
}

# Units given in thousands; the panel multiplies their values by 1000.
THOUSAND_UNITS = ("1000 Head", "1000 tonnes")

# Elements that may legitimately be negative.
SIGNED_ELEMENTS = ("Stock Variation", "Residuals")


def column_name(label: str) -> str:
    """Wide column name of an element label: 'Other uses' -> 'other_uses'."""
    return label.strip().lower().replace(" ", "_")


ACCOUNT_COLUMNS = tuple(column_name(x) for x in ACCOUNT_LABELS)

# The 15 element columns of an adjusted balance, in output order.
BALANCE_COLUMNS = (
    "opening_stocks",
    "production",
    "import",
    "export",
    "processed",
    "food",
    "feed",
    "seed",
    "other_uses",
    "loss",
    "closing_stocks",
    "residuals",
    "regional_supply",
    "regional_demand",
    "stock_variation",
)

# Columns recomputed by closing a balance; every other balance column is a flow or stock.
DERIVED_COLUMNS = ("regional_supply", "regional_demand", "residuals")
FLOW_COLUMNS = tuple(c for c in BALANCE_COLUMNS if c not in DERIVED_COLUMNS)

# Display order of balance elements, with their labels.
DISPLAY_ORDER = (
    ("Opening stocks", "opening_stocks"),
    ("Production", "production"),
    ("Import", "import"),
    ("Export", "export"),
    ("Processed", "processed"),
    ("Food", "food"),
    ("Feed", "feed"),
    ("Seed", "seed"),
    ("Other uses", "other_uses"),
    ("Loss", "loss"),
    ("Closing stocks", "closing_stocks"),
    ("Residuals", "residuals"),
    ("Regional supply", "regional_supply"),
    ("Regional demand", "regional_demand"),
    ("Stock Variation", "stock_variation"),
)

# Supply and demand sides of a regional balance, for signed flow charts.
SUPPLY_COLUMNS = ("production", "import", "opening_stocks")
DEMAND_COLUMNS = (
    "export",
    "food",
    "feed",
    "seed",
    "processed",
    "other_uses",
    "loss",
    "closing_stocks",
)

BALANCE_YEARS = (2014, 2015, 2016, 2017, 2018)

# Trade report elements.
EXPORT_QUANTITY = "Export Quantity"
IMPORT_QUANTITY = "Import Quantity"
EXPORT_VALUE = "Export Value"
IMPORT_VALUE = "Import Value"

# Producer price elements.
PRICE_ELEMENT = "Producer Price (USD/tonne)"
PRICE_INDEX_ELEMENT = "Producer Price Index (2014-2016 = 100)"
POPULATION_ELEMENT = "Total Population - Both sexes"
