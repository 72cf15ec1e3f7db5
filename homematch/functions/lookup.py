"""The request's property-type codes and the listing labels they name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property type codes 1 to 6 and the exact listing labels they stand for.
PROPERTY_TYPE_LABELS = {
    1: "Single Family Residential",
    2: "Multi-Family (2-4 Unit)",
    3: "Multi-Family (5+ Unit)",
    4: "Townhouse",
    5: "Condo/Co-op",
    6: "Mobile/Manufactured Home",
}


def property_type_label(code: Column) -> Column:
    """The label a code names, or null for a null code or one outside 1 to 6."""
    pairs = []
    for number, label in PROPERTY_TYPE_LABELS.items():
        pairs += [F.lit(number), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), code.cast("int"))
