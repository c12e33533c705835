"""Derived measures of the shop model, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the late-delivery flag and the review category.
LATE_FLAG_LABELS = ["Yes", "No", "Pending"]
REVIEW_CATEGORY_LABELS = ["Good", "Average", "Poor", "No Review"]

# Carrier statuses that mean delivered, and those that mean on the way.
DELIVERED_STATUS = "DELIVERED"
IN_TRANSIT_STATUSES = ["IN_TRANSIT", "OUT_FOR_DELIVERY"]


def total_order_value(price: Column, freight: Column) -> Column:
    """Price plus freight of one line; NULL when either is NULL."""
    return price + freight


def day_diff(later: Column, earlier: Column) -> Column:
    """Calendar days between two timestamps (dates compared, not 24-hour spans)."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def late_delivery_flag(delivered: Column, delay_days: Column) -> Column:
    """'Pending' without a delivery date, 'Yes' when delivered after the estimate, else 'No'."""
    return (
        F.when(delivered.isNull(), F.lit("Pending"))
        .when(delay_days > 0, F.lit("Yes"))
        .otherwise(F.lit("No"))
    )


def review_category(score: Column) -> Column:
    """NULL is 'No Review'; 4 or more 'Good'; 3 'Average'; anything else 'Poor'."""
    return (
        F.when(score.isNull(), F.lit("No Review"))
        .when(score >= 4, F.lit("Good"))
        .when(score == 3, F.lit("Average"))
        .otherwise(F.lit("Poor"))
    )


def normalized_status(status: Column) -> Column:
    return F.upper(F.trim(status))


def is_delivered(status: Column) -> Column:
    return F.when(normalized_status(status) == DELIVERED_STATUS, 1).otherwise(0)


def is_in_transit(status: Column) -> Column:
    return F.when(normalized_status(status).isin(IN_TRANSIT_STATUSES), 1).otherwise(0)


def is_delayed(status: Column, estimate: Column, as_of: Column) -> Column:
    """1 when ``as_of`` is past the estimate and the shipment is not delivered.

    A NULL estimate or status gives 0.
    """
    late = (as_of > estimate) & (normalized_status(status) != DELIVERED_STATUS)
    return F.when(late, 1).otherwise(0)
