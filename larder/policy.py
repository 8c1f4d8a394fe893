"""Business rules of the store, gathered in one place.

The numbers are the store's inventory policy: the default reorder threshold, what counts as overstock, how far
back the demand history looks, how far ahead the forecast runs and how reorder quantities are padded. Every
operator takes a :class:`Policy` (default :data:`DEFAULT_POLICY`) instead of hard-coding them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Reorder threshold used when a product has none.
    default_threshold: int = 10
    # Overstock: stock above this multiple of the threshold and above the floor.
    overstock_factor: int = 5
    overstock_floor: int = 50
    # The quick lookup calls a product well stocked above this fixed level.
    well_stocked_level: int = 10
    # Demand history: days before the reporting date (90 gives 91 dates).
    lookback_days: int = 90
    # Shortest gap-filled history the seasonal model is fitted on.
    min_history_days: int = 14
    # Forecast horizon in days, and the first-week window of it.
    horizon_days: int = 28
    week_days: int = 7
    # Upper bound of a daily forecast; a model reaching the divergence level falls back to the mean.
    demand_cap: float = 999999.99
    divergence_level: float = 999999.0
    # Reorder policy: safety stock as a share of first-week demand, and the minimum order as a
    # multiple of the threshold.
    safety_ratio: float = 0.2
    min_order_multiple: int = 2
    # Decimal places that reorder arithmetic is rounded to before comparing and rounding up.
    reorder_rounding: int = 6
    # Forecast board: days after the reporting date that count as "next week" (8 dates inclusive),
    # and the pending quantity above which a reorder is urgent.
    board_window_days: int = 7
    urgent_quantity: int = 20
    # Lookback of the "Last 7 Days" sales register period.
    register_days: int = 7
    # Default cost of a drafted purchase line as a share of the selling price.
    draft_cost_ratio: float = 0.70
    # Length of top-k lists on the dashboard.
    top_k: int = 5
    # Health score above which the inventory is called healthy.
    healthy_score: int = 70


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class SavedViews:
    """The store's saved report views: the searches and filters its standard reports open with.

    Every report job takes these as parameters; the defaults below are the views the store has saved.
    """

    catalog_search: str = "tea"
    catalog_category: str = "Beverages"
    lookup_term: str = "chai"
    board_search: str = "milk"
    featured_product: str = "Sunvale Toned Milk 1 L"
    alert_type: str = "All"
    alert_severity: str = "High"
    sales_period: str = "Last 7 Days"
    sales_search: str = "12"
    purchase_search: str = "riverbend"
    purchase_status: str = "PENDING"


SAVED_VIEWS = SavedViews()

# Reporting date and posting time the packaged jobs use unless told otherwise: the close of the
# current trading period of the store's data.
DEFAULT_AS_OF = dt.date(2031, 3, 31)
DEFAULT_NOW = dt.datetime(2031, 3, 31, 18, 0, 0)

# Fixed-date national holidays used as calendar regressors: 26 January, 15 August and 2 October,
# as (month, day).
FIXED_HOLIDAYS = ((1, 26), (8, 15), (10, 2))

# Status and type codes stored in the tables.
PENDING = "PENDING"
RECEIVED = "RECEIVED"
SALE = "SALE"
PURCHASE = "PURCHASE"
MODEL_TYPE = "SARIMA"
