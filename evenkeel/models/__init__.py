"""Models of order size, demand and product assortment.

Predictive jobs train only on orders dated before ``cutoff`` and return their predictions
alongside the later actuals, so they can be evaluated on holdout data.
"""

from datetime import date

DEFAULT_CUTOFF = date(2024, 4, 8)
DEFAULT_HORIZON_DAYS = 14
