"""Single-precision replay of the old live job's printed forecasts.

Archived forecast records were computed in single precision: prices, pattern
means, deviations and price changes were 32-bit floats, squared deviations and
cross products were rounded to 32 bits before being summed in double precision,
the threshold 0.7 was itself a 32-bit float, and change totals were accumulated
in 32 bits in candidate order. This job scores the live policy that way, in the same
blocks as the double-precision forecast, so its records can be compared
digit for digit with archived ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from shapecast.operators.products import summarize_firings_single
from shapecast.plans.forecast import ForecastConfig, live_firings, number_ticks, usable_prices
from shapecast.plans.reports import forecast_records


def single_threshold(threshold: float) -> float:
    """The threshold as the archived job held it: rounded to a 32-bit float."""
    return float(np.float32(threshold))


def forecast_float32_parity(raw: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Keyed JSON forecast records as the single-precision job printed them."""
    numbered = number_ticks(raw)
    out = summarize_firings_single(
        live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, cfg.horizon,
        max_history=cfg.history, start_key="slot", ids=["partition", "offset"], threshold=single_threshold(cfg.threshold),
    )
    return forecast_records(out, ["partition", "offset"])
