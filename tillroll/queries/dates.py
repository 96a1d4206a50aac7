"""Default dates for query parameters."""

from datetime import date

RUN_DATE = date(2025, 1, 1)

# Predict from the start of the last full quarter so results can be backtested against actuals.
LAST_QUARTER_START = date(2024, 10, 1)

# Labelled transactions received on or after this date form the anomaly classifier's test set.
VERDICT_TEST_START = date(2024, 7, 1)
