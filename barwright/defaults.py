"""Default lookbacks and limits. Lookbacks are measured in bars per ticker, not calendar days."""

# Window sizes for the average true range (ATR) and the 52-week range, including the current bar.
ATR_BARS = 21
YEAR_BARS = 251

# ATR multiplier for the distance from the Keltner channel's middle line to each band.
BAND_WIDTH = 2

# Number of daily returns compounded into each period return.
HORIZONS = {"one_week": 3, "one_month": 19, "one_quarter": 61, "one_year": 250}

# Number of closing prices in each trailing price array.
ARRAY_LENGTHS = {"one_month": 21, "one_quarter": 63}

# Backfill period for a ticker with no stored history, and lookback period for charts.
BACKFILL_YEARS = 5
CHART_MONTHS = 6

# Bar interval, lookback period and rate limit for intraday polling.
INTRADAY_INTERVAL = "5m"
INTRADAY_PERIOD = "7d"
POLL_LIMIT = 50

# Allowed lateness of a feed row, relative to its event time.
MAX_DELAY = "1h"

# Minimum number of returns required for a regression, correlation or classification.
MIN_RETURNS = 61

# Absolute tolerance for price comparisons, to allow for floating-point error.
TOLERANCE = 1e-9

# Decimal places for ranking returns and correlations, so floating-point error cannot break ties.
RANK_DECIMALS = 9

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
