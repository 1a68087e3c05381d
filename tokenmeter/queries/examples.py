"""Default dates and times that make the built-in queries reproducible when called from Python.

The CLI never uses these defaults: it uses the current time or requires an explicit value.
"""

from datetime import UTC, date, datetime, timedelta

# Reference timestamp for reports.
AS_OF = datetime(2024, 1, 25, 18, tzinfo=UTC)

# Train/test split date. The test period starts here, with the last full week before AS_OF.
MODEL_CUTOFF = date(2024, 1, 15)

# Backfill date range.
BACKFILL_FROM = date(2023, 10, 1)
BACKFILL_THROUGH = date(2024, 1, 24)

# Ingestion-time boundaries between incremental rollup loads.
LOAD_BOUNDARIES = (datetime(2024, 1, 20, tzinfo=UTC), datetime(2024, 1, 25, tzinfo=UTC))

# The schedule and the live replay both span the first midnight after AS_OF.
_MIDNIGHT = datetime(2024, 1, 26, tzinfo=UTC)
FIRST_TICK = _MIDNIGHT - timedelta(minutes=10)
LAST_TICK = _MIDNIGHT + timedelta(minutes=5)
LIVE_TICKS = (AS_OF, AS_OF + timedelta(minutes=5), _MIDNIGHT)

# First and last billing close dates.
FIRST_CLOSE = date(2023, 11, 1)
LAST_CLOSE = date(2024, 3, 1)
