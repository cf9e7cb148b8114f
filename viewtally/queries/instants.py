"""Default reference timestamps for the predefined queries."""

from datetime import UTC, date, datetime

# Snapshot time of the stored tables, and the end of the logs recorded after it.
SNAPSHOT_TIME = datetime(2024, 3, 15, tzinfo=UTC)
LOG_END = datetime(2024, 3, 15, 12, tzinfo=UTC)

# The range retained only as hourly rollups, and the start of the stored events.
HISTORY_FIRST_HOUR = datetime(2024, 2, 1, tzinfo=UTC)
HISTORY_LAST_HOUR = datetime(2024, 2, 29, 23, tzinfo=UTC)
EVENTS_START = datetime(2024, 3, 1, tzinfo=UTC)

CLEANUP_TIME = datetime(2024, 3, 15, 3, 30, tzinfo=UTC)

# Train/test cutoffs: models are trained on earlier data and evaluated on the rest.
MODEL_SPLIT = datetime(2024, 3, 12, tzinfo=UTC)
FORECAST_START = date(2024, 2, 23)

# Time range for jobs that require one but should process all data.
ALL_TIME = (datetime(1, 1, 1, 1, tzinfo=UTC), datetime.max.replace(tzinfo=UTC))
