"""Default service settings. Jobs accept overrides as keyword arguments."""

from datetime import timedelta

# Sliding window size, slide interval, and grace period for late events after a window ends.
WINDOW_SIZE = timedelta(seconds=300)
WINDOW_SLIDE = timedelta(seconds=60)
WINDOW_GRACE = timedelta(seconds=60)

# Time to live for a metrics store row, measured from its last set operation.
METRICS_TTL = timedelta(seconds=3600)

# Maximum number of videos in a trending list.
TRENDING_LIMIT = 10

# Monitoring: check interval, lookback window and alert thresholds.
CHECK_INTERVAL = timedelta(seconds=60)
CHECK_LOOKBACK = timedelta(seconds=300)
LATENCY_THRESHOLD_MS = 1000.0
ERROR_THRESHOLD_PERCENT = 1.0

# Maximum inactivity gap within a viewing session.
SESSION_GAP = timedelta(seconds=1800)
