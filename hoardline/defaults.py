"""Fixed values shared by the operators and their runners.

Times are epoch milliseconds in UTC.  The runners in ``hoardline.plans`` report as of
``REPORT_NOW`` unless they are given another instant, so two runs over the same tables
always agree; no operator reads the clock.
"""

DAY_MS = 86_400_000
MINUTE_MS = 60_000

# The as-of instant the runners use by default: 2025-07-01T00:00:00Z.
REPORT_NOW = 1_751_328_000_000

# The months that the occupancy report covers by default: the year before REPORT_NOW.
OCCUPANCY_MONTHS = ("2024-07", "2025-06")

# Renewal horizon of the dashboard's "expiring soon" count.
RENEWAL_HORIZON_MS = 30 * DAY_MS
# How long a queued image may wait before the queue drops it.
QUEUE_RETENTION_MS = 7 * DAY_MS
# A session lasts seven days from its sign-in.
SESSION_MS = 7 * DAY_MS
# A second-factor challenge lasts five minutes.
CHALLENGE_MS = 300_000
# Five failed passwords lock an account for fifteen minutes.
LOCK_AFTER_FAILURES = 5
LOCK_MS = 900_000
# Wrong codes that burn a challenge.
CHALLENGE_MAX_WRONG = 5
# Sampling tick and the fixed local-time offset of the sampler (minutes east of UTC).
TICK_MS = 900_000
LOCAL_OFFSET_MINUTES = 330
# Peak hours used when a board gives none.
DEFAULT_PEAK_HOURS = [8, 9, 14, 17, 18]
# Insight refresh: enough history, stale by age or by new readings.
INSIGHT_MIN_READINGS = 5
INSIGHT_MAX_AGE_MS = 7 * DAY_MS
INSIGHT_NEW_READINGS = 20
INSIGHT_DIGEST_ROWS = 200
INSIGHT_MAX_CHARS = 2_000
# Caps of the listing feeds and histories.
PUBLIC_FEED_ROWS = 1_000
ADMIN_FEED_ROWS = 500
AUDIT_FEED_ROWS = 100
HISTORY_ROWS = 500
SUGGESTION_ROWS = 10
TOP_AREAS = 8
