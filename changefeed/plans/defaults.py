"""Default parameters of the reporting jobs.

Reports depend on a reporting instant. Jobs take it as ``as_of``; the default
below pins reruns to one instant so repeated runs agree. Production callers
pass the wall clock (``changefeed.functions.timecols.utc_now()``).
"""

# Reporting instant (UTC) used when a caller passes none.
DEFAULT_AS_OF = "2026-02-18 12:00:00"

# Default range of the raw-table and lake repair jobs: [since, until) in UTC.
DEFAULT_SINCE = "2026-02-01 00:00:00"
DEFAULT_UNTIL = "2026-02-08 00:00:00"

# Raw table that folder loads append to.
DEFAULT_TARGET_TABLE = "recentchanges"

# Location prefix whose notices the loader accepts.
DEFAULT_ALLOWED_PREFIX = "gs://chg-lake-prod-4417/stream/"

# Locations that the dry run of folder loads accepts.
DEFAULT_PLANNED_PREFIX = "gs://chg-lake-prod-4417/stream/dt=2026-02-"

# First day of the first week whose new editors are followed.
DEFAULT_FIRST_WEEK = "2026-01-05"
