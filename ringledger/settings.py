"""Business constants shared by the loads and the reports.

Tracked numbers and queues are not hardcoded: they are configured in the ``tracked_numbers`` and
``tracked_queues`` tables.
"""

# The queue labels that the KPIs report on.
LABELS = ("english", "french", "ai")

# The label for queues that handle overflow calls from the language queues.
OVERFLOW_LABEL = "ai"

# (label, keywords) rules matched against queue descriptions. The first matching rule applies.
LABEL_RULES = (
    ("ai", ("overflow", "ai")),
    ("french", ("french", "francais")),
    ("english", ("english",)),
)
UNKNOWN_LABEL = "unknown"

# Queue reports cover 08:00:00 to 16:59:59, local wall-clock time.
OPENING_HOUR = 8
CLOSING_HOUR = 17

# A day requires manual review if its two feeds differ by more than this percentage.
DRIFT_THRESHOLD_PCT = 2.0

# An ingestion batch name is this prefix followed by the target date.
BATCH_PREFIX = "daily-"

# The ID of the ``trust_state`` row that records whether the metrics are approved for use.
TRUST_ROW_ID = 1

# Caller names that indicate an anonymous caller.
WITHHELD_NAMES = ("", "Anonymous")
