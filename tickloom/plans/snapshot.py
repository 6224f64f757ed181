"""Default timestamps for the built-in queries, specific to one recorded market snapshot.

Queries take their timestamps as keyword arguments; override them to run on a different dataset.
"""

from datetime import UTC, datetime

NOW = datetime(2026, 11, 3, 20, 0, tzinfo=UTC)

WINDOW_START = datetime(2026, 10, 30, 19, 50, tzinfo=UTC)
WINDOW_END = datetime(2026, 11, 3, 19, 50, tzinfo=UTC)

REPLAY_START = datetime(2026, 11, 2, 19, 50, tzinfo=UTC)
REPLAY_END = datetime(2026, 11, 3, 19, 55, tzinfo=UTC)

RESTART_AT = datetime(2026, 11, 3, 19, 55, 15, tzinfo=UTC)

VALIDATION_START = datetime(2026, 11, 2, tzinfo=UTC)
PREDICTION_START = datetime(2026, 11, 3, tzinfo=UTC)
