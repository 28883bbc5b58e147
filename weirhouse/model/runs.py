"""Statuses and allowed transitions for sync runs and live streams."""

PENDING = "PENDING"
RUNNING = "RUNNING"
PAUSED = "PAUSED"
FAILED = "FAILED"
CANCELLED = "CANCELLED"
COMPLETED = "COMPLETED"

# Streams in these states cannot ingest now but may later, so their messages are buffered.
BUFFERING_STATUSES = (PENDING, PAUSED, FAILED)
LIVE_STATUSES = (RUNNING, *BUFFERING_STATUSES)

# Maps each target status to the statuses a run may transition from.
ALLOWED_PREVIOUS_STATUSES = {
    RUNNING: (PENDING, PAUSED, FAILED),
    PAUSED: (RUNNING,),
    FAILED: (PENDING, RUNNING),
    CANCELLED: (PENDING, RUNNING, PAUSED, FAILED),
    COMPLETED: (RUNNING,),
}
