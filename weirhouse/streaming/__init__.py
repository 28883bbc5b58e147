"""Structured Streaming jobs over the webhook, stream state and CRM page logs.

Every job stores its tables and checkpoint under ``lake_dir``. By default it replays the existing
log and returns the final result. With ``follow`` set to a trigger interval, such as
'5 seconds', it instead keeps processing new files as they arrive in the log directory.
"""
