"""Load, audit and repair the master table, which has one row per post and day."""
