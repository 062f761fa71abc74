"""Reports: functions that transform the archive, the history or the feeds into a result table."""
