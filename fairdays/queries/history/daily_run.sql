{{after_daily_run}}
