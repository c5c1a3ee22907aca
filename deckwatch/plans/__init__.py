"""Named jobs: functions of (spark, tables_dir) returning a DataFrame."""
