"""Domain jobs. Each query function takes ``(spark, tables_dir, ...)``, reads the
landed tables under ``tables_dir`` and returns its result as a DataFrame; job
entry points that write outputs take explicit paths."""
