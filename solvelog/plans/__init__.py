"""Named jobs. Each takes (spark, data_dir) where data_dir holds the stored tables as Parquet,
builds one DataFrame plan and returns it. Jobs that write do so under the session's shared
checkpoint folder, never into data_dir."""
