"""Jobs that write to a warehouse: loads, builds, quality-gated runs, incremental updates and backfills."""
