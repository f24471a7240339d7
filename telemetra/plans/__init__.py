"""Query entry points: one function per query, taking (spark, data_dir)."""
