"""Reference SQL (DuckDB dialect) that states what some queries return, for testing."""
