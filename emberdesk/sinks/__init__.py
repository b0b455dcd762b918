"""Output sinks: atomically published tables, CSV snapshots and relational databases."""
