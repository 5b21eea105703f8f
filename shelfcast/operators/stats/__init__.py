"""Classical statistics. Spark aggregates rows to moments; only those are collected to the driver."""
