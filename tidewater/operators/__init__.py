"""DataFrame -> DataFrame operators: quality, filters, listings, statistics, run logs, storage."""
