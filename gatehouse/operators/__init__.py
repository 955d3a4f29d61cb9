"""DataFrame operators: contracts, landed pages, tables, statistics, batches and payloads."""
