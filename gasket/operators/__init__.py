"""DataFrame operators: validation, lookups, keyed loads, warehouse, exports, analytics."""
