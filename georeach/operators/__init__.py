"""DataFrame-to-DataFrame operators: joins, aggregations, windows and rankings."""
