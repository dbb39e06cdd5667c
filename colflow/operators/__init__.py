"""DataFrame-to-DataFrame operators: sorting and grouping, records, maps and nested data."""
