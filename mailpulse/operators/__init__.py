"""DataFrame operators: classification, filters, aggregates, reports, merges."""
