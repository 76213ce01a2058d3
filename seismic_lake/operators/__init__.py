"""DataFrame-to-DataFrame operators: parsing, flattening, deduplication and reports."""
