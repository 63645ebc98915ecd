"""DataFrame-to-DataFrame operators, grouped by the work they belong to."""
