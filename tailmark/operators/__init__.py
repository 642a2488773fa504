"""DataFrame transformations that process all portfolios or series at once."""
