"""DataFrame transformations driven by a table's schema and key."""
