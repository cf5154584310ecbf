"""DataFrame transformations, each of which processes all symbols at once."""
