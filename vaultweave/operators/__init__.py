"""DataFrame transformations that do not read or write vault tables."""
