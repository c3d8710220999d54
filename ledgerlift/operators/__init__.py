"""DataFrame transformations and their fitted statistics."""
