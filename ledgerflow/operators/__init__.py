"""DataFrame-to-DataFrame transformations. None of them accesses user tables directly."""
