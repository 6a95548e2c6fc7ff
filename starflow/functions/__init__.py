"""Column functions: typed cleaning of landed text and lineage columns."""
