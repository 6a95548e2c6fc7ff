"""End-to-end plans: the fact build, the warehouse catalog and the cold path."""
