"""DataFrame operators: keys, constraints, star joins and reports."""
