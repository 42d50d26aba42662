"""Jobs that chain operators, persist intermediate tables and write results."""
