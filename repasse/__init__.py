"""Spark jobs for monthly payment exports of a cash-transfer benefit program.

The package reads the exports (raw semicolon lines or already split rows),
cleans them into a typed payment table and computes the program's figures:
totals, averages and rankings by state, municipality, month and
beneficiary, data-quality reports, benefit-status history, streaming
ingestion and a few models.  Every operator is a DataFrame transformation
built from Spark's own functions, so Catalyst plans it and the work runs on
the executors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "models", "queries"]
