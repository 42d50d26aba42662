"""Models over payment lines and municipalities, trained and applied with
Spark ML so fitting and scoring run on the executors."""
