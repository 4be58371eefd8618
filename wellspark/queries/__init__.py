"""Predefined queries: functions that take a SparkSession and an input folder and return a DataFrame.

A query that wraps a load runs it against a new scratch target and returns the result, so it acts
as a dry run that does not modify any real table. To load a real target, call the functions in
``wellspark.jobs`` or use the command line.
"""

from datetime import date

from wellspark.settings import Settings

# Queries default to a fixed run date so that their results are reproducible.
DEFAULT_SETTINGS = Settings(run_date=date(2023, 2, 2))
