"""Job-market analytics on Spark.

Loads job offers, the company register and the geography reference, cleans and
deduplicates them, links each offer to its employer and place of work, and
publishes the tables behind a hiring dashboard: where data jobs are, at which
companies and at what salaries, with quality checks and safe incremental loads.
"""

__version__ = "0.1.0"
