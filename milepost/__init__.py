"""Portfolio and milestone analytics on Spark.

Reporting jobs over drug-development project tables: merge baseline history
with current plans, apply hand-kept corrections, measure cycle times and
slippage, pivot and rank milestones, attach KPI snapshots, publish nested
JSON and XML feeds, and load landed simulation manifests into dimension
tables with stable ids. Every operator is a function from DataFrames to a
DataFrame (or Column to Column) so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"
