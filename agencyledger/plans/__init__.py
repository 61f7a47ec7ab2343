"""Business jobs: reports, audits, loading, lookups and table maintenance.

Each job is a function of DataFrames (and plain parameters) returning a
DataFrame; ``agencyledger.plans.runs`` reads the tables from a folder and
calls them.
"""
