"""Spark jobs for an insurance sales-commission back office.

The package stages policy, receipt and transaction feeds; resolves products,
commission rates and the sales hierarchy as of any date; produces month-end
commission, settlement and points reports; and audits, reconciles and repairs
the portfolio.  Every job is a function from DataFrames to DataFrames, so
Catalyst sees one declarative plan per report.

Layout:

* ``sources``   declared schemas and readers for the domain tables
* ``functions`` reusable ``Column`` expressions (dates, text, identifiers)
* ``operators`` generic relational building blocks (as-of join, latest
  version per key, dense ids, null-aware anti-join, versioned table writes)
* ``plans``     the business jobs: reports, audits, loading, lookups
* ``streaming`` the load-control state machine over arriving file events
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
