"""ledgerlens: customer cash-flow analytics as Spark DataFrame jobs.

From a feed of bank transactions the library computes monthly inflow and
outflow, per-customer activity and history features, time-series statistics
and data profiles; prunes correlated features; trains and applies models that
estimate each customer's monthly flows with lower and upper bounds; and reports
their accuracy for new and returning customers.

Every operator is a function from DataFrames to DataFrames, so Catalyst sees
one declarative plan per job.  The named, runnable analyses live in
:mod:`ledgerlens.jobs`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
