"""Customer lifetime value analytics as composable Spark DataFrame jobs.

The package turns a table of retail sales lines into product and channel
summaries, a customer-by-period panel, lifetime and interpurchase statistics,
pseudo-churn labels, a logistic churn model and a discounted lifetime value
per customer.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL and MLlib, so Catalyst plans the work and the same code runs
on a laptop or a large cluster.

Subpackages:

* ``functions``  - column expressions shared by the operators
* ``sources``    - readers for the sales tables, tab-separated files and the feed
* ``operators``  - the table-level operators (exploration, panel, lifetimes, ...)
* ``plans``      - end-to-end jobs composed from the operators
* ``streaming``  - incremental feed ingestion with Structured Streaming
"""

__version__ = "0.1.0"
