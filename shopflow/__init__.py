"""shopflow: turn a product-review feed into a validated online-shop database on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - reading the feed and stored tables, literal lookup tables, writing and
                  committing tables in a shared folder.
* ``functions`` - column expressions (text folding, repeatable random draws, run time).
* ``operators`` - reusable relational building blocks (list unpacking, dense keys,
                  allow-list matching, data-quality checks, graph components, sketches).
* ``plans``     - the jobs a data team runs: staging, normalizing, generating shop
                  activity, the whole load, audits and reports.
* ``streaming`` - the incremental (Structured Streaming) versions of staging and of the
                  order feeds.
"""

from shopflow.context import RunContext

__all__ = ["RunContext"]
