"""Online-shop data jobs on Spark.

The package reads the shop's operational tables (users, products, orders, order
lines, the category tree), replicates them into a snapshot store with cleaning,
type conformance and key checks, and builds the user-activity and
sales-by-category marts plus a set of reports, quality checks, streaming jobs and
models over the same tables.  Every job is a DataFrame plan that Spark optimises
and runs on the executors; no table data is collected on the driver.
"""

__version__ = "0.1.0"
