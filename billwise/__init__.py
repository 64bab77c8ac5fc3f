"""billwise: a Spark-native telecom billing warehouse.

It loads customers, products, subscriptions, usage, charges and payments;
checks their keys and business rules; keeps timestamped raw snapshots; rates
usage and prices charges; and builds dashboard and SQL-defined marts.  Every
job is a plain function from DataFrames to DataFrames, so Catalyst plans the
whole pipeline and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
