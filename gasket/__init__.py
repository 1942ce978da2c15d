"""gasket: Spark jobs for a distributor of returnable gas cylinders.

The package loads web-form submissions (customers, orders, deliveries,
complaints and resolutions) into an operational store, builds a star schema
of sales, inventory and logistics facts, publishes monthly extracts, answers
SQL and summary-statistics questions and trains a price model.  Every step is
a DataFrame plan; nothing is collected to the driver except small
metadata.
"""

__all__ = ["session", "store"]
