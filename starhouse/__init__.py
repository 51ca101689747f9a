"""starhouse: a Spark-native sales warehouse.

Raw CRM and ERP feeds are reloaded into bronze, cleaned into silver and
published as a gold star schema (customers, products, calendar, sales fact),
with customer and product reports, analyses, dashboard measures and
data-quality jobs on top, all as DataFrame functions.
"""

__version__ = "0.1.0"
