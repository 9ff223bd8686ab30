"""basketry: order analytics on Spark.

The package reads raw e-commerce order tables (accounts, products, shop_orders,
order_lines and the status_updates feed), repairs and audits them, loads a
Parquet warehouse, and answers business questions about revenue, returns,
product rankings, customer value, churn, cohorts and co-purchases.

Layout:

- ``sources``   reading and writing tables (Parquet, CSV, warehouse loads)
- ``functions`` column expressions shared by every job (revenue, dates, names)
- ``operators`` DataFrame -> DataFrame transformations, one per question
- ``plans``     jobs that read a folder of raw tables and run operators
- ``streaming`` Structured Streaming versions of the cleaning and revenue jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
