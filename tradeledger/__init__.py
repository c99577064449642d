"""Trade accounts and stock analytics on Spark.

Ledgers, balances and statements for customers and suppliers; stock, reorder and
transfer reports across a store and its warehouses; catalogue search over part
supersession families; sales, purchase and staff reporting; and batch posting of
invoices, payments, transfers and master data as validated Spark jobs.
"""

__version__ = "0.1.0"
