"""ridestats: car-sharing usage and billing analytics on Spark.

Turns landed API responses and cached JSON documents into typed tables of
reservations, bills and vouchers, and reports per account (or over the whole
fleet) the ten usage metrics: reservations, distinct cars, trip and
pay-as-you-go minutes, minutes per year, invoice and voucher counts, money
spent, and free versus bought voucher minutes.

Every operator is a function from DataFrames to DataFrames built from Spark's
own column expressions, so Catalyst prunes, pushes down and fuses the work.
"""

__all__ = ["schemas"]
