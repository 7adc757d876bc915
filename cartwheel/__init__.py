"""cartwheel: e-commerce warehouse analytics on Spark.

Raw shop tables (logins, signups, clickstream, orders, order lines, catalog,
order status log and refunds) become typed staging views, user, date and daily
product dimensions, and table operators for carts, pricing, order lifecycle and
refunds. Everything is expressed with the DataFrame API so Catalyst plans it.
"""

__version__ = "0.1.0"
