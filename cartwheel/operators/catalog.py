"""Catalog construction from a category listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.ids import assign_ids


def product_code(number) -> F.Column:
    """``PROD_`` and the number zero-padded to at least four digits."""
    return F.format_string("PROD_%04d", number)


def build_catalog(listing: DataFrame, order_col: str = "category_order") -> DataFrame:
    """Flatten a category listing into catalog rows with sequential product ids.

    ``listing`` has one row per category: ``product_category``, ``products``
    (an array of (product_name, product_price)) and ``order_col`` giving the
    category order. Elements are numbered 1, 2, 3 ... in category order, then
    list order, with the distributed dense numbering of ``assign_ids``; names
    and prices are copied unchanged and repeated names stay separate rows.
    """
    flat = listing.select(
        F.col(order_col).alias("_category_order"),
        "product_category",
        F.posexplode("products").alias("_pos", "_item"),
    ).select(
        "_category_order",
        "_pos",
        F.col("_item.product_name").alias("product_name"),
        "product_category",
        F.col("_item.product_price").cast("decimal(10,2)").alias("product_price"),
    )
    numbered = assign_ids(flat, [F.col("_category_order").asc(), F.col("_pos").asc()], start=0, id_col="_n")
    return numbered.select(
        product_code(F.col("_n")).alias("product_id"), "product_name", "product_category", "product_price"
    )
