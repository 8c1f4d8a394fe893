"""Inventory analytics and replenishment on Spark.

From a store's catalog, vendors, sales, purchase orders and signed stock ledger, the package computes stock levels,
shortage and overstock alerts, sales and purchasing registers, per-product demand forecasts and reorder quantities,
and applies batches of sales, multi-vendor purchase orders and catalog changes. Every operator is a function from
DataFrames to DataFrames over the whole catalog at once; ``larder.plans`` wires them into runnable jobs.
"""
