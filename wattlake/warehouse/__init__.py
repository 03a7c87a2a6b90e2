"""Warehouse layer: staging tables, the date dimension, fact tables and the jobs that write them."""
