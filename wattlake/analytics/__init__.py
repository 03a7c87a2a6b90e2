"""Analyses of generation, demand and prices.

Each analysis takes raw market observations and uses only the latest version of each record. Shares are
always a ratio of sums, never a mean of ratios. Values are hourly, so summing MW gives MWh.
"""
