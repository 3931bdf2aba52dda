"""souqstar: a Spark warehouse and reporting pipeline for an online marketplace.

Raw order-system extracts are loaded into typed source tables, checked with
distributed integrity jobs, reshaped into a star schema (five dimensions and
a sales fact) and reported on, all as DataFrame transformations.
"""

__version__ = "0.1.0"
