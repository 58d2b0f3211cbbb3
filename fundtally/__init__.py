"""Reconciliation of private-fund commitments on Spark.

A portfolio platform delivers a transaction ledger and holdings snapshots; advisory desks manually
maintain a register of investment instructions. This package reconciles the three sources, computes
each investment's unfunded capital, and reports which investments are open and why.
"""

__version__ = "0.1.0"
