"""Reconciliation of a wallet ledger, a collection gateway and bank statements on Apache Spark."""

__version__ = "0.1.0"
