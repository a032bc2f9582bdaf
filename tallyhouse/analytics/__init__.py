"""Volumes, limits, positions and risk signals derived from the ledger, gateway and bank feeds."""
