"""Matching rules for gateway transfers and bank credits left unmatched by the daily reconciliation."""
