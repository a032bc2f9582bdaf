"""Data quality checks for the input feeds and reconciliation control totals."""
