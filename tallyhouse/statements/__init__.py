"""Bank statement files: parsing, loading, quarantine and completeness checks."""
