"""Relational operators that stay parallel under data skew."""
