"""The four daily reports and their underlying views, for one or more days."""
