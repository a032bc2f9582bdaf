"""Input feed readers and job output tables."""
