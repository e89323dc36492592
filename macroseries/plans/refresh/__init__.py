"""End-to-end pipeline from the source to validated fact tables, run as one Spark application."""
