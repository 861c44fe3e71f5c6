"""Related entries, emotion profiles and viewer tables for archives of tagged transcripts, on Apache Spark."""

__version__ = "0.1.0"
