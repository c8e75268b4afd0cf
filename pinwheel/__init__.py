"""pinwheel: ingest, archive and clean social-media pin records on Spark, in batch and as a stream."""

__version__ = "0.1.0"
