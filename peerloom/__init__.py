"""Learning analytics for schools that use peer review, built on Apache Spark."""

from peerloom.session import build_session
from peerloom.sources.dataset import Dataset, open_tables
from peerloom.sources.tables import Tables

__all__ = ["Dataset", "Tables", "build_session", "open_tables"]
