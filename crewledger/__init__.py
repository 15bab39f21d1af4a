"""Workforce data pipelines on Spark: ingest HR feeds into tables, keep them up to date and build reports."""

from crewledger.session import build_session
from crewledger.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
