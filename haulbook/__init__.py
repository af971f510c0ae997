"""Haulbook: PySpark data pipelines for a freight back office."""

from haulbook.operators.scratch import scratch_scope
from haulbook.session import build_session
from haulbook.sources.catalog import Catalog
from haulbook.sources.snapshot import Snapshot, Tables
from haulbook.sources.warehouse import Warehouse

__all__ = [
    "Catalog",
    "Snapshot",
    "Tables",
    "Warehouse",
    "build_session",
    "scratch_scope",
]
