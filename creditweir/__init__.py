"""Spark pipelines that build analytics and ML tables from credit evaluation change events."""

from creditweir.session import build_session, configure
from creditweir.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "configure"]
