"""Ordermill is a Spark pipeline that turns raw order messages into a validated star-schema data mart."""

from ordermill.period import Period
from ordermill.session import build_session
from ordermill.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse", "build_session"]
