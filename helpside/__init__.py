"""Head-to-head basketball analytics on Spark: from saved pages to defender profiles."""

from helpside.operators.league import League
from helpside.rules import Rules
from helpside.session import build_session
from helpside.sources.warehouse import Warehouse

__all__ = ["League", "Rules", "Warehouse", "build_session"]
