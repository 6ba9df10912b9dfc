"""Analytics for online marketplace data, written as Spark jobs."""

from marketloom.marketplace import Marketplace
from marketloom.session import build_session

__all__ = ["Marketplace", "build_session"]
