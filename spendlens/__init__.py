"""Customer and campaign analytics for card purchases, as Spark jobs."""

from spendlens.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
