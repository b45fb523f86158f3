"""Business parameters shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field
from datetime import date, timedelta
from typing import Any

# Canonical spending categories and their known misspellings (lowercase).
CATEGORIES = (
    "Dining",
    "Travel",
    "Fuel",
    "Shopping",
    "Entertainment",
    "Grocery",
    "Electronics",
    "Healthcare",
    "Lifestyle",
)
CATEGORY_TYPOS = {
    "diningg": "Dining",
    "shoping": "Shopping",
    "electronic": "Electronics",
}

# Placeholder for a missing category, city or income band.
UNKNOWN = "Unknown"


def month_label(day: date) -> str:
    """Format ``day`` as ``yyyy-MM``."""
    return f"{day.year:04d}-{day.month:02d}"


@dataclass(frozen=True)
class DefectRates:
    """Defect injection rates: a fraction of records for missing values, and a record count for other defects."""

    missing_income_share: float = 0.025
    missing_city_share: float = 0.02
    invalid_categories: int = 20
    duplicate_rows: int = 100
    orphan_merchants: int = 60
    orphan_campaigns: int = 60
    negative_amounts: int = 15
    extreme_amounts: int = 25
    bad_dates: int = 10

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError("A defect rate cannot be negative")


@dataclass(frozen=True)
class Settings:
    """Reporting window, categories and thresholds. Jobs use ``end`` as the as-of date, never the system clock.

    Attributes:
        start: First day of the reporting window.
        end: Last day of the reporting window and the reference date for recency.
        categories: Valid merchant categories.
        category_typos: Mapping from misspellings to canonical categories.
        currency: Currency of all amounts.
        margin_rate: Fraction of campaign revenue that counts as margin.
        recent_days: Lookback period for recent purchases, in days before ``end``.
        iqr_multiplier: Multiplier ``k`` in the outlier threshold ``Q3 + k * IQR``.
        high_severity_fences: Multiple of the outlier threshold above which an outlier is high severity.
        revenue_drop_pct: Month-over-month percentage drop in revenue that raises an anomaly flag.
        redemption_drop_pct: Month-over-month percentage drop in redemption rate that raises an anomaly flag.
        weak_min_engaged: Minimum engaged interactions required to classify a campaign as low-performing.
        strong_min_engaged: Minimum engaged interactions required to classify a campaign as high-performing.
        strong_min_rate: Minimum redemption rate of a high-performing campaign.
        strict_funnel: Whether a missing impression also invalidates engagement and redemption.
        drop_unknown_buyers: Whether cleaning rejects purchases whose customer is not in the customers table.
        defects: Defect injection rates for data quality testing.
        seed: Seed for all pseudo-random operations.
    """

    start: date = date(2025, 8, 1)
    end: date = date(2026, 7, 31)
    categories: tuple[str, ...] = CATEGORIES
    category_typos: Mapping[str, str] = field(default_factory=CATEGORY_TYPOS.copy)
    currency: str = "INR"
    margin_rate: float = 0.15
    recent_days: int = 90
    iqr_multiplier: float = 3
    high_severity_fences: float = 5
    revenue_drop_pct: float = 30
    redemption_drop_pct: float = 25
    weak_min_engaged: int = 30
    strong_min_engaged: int = 50
    strong_min_rate: float = 0.5
    strict_funnel: bool = False
    drop_unknown_buyers: bool = False
    defects: DefectRates = DefectRates()
    seed: int = 42

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The reporting window starts on {self.start}, after its end on {self.end}"
            )
        if not self.categories:
            raise ValueError("At least one category is needed")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON or TOML. Dates may be ISO 8601 strings."""
        kwargs = dict(config)
        for key in ("start", "end"):
            if isinstance(kwargs.get(key), str):
                kwargs[key] = date.fromisoformat(kwargs[key])
        if "categories" in kwargs:
            kwargs["categories"] = tuple(kwargs["categories"])
        kwargs["defects"] = DefectRates(**kwargs.get("defects", {}))
        return cls(**kwargs)

    @property
    def recent_from(self) -> date:
        """Start date of the lookback period for recent purchases."""
        return self.end - timedelta(days=self.recent_days)

    def start_of_last(self, months: int) -> date:
        """Return the first day of the last ``months`` calendar months, including the month of ``end``."""
        year, month_index = divmod(self.end.year * 12 + self.end.month - months, 12)
        return date(year, month_index + 1, 1)

    @property
    def months(self) -> list[str]:
        """All months that overlap the reporting window, as ``yyyy-MM``."""
        num_months = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        return [
            month_label(self.start_of_last(months))
            for months in range(num_months, 0, -1)
        ]

    @property
    def clean_categories(self) -> tuple[str, ...]:
        """All possible merchant categories after cleaning."""
        return (*self.categories, UNKNOWN)


DEFAULTS = Settings()
