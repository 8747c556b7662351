"""Business vocabulary shared by the classifiers and the checks.

One frozen object feeds both the cohort rule and the source-mapping check, so the two
lists cannot drift apart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lead sources whose leads form the "intent" cohort; any other value, NULL included, is
# "prospecting".  Matching is exact: no trimming, no case folding.
INTENT_SOURCES = ("intent_vendor_a", "intent_vendor_b", "intent_vendor_c")

# Prospecting sources that the cohort rule knows about (used by the source-mapping check).
PROSPECTING_SOURCES = ("prospecting_platform_a", "prospecting_platform_b", "prospecting_platform_c")

# Recipient address suffixes, tested case-insensitively at the end of the address.
GMAIL_SUFFIX = "@gmail.com"
PERSONAL_SUFFIXES = (
    "@yahoo.com",
    "@aol.com",
    "@hotmail.com",
    "@outlook.com",
    "@icloud.com",
    "@protonmail.com",
)

# The five recipient classes, in rule order.
RECIPIENT_CLASSES = (
    "gmail_personal",
    "personal",
    "gmail_workspace_business",
    "ms_m365_business",
    "business",
)

# Industry vocabulary: vertical -> raw vendor values mapped to it.  Exact match only;
# anything else (NULL, 'SaaS', ' legal', ...) is "other".
INDUSTRY_VERTICALS = {
    "tech_it": ("software", "saas", "tech", "information technology"),
    "manufacturing": ("manufacturing", "industrial", "factories"),
    "healthcare": ("healthcare", "medical", "clinic", "pharma"),
    "b2c_trades": ("construction", "contracting", "trades_b2c"),
    "b2b_pro_services": ("consulting", "legal", "accounting", "b2b_services"),
    "transport_logistics": ("logistics", "transport", "shipping", "trucking"),
}
OTHER_INDUSTRY = "other"

COHORTS = ("intent", "prospecting")

# The six cube dimensions, in output order.
CUBE_DIMENSIONS = (
    "send_week",
    "cohort_type",
    "sender_esp",
    "recipient_class",
    "lead_source",
    "industry",
)

# The additive cube counts, in output order.
CUBE_COUNTS = ("sends", "human_replies", "auto_replies", "opportunities", "bounces")

# A cell, the unit of the monitoring analyses.
CELL = ("cohort_type", "sender_esp", "recipient_class", "lead_source")


@dataclass(frozen=True)
class Taxonomy:
    """Classification vocabulary; pass a modified copy to classify differently."""

    intent_sources: tuple[str, ...] = INTENT_SOURCES
    prospecting_sources: tuple[str, ...] = PROSPECTING_SOURCES
    gmail_suffix: str = GMAIL_SUFFIX
    personal_suffixes: tuple[str, ...] = PERSONAL_SUFFIXES
    industry_verticals: dict = field(default_factory=lambda: dict(INDUSTRY_VERTICALS))

    @property
    def known_sources(self) -> tuple[str, ...]:
        return self.intent_sources + self.prospecting_sources


DEFAULT_TAXONOMY = Taxonomy()


@dataclass(frozen=True)
class ReportDefaults:
    """Default parameters of the standard jobs.

    ``as_of`` is the day the send log was extracted; the report window is three whole
    Monday-to-Sunday weeks before it.
    """

    as_of: dt.date = dt.date(2025, 12, 29)
    window_start: dt.date = dt.date(2025, 12, 1)
    window_end: dt.date = dt.date(2025, 12, 21)
    all_time_start: dt.date = dt.date(2025, 1, 1)
    all_time_end: dt.date = dt.date(2025, 12, 31)
    as_of_sync: dt.datetime = dt.datetime(2025, 12, 1, 0, 0, 0)


DEFAULTS = ReportDefaults()
