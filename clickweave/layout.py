"""Record layouts of the click log and its six lookup exports.

Field positions are zero-based positions after splitting a line on tabs and
dropping trailing empty fields.  They describe the export format the jobs
receive and must stay exactly as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The marker that stands for a missing value in every input and TSV output.
NULL_MARKER = "\\N"

# Number of fields of a well-formed click line.
CLICK_WIDTH = 155

# The device ID that devices send when their own is switched off.
SHARED_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

# Position of the quoted event time in a click line.
EVENT_TIME_POS = 123

# The thirteen named click fields: (column name, position, export name).
CLICK_FIELDS: tuple[tuple[str, int, str], ...] = (
    ("campaign_id", 20, "CAMPAIGN_ID"),
    ("publisher_id", 15, "PUBLISHER_ID"),
    ("is_unique", 104, "IS_UNIQUE"),
    ("device_id", 68, "IOS_IFA"),
    ("device_id_hash", 70, "IOS_IFA_SHA1"),
    ("user_agent", 120, "USER_AGENT"),
    ("device_os", 109, "WURFL_DEVICE_OS"),
    ("device_os_version", 110, "WURFL_DEVICE_OS_VERSION"),
    ("sub_publisher_id", 35, "PUBLISHER_SUB_PUBLISHER_ID"),
    ("sub_site_id", 36, "PUBLISHER_SUB_SITE_ID"),
    ("sub_campaign_id", 37, "PUBLISHER_SUB_CAMPAIGN_ID"),
    ("country_id", 105, "COUNTRY_ID"),
    ("site_id", 19, "SITE_ID"),
)

CLICK_COLUMNS: tuple[str, ...] = tuple(name for name, _, _ in CLICK_FIELDS)
CLICK_POSITIONS: dict[str, int] = {name: pos for name, pos, _ in CLICK_FIELDS}


@dataclass(frozen=True)
class LookupLayout:
    """How one lookup export is read and which click key it resolves.

    lookup: the lookup's name in reports.
    export: the name of the export table holding its raw lines.
    name_pos: field holding the display name.
    width: exact field count a line must have, or None for any width.
    min_id_chars: lines whose ID field is shorter are skipped, or None.
    key_column: the click column whose value is looked up.
    name_column: the output column receiving the name.
    """

    lookup: str
    export: str
    name_pos: int
    width: int | None
    min_id_chars: int | None
    key_column: str
    name_column: str

    @property
    def key_pos(self) -> int:
        return CLICK_POSITIONS[self.key_column]


# The six lookups in the order the jobs join them.
LOOKUPS: tuple[LookupLayout, ...] = (
    LookupLayout("campaigns", "campaign_export", 5, 47, 2, "campaign_id", "campaign_name"),
    LookupLayout("publishers", "publisher_export", 6, None, None, "publisher_id", "publisher_name"),
    LookupLayout("sub_publishers", "sub_publisher_export", 2, None, None, "sub_publisher_id", "sub_publisher_name"),
    LookupLayout("sub_sites", "sub_site_export", 2, None, None, "sub_site_id", "sub_site_name"),
    LookupLayout("sub_campaigns", "sub_campaign_export", 2, 8, None, "sub_campaign_id", "sub_campaign_name"),
    LookupLayout("countries", "country_export", 2, None, None, "country_id", "country_name"),
)

LOOKUP_BY_NAME: dict[str, LookupLayout] = {lk.lookup: lk for lk in LOOKUPS}

# Columns of an enriched click, in output order.
ENRICHED_COLUMNS: tuple[str, ...] = (
    "campaign_name",
    "publisher_name",
    "is_unique",
    "device_id",
    "device_id_hash",
    "user_agent",
    "device_os",
    "device_os_version",
    "sub_publisher_name",
    "sub_site_name",
    "sub_campaign_name",
    "country_name",
    "site_id",
    "campaign_id",
    "publisher_id",
    "sub_publisher_id",
    "sub_site_id",
    "sub_campaign_id",
)

# The month the enrichment jobs select, start inclusive, end exclusive, and
# the folder of click files filed under it.
MONTH_START = dt.datetime(2014, 6, 1)
MONTH_END = dt.datetime(2014, 7, 1)
MONTH_GLOB = "2014/06/*.gz"


@dataclass(frozen=True)
class TimeRange:
    """A half-open range of event times, start inclusive, end exclusive."""

    start: dt.datetime
    end: dt.datetime


MONTH = TimeRange(MONTH_START, MONTH_END)
