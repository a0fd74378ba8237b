"""clickweave: enrichment of wide tab-separated click logs on Spark.

Read raw click lines, keep one month of well-formed clicks, resolve six ID
columns to names from wide lookup exports, and write the result as text.

The main entry points:

- :func:`clickweave.sources.lines.scan_text_files` and
  :class:`clickweave.plans.tables.LineTables` open click lines and exports;
- :func:`clickweave.plans.jobs.enrich_month` builds the enrichment of one
  month with a policy from :mod:`clickweave.operators.enrich`;
- :mod:`clickweave.plans.warehouse` holds every job and report as a
  function of a session and a folder of line tables;
- :mod:`clickweave.streaming.files` runs the enrichment and the match counts
  over files as they land.
"""

from clickweave.operators.enrich import (
    KEEP_MISSING,
    KEEP_MISSING_ALL_MATCHES,
    KEEP_MISSING_LENIENT,
    RELATIONAL,
    VALID_ONLY,
    EnrichOptions,
    enrich,
)
from clickweave.plans.jobs import enrich_month, write_row_text, write_tsv_and_reload
from clickweave.plans.tables import LineTables
from clickweave.sources.lines import scan_line_table, scan_text_files

__all__ = [
    "KEEP_MISSING",
    "KEEP_MISSING_ALL_MATCHES",
    "KEEP_MISSING_LENIENT",
    "RELATIONAL",
    "VALID_ONLY",
    "EnrichOptions",
    "LineTables",
    "enrich",
    "enrich_month",
    "scan_line_table",
    "scan_text_files",
    "write_row_text",
    "write_tsv_and_reload",
]
