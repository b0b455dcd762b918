"""Default values for parameters shared across jobs."""

from datetime import date

from emberdesk.functions.geometry import BoundingBox

# The state monitored for fires and cases: its name in the feeds, postal abbreviation and
# bounding box.
STATE = "BAHIA"
STATE_CODE = "BA"
STATE_BOX = BoundingBox(south=-19, north=-8, west=-47, east=-37)

# Earliest year available in the yearly feed.
FIRST_YEAR = 2003

# Start date for gazette collection.
FIRST_GAZETTE_DAY = date(2022, 9, 9)

# Extraction date of the source tables. Jobs never read the system clock, which keeps runs
# reproducible; scheduled runs pass their own date.
AS_OF = date(2025, 10, 20)

# Codes of the areas in "the unit", the group of areas tracked by the routing report.
UNIT_AREAS = ("0025", "0054", "0085", "0198", "0199", "0200", "0278", "0279")

# Acronyms of the front desks and the automated process, whose handovers set no meaningful status.
SKIPPED_ACRONYMS = ("ATEND", "SYS")
