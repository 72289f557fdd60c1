"""Constants shared by several plans."""

from datetime import date

from ridelake.functions.geo import Box

# Replayed rides use a fixed processing day so that runs are reproducible.
REPLAY_DAY = date(2025, 3, 20)
# The processing day used by single-day plans.
REPORT_DAY = date(2025, 2, 3)

CITY_CENTRE = Box(-74.02, -73.93, 40.70, 40.80)
