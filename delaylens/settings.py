"""Permit preset: the column names, periods and constants of the approvals data.

Operators take column names as arguments; this module gathers the values the
permit-approval jobs pass to them, so a table with other names only needs a
different preset.
"""

from __future__ import annotations

# Raw approvals columns, in stored order.
ID = "approval_id"
TYPE = "approval_type"
CREATED = "approval_create_date"
ISSUED = "approval_issue_date"
CLOSED = "approval_close_date"
STATUS = "approval_status"
LAT = "gis_latitude"
LON = "gis_longitude"
PROJECT = "project_id"
TRACK = "approval_processing_code"
VALUATION = "approval_valuation"
SCOPE = "approval_scope"
HOLDER = "approval_permit_holder"
OCCUPANCY = "job_bc_code_description"

# Derived columns added by the cleaning step.
DAYS = "days_to_approval"
YEAR = "issue_year"
IN_MODELING = "in_modeling"

# Periods: cases issued in the training year fit every encoder and model;
# cases issued in the test year are only scored.
TRAIN_YEAR = 2024
TEST_YEAR = 2025

# The delay cutoff is this quantile of training durations.
DELAY_QUANTILE = 0.75

# Number of approval types that keep their own indicator column.
TOP_TYPES = 15
OTHER = "Other"

# Processing tracks with their own indicator, in feature order.
TRACKS = ["Standard", "Express", "Expedite", "Not Required"]

# Holder volume choices offered by the what-if form (permits per year).
HOLDER_VOLUME_CHOICES = [1, 5, 50, 300]

# Location used for a what-if case that gives none (latitude, longitude).
DEFAULT_LOCATION = (35.775, -97.45)

# Decision threshold of the deployed models.
THRESHOLD = 0.5

# Thresholds the what-if form offers: 0.10 to 0.90 in steps of 0.05.
FORM_THRESHOLDS = [round(0.10 + 0.05 * i, 2) for i in range(17)]

# Deadlines (days) of the per-deadline classifier grid.
DEADLINE_GRID = [15, 30, 45, 66, 90, 120, 180]

# Boosted-tree settings of the delay classifiers.
GBT_TREES = 100
GBT_DEPTH = 3
GBT_STEP = 0.1
SEED = 42

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
]

# Feature names of the enriched model after the coordinates, type and month
# indicators; the baseline model stops before them.
EXTRA_FEATURES = [
    "has_project",
    "proc_Standard",
    "proc_Express",
    "proc_Expedite",
    "proc_Not_Required",
    "has_valuation",
    "log_valuation",
    "log_scope_len",
    "log_holder_volume",
]

# Candidate columns screened for coverage before modelling.
COVERAGE_CANDIDATES = [PROJECT, TRACK, VALUATION, SCOPE, HOLDER, OCCUPANCY]
