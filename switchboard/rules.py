"""Cleaning rules as configuration: labels, placeholders, fill bands, targets.

The operators are generic; the values that make them behave like the
contact-centre cleaning jobs live here so a caller can swap them.
"""

from __future__ import annotations

# Date text forms accepted by the cleaners: (guard regex on the untrimmed text,
# Spark datetime pattern).  Dashes mean day first, slashes mean month first.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{1,2}-\d{2}-\d{4}$", "d-MM-yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^[A-Za-z]{3} \d{2} \d{4}$", "MMM dd yyyy"),
]

# Month text forms of the performance table.
MONTH_FORMATS = [
    (r"^\d{2}-\d{4}$", "MM-yyyy"),
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
    (r"^[A-Za-z]{3} \d{4}$", "MMM yyyy"),
]

# Category maps: label -> lower-case synonyms, matched after trimming.
INTERACTION_COUNTRY = {
    "U.S.": ["usa", "united states", "u.s.", "us"],
    "Canada": ["canada", "can"],
}
SURVEY_COUNTRY = {
    "United States": ["usa", "united states", "u.s.", "us", "u.s.a"],
    "Canada": ["canada", "can", "ca"],
}
CHANNEL = {"Chat": ["chat"], "Call": ["call"]}
DISPOSITION = {
    "Abandoned": ["abandoned"],
    "Resolved": ["resolved"],
    "Escalated": ["escalated"],
    "Appreciation": ["follow-up required"],
    "Follow-Up": ["follow-up", "follow up"],
    "Transferred": ["transferred"],
    "Voicemail": ["voice mail", "voicemail"],
}
CALLBACK_FLAG = {"Yes": ["yes", "1", "y", "true"], "No": ["no", "0", "n", "false"]}
DSAT_FLAG = {"Yes": ["yes"]}
SHIFT = {"Morning": ["morning"], "Afternoon": ["afternoon"], "Night": ["night"]}

# Catch-all label of each map (also used for NULL).
COUNTRY_OTHER = "Other"
CHANNEL_OTHER = "Portal"
DISPOSITION_OTHER = "Follow-Up"
CALLBACK_OTHER = "Yes"
DSAT_OTHER = "No"
SHIFT_OTHER = "Evening"

# Label sets of the clean tables.
INTERACTION_COUNTRY_LABELS = ["U.S.", "Canada", "Other"]
SURVEY_COUNTRY_LABELS = ["United States", "Canada", "Other"]
CHANNEL_LABELS = ["Call", "Chat", "Portal"]
DISPOSITION_LABELS = ["Abandoned", "Resolved", "Escalated", "Appreciation",
                      "Follow-Up", "Transferred", "Voicemail"]
FLAG_LABELS = ["Yes", "No"]
SHIFT_LABELS = ["Morning", "Afternoon", "Night", "Evening"]

# Placeholders for missing names.  (first, last, both) for merged names.
AGENT_NAME_FALLBACK = ("Alex", "Smith", "James Carter")
CUSTOMER_NAME_FALLBACK = ("Sam", "Brown", "Maria Johnson")
AGENT_FULL_NAME_DEFAULT = "Alex Smith"
CUSTOMER_FULL_NAME_DEFAULT = "Maria Johnson"
TEAM_DEFAULT = "Team Eta"
DOMAIN_DEFAULT = "IT Concern"
# Manager placeholders are parameters of the cleaners; these are the defaults.
MANAGER_DEFAULT = "Unassigned Manager"
SURVEY_MANAGER_DEFAULT = "Unlisted Manager"

# Team band groups, tested in this order on the raw team name, case ignored.
BAND_GROUPS = ["Alpha", "Beta", "Gamma", "Delta"]

# Fill bands (lo, hi) per band group: Alpha, Beta, Gamma, Delta, Other.
PERFORMANCE_BANDS = {
    "schedule_adherence_pct": [(85, 97), (78, 92), (68, 84), (82, 95), (75, 90)],
    "resource_utilization_pct": [(80, 93), (72, 88), (62, 80), (78, 92), (70, 85)],
    "comms_audit_score": [(80, 98), (68, 85), (55, 75), (72, 90), (60, 80)],
    "nice_evaluation_score": [(78, 96), (65, 84), (52, 74), (70, 90), (60, 80)],
    "kc_quiz_score": [(75, 95), (62, 82), (48, 70), (68, 88), (55, 75)],
    "aht_seconds": [(300, 700), (500, 1000), (800, 1800), (400, 900), (500, 1100)],
}
PERFORMANCE_SCORES = ["schedule_adherence_pct", "resource_utilization_pct",
                      "comms_audit_score", "nice_evaluation_score", "kc_quiz_score"]
CALLBACK_RATE_BAND = (2, 12)
HOLD_TIME_BAND = (60, 300)
AHT_SENTINEL = 9999

SCHEDULE_BANDS = {
    "actual_hours": [(7.5, 9), (7, 8.5), (6.5, 8), (7.2, 8.8), (7, 8.5)],
    "adherence_pct": [(85, 97), (78, 92), (68, 84), (82, 95), (75, 90)],
    "shrinkage_pct": [(8, 15), (12, 20), (18, 28), (10, 18), (12, 22)],
}
# Discrete grids: (lowest value, number of values, step).
SCHEDULED_HOURS_GRID = (8.0, 3, 0.5)
AGENTS_SCHEDULED_GRID = (6, 5, 1)
# Agents present, whole and inclusive, per band group.
AGENTS_PRESENT_GRIDS = [(5, 4, 1), (4, 5, 1), (4, 4, 1), (4, 5, 1), (4, 5, 1)]

# Date fills: first day and number of days to draw from.
FILL_START = "2024-01-01"
INTERACTION_FILL_DAYS = 820
OTHER_FILL_DAYS = 851

# Industry targets: kpi -> (low, high); None means no bound on that side.
TARGETS = {
    "resolution_rate": (70.0, 75.0),
    "csat_of_max": (75.0, None),
    "dsat_rate": (None, 15.0),
    "aht_min": (6.0, 8.0),
    "callback_rate": (None, 10.0),
    "abandonment_rate": (None, 5.0),
    "perf_adherence": (85.0, None),
    "schedule_adherence": (85.0, None),
    "kc": (80.0, None),
    "shrinkage": (20.0, 35.0),
    "absenteeism": (5.0, 10.0),
}
ADHERENCE_TARGET = 85.0

DEFAULT_SEED = 42

# Handle-time bands (lower edge in minutes, label) for CSAT by handle time; the last is open-ended.
HANDLE_BANDS = [(0, "0-5 min"), (5, "5-10 min"), (10, "10-20 min"), (20, "20-30 min"), (30, "30+ min")]
