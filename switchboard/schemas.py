"""Column layouts of the raw and clean tables.

Raw tables arrive as CSV exports: text stays text and every number is a
double.  Clean tables carry the typed layout the cleaning jobs write.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
DATE = T.DateType()
DEC10 = T.DecimalType(10, 2)
DEC5 = T.DecimalType(5, 2)


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_INTERACTION = _struct([
    ("interaction_id", S), ("agent_id", S), ("agent_first_name", S),
    ("agent_last_name", S), ("agent_location", S), ("person_id", D),
    ("employee_first_name", S), ("employee_last_name", S), ("country", S),
    ("channel", S), ("interaction_date", S), ("interaction_time", S),
    ("handle_time_seconds", D), ("hold_time_seconds", D),
    ("wrap_time_seconds", D), ("call_disposition", S), ("callback_flag", S),
    ("manager_name", S), ("team_name", S), ("shift", S), ("domain", S),
])

RAW_SURVEY = _struct([
    ("survey_id", S), ("interaction_id", S), ("employee_id", D),
    ("employee_name", S), ("agent_id", S), ("agent_name", S), ("channel", S),
    ("survey_date", S), ("csat_score", D), ("dsat_flag", S),
    ("verbatim_comment", S), ("country", S), ("manager_name", S),
])

RAW_PERFORMANCE = _struct([
    ("employee_id", S), ("agent_name", S), ("manager_name", S),
    ("team_name", S), ("month", S), ("schedule_adherence_pct", D),
    ("resource_utilization_pct", D), ("comms_audit_score", D),
    ("nice_evaluation_score", D), ("kc_quiz_score", D), ("aht_seconds", D),
    ("total_callbacks", D), ("callback_rate_pct", D),
    ("average_hold_time_seconds", D),
])

RAW_SCHEDULE = _struct([
    ("date", S), ("team_name", S), ("manager_name", S),
    ("scheduled_hours", D), ("actual_hours", D), ("adherence_pct", D),
    ("shrinkage_pct", D), ("agents_scheduled", D), ("agents_present", D),
])

RAW_SCHEMAS = {
    "interaction": RAW_INTERACTION,
    "survey_report": RAW_SURVEY,
    "performance": RAW_PERFORMANCE,
    "schedule_adherence": RAW_SCHEDULE,
}

CLEAN_INTERACTION = _struct([
    ("interaction_id", S), ("agent_id", S), ("agent_name", S),
    ("agent_location", S), ("person_id", L), ("employee_name", S),
    ("country", S), ("channel", S), ("interaction_date", DATE),
    ("interaction_time", S), ("handle_time_seconds", DEC10),
    ("hold_time_seconds", DEC10), ("wrap_time_seconds", DEC10),
    ("call_disposition", S), ("callback_flag", S), ("manager_name", S),
    ("team_name", S), ("shift", S), ("domain", S),
])

CLEAN_SURVEY = _struct([
    ("survey_id", S), ("interaction_id", S), ("employee_id", L),
    ("employee_name", S), ("agent_id", S), ("agent_name", S), ("channel", S),
    ("survey_date", DATE), ("csat_score", DEC5), ("dsat_flag", S),
    ("verbatim_comment", S), ("country", S), ("manager_name", S),
])

CLEAN_PERFORMANCE = _struct([
    ("employee_id", S), ("agent_name", S), ("manager_name", S),
    ("team_name", S), ("month", S), ("schedule_adherence_pct", DEC10),
    ("resource_utilization_pct", DEC10), ("comms_audit_score", DEC10),
    ("nice_evaluation_score", DEC10), ("kc_quiz_score", DEC10),
    ("aht_seconds", DEC10), ("total_callbacks", L),
    ("callback_rate_pct", DEC10), ("average_hold_time_seconds", DEC10),
])

CLEAN_SCHEDULE = _struct([
    ("date", DATE), ("team_name", S), ("manager_name", S),
    ("scheduled_hours", DEC10), ("actual_hours", DEC10),
    ("adherence_pct", DEC5), ("shrinkage_pct", DEC5),
    ("agents_scheduled", L), ("agents_present", L),
])

CLEAN_TABLE_NAMES = {
    "interaction": "interaction_clean",
    "survey_report": "survey_clean",
    "performance": "performance_clean",
    "schedule_adherence": "schedule_adherence_clean",
}

CLEAN_SCHEMAS = {
    "interaction_clean": CLEAN_INTERACTION,
    "survey_clean": CLEAN_SURVEY,
    "performance_clean": CLEAN_PERFORMANCE,
    "schedule_adherence_clean": CLEAN_SCHEDULE,
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, e.g. for ``spark.read.schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
