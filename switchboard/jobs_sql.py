"""DuckDB SQL stating what the jobs return, over views named after the raw tables.

Each constant is one query's result written independently of the Spark code,
used by the tests as a second opinion.  The clean tables appear as common
table expressions that later queries build on.  Fills use the same keyed
draw as the library (first 32 bits of an MD5 over seed, column and row key),
so filled values agree exactly.
"""

from __future__ import annotations

SEED = "42"
MANAGER = "Unassigned Manager"
SURVEY_MANAGER = "Unlisted Manager"


def _u(name: str, *keys: str) -> str:
    parts = ", ".join([f"'{SEED}'", f"'{name}'"] + [f"coalesce(CAST({k} AS VARCHAR), '\\N')" for k in keys])
    return f"(('0x' || substr(md5(concat_ws('|', {parts})), 1, 8))::BIGINT / 4294967296.0)"


def _rhu(x: str, places: int = 2) -> str:
    s = 10 ** places
    return f"(CAST(floor(CAST(CAST({x} AS DOUBLE) * {s} AS DECIMAL(28, 10)) + 0.5) AS DOUBLE) / {s})"


def _dates(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{1,2}}-\\d{{2}}-\\d{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) "
            f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({c}, '[A-Za-z]{{3}} \\d{{2}} \\d{{4}}') THEN CAST(try_strptime({c}, '%b %d %Y') AS DATE) END")


def _months(c: str) -> str:
    return (f"strftime(CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{4}}') THEN try_strptime({c}, '%m-%Y') "
            f"WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m') "
            f"WHEN regexp_full_match({c}, '[A-Za-z]{{3}} \\d{{4}}') THEN try_strptime({c}, '%b %Y') END, '%Y-%m')")


def _fu(x: str) -> str:
    return f"(upper(substr({x}, 1, 1)) || lower(substr({x}, 2)))"


def _sentence(c: str) -> str:
    return f"nullif({_fu(f'trim({c})')}, '')"


def _title(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform("
            f"regexp_extract_all(trim({c}), '(\\p{{L}}+|\\P{{L}}+)'), lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '') END")


def _blank(c: str) -> str:
    return f"nullif(trim({c}), '')"


def _merge(first: str, last: str, fb: tuple[str, str, str]) -> str:
    f, l = _blank(first), _blank(last)
    return (f"CASE WHEN {f} IS NULL AND {l} IS NULL THEN '{fb[2]}' "
            f"WHEN {f} IS NULL THEN '{fb[0]} ' || {_fu(l)} "
            f"WHEN {l} IS NULL THEN {_fu(f)} || ' {fb[1]}' "
            f"ELSE {_fu(f)} || ' ' || {_fu(l)} END")


def _map(c: str, mapping: list[tuple[str, list[str]]], other: str) -> str:
    k = f"lower(trim({c}))"
    whens = " ".join(f"WHEN {k} IN ({', '.join(repr(w) for w in ws)}) THEN '{lab}'" for lab, ws in mapping)
    return f"CASE {whens} ELSE '{other}' END"


IXN_COUNTRY = [("U.S.", ["usa", "united states", "u.s.", "us"]), ("Canada", ["canada", "can"])]
SVY_COUNTRY = [("United States", ["usa", "united states", "u.s.", "us", "u.s.a"]), ("Canada", ["canada", "can", "ca"])]
CHANNEL = [("Chat", ["chat"]), ("Call", ["call"])]
DISPOSITION = [("Abandoned", ["abandoned"]), ("Resolved", ["resolved"]), ("Escalated", ["escalated"]),
               ("Appreciation", ["follow-up required"]), ("Follow-Up", ["follow-up", "follow up"]),
               ("Transferred", ["transferred"]), ("Voicemail", ["voice mail", "voicemail"])]
CALLBACK = [("Yes", ["yes", "1", "y", "true"]), ("No", ["no", "0", "n", "false"])]
DSAT = [("Yes", ["yes"])]
SHIFT = [("Morning", ["morning"]), ("Afternoon", ["afternoon"]), ("Night", ["night"])]


def _band(team: str) -> str:
    t = f"upper(trim({team}))"
    return (f"coalesce(CASE WHEN contains({t}, 'ALPHA') THEN 0 WHEN contains({t}, 'BETA') THEN 1 "
            f"WHEN contains({t}, 'GAMMA') THEN 2 WHEN contains({t}, 'DELTA') THEN 3 ELSE 4 END, 4)")


def _band_value(u: str, band: str, bands) -> str:
    whens = " ".join(f"WHEN {band} = {i} THEN {_rhu(f'{float(lo)} + {u} * {float(hi - lo)}')}"
                     for i, (lo, hi) in enumerate(bands))
    return f"CASE {whens} END"


def _dec(x: str, p: int = 10, s: int = 2) -> str:
    return f"TRY_CAST({x} AS DECIMAL({p},{s}))"


IXN_TIE = ["agent_id", "agent_first_name", "agent_last_name", "agent_location", "person_id",
           "employee_first_name", "employee_last_name", "country", "channel", "interaction_date",
           "interaction_time", "handle_time_seconds", "hold_time_seconds", "wrap_time_seconds",
           "call_disposition", "callback_flag", "manager_name", "team_name", "shift", "domain"]


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def _interaction_select(src: str, fill: bool = True) -> str:
    iid = "interaction_id"
    date = _dates("interaction_date")
    if fill:
        date = f"coalesce({date}, DATE '2024-01-01' + CAST(floor({_u('interaction_date', iid)} * 820) AS INTEGER))"
    dur = ", ".join(f"{_dec(f'CASE WHEN {c} < 0 THEN NULL ELSE {c} END')} AS {c}"
                    for c in ("handle_time_seconds", "hold_time_seconds", "wrap_time_seconds"))
    return f"""SELECT {iid} AS interaction_id, trim(agent_id) AS agent_id,
  {_merge('agent_first_name', 'agent_last_name', ('Alex', 'Smith', 'James Carter'))} AS agent_name,
  trim(agent_location) AS agent_location, TRY_CAST(round(person_id) AS BIGINT) AS person_id,
  {_merge('employee_first_name', 'employee_last_name', ('Sam', 'Brown', 'Maria Johnson'))} AS employee_name,
  {_map('country', IXN_COUNTRY, 'Other')} AS country, {_map('channel', CHANNEL, 'Portal')} AS channel,
  {date} AS interaction_date, trim(interaction_time) AS interaction_time, {dur},
  {_map('call_disposition', DISPOSITION, 'Follow-Up')} AS call_disposition,
  {_map('callback_flag', CALLBACK, 'Yes')} AS callback_flag,
  coalesce({_blank('manager_name')}, '{MANAGER}') AS manager_name,
  coalesce({_blank('team_name')}, 'Team Eta') AS team_name,
  {_map('shift', SHIFT, 'Evening')} AS shift,
  coalesce(nullif(lower(trim(domain)), ''), 'IT Concern') AS domain
FROM {src}"""


_IXN_RANKED = f"""(SELECT * REPLACE (CASE WHEN rn > 1 THEN interaction_id || '_' || CAST(rn AS VARCHAR) ELSE interaction_id END AS interaction_id)
  FROM (SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY handle_time_seconds DESC NULLS LAST, {_asc(IXN_TIE)}) AS rn
        FROM interaction WHERE agent_id IS NOT NULL AND person_id IS NOT NULL AND interaction_date IS NOT NULL))"""

_IXN_FIRST = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY interaction_id ORDER BY handle_time_seconds DESC NULLS LAST, {_asc(IXN_TIE)}) AS rn
        FROM interaction WHERE agent_id IS NOT NULL AND person_id IS NOT NULL AND interaction_date IS NOT NULL) WHERE rn = 1)"""

CLEAN_INTERACTIONS_SQL = _interaction_select(_IXN_RANKED)
INTERACTION_KEEP_FIRST_SQL = _interaction_select(_IXN_FIRST)

AGENT_DONOR_SQL = """SELECT agent_id, interaction_id AS donor_interaction_id, trim(agent_name) AS agent_name,
  trim(manager_name) AS manager_name, trim(team_name) AS team_name
FROM (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY interaction_id) AS rn
      FROM ci WHERE agent_id IS NOT NULL) WHERE rn = 1"""

PERF_BANDS = {
    "schedule_adherence_pct": [(85, 97), (78, 92), (68, 84), (82, 95), (75, 90)],
    "resource_utilization_pct": [(80, 93), (72, 88), (62, 80), (78, 92), (70, 85)],
    "comms_audit_score": [(80, 98), (68, 85), (55, 75), (72, 90), (60, 80)],
    "nice_evaluation_score": [(78, 96), (65, 84), (52, 74), (70, 90), (60, 80)],
    "kc_quiz_score": [(75, 95), (62, 82), (48, 70), (68, 88), (55, 75)],
}
AHT_BANDS = [(300, 700), (500, 1000), (800, 1800), (400, 900), (500, 1100)]


def _perf_score(c: str) -> str:
    u = _u(c, "p.employee_id", "p.month")
    return (f"CAST(CASE WHEN p.{c} IS NULL OR p.{c} < 0 THEN {_band_value(u, _band('p.team_name'), PERF_BANDS[c])} "
            f"WHEN p.{c} > 100 THEN 100 ELSE CAST({_dec('p.' + c)} AS DOUBLE) END AS DECIMAL(10,2)) AS {c}")


def _perf_one_band(c: str, lo: float, hi: float) -> str:
    u = _u(c, "p.employee_id", "p.month")
    return (f"CAST(CASE WHEN p.{c} IS NULL OR p.{c} < 0 THEN {_rhu(f'{float(lo)} + {u} * {float(hi - lo)}')} "
            f"ELSE CAST({_dec('p.' + c)} AS DOUBLE) END AS DECIMAL(10,2)) AS {c}")


_AHT = (f"CAST(CASE WHEN p.aht_seconds IS NULL OR p.aht_seconds < 0 OR p.aht_seconds = 9999 THEN "
        f"{_band_value(_u('aht_seconds', 'p.employee_id', 'p.month'), _band('p.team_name'), AHT_BANDS)} "
        f"ELSE CAST({_dec('p.aht_seconds')} AS DOUBLE) END AS DECIMAL(10,2)) AS aht_seconds")

CLEAN_PERFORMANCE_SQL = f"""SELECT trim(p.employee_id) AS employee_id,
  coalesce({_blank('p.agent_name')}, d.agent_name, 'Alex Smith') AS agent_name,
  coalesce({_sentence('p.manager_name')}, d.manager_name, '{MANAGER}') AS manager_name,
  coalesce({_sentence('p.team_name')}, d.team_name, 'Team Eta') AS team_name,
  p.__month AS month,
  {', '.join(_perf_score(c) for c in PERF_BANDS)},
  {_AHT},
  TRY_CAST(round(p.total_callbacks) AS BIGINT) AS total_callbacks,
  {_perf_one_band('callback_rate_pct', 2, 12)},
  {_perf_one_band('average_hold_time_seconds', 60, 300)}
FROM (SELECT *, {_months('month')} AS __month FROM performance
      WHERE employee_id IS NOT NULL AND agent_name IS NOT NULL) p
LEFT JOIN donors d ON trim(p.employee_id) = d.agent_id
WHERE p.__month IS NOT NULL"""

SVY_TIE = ["interaction_id", "employee_id", "employee_name", "agent_id", "agent_name", "channel", "survey_date",
           "csat_score", "dsat_flag", "verbatim_comment", "country", "manager_name"]


def _survey_select(donor_join: str) -> str:
    sid = "trim(s.survey_id)"
    date = f"coalesce({_dates('s.survey_date')}, DATE '2024-01-01' + CAST(floor({_u('survey_date', sid)} * 851) AS INTEGER))"
    return f"""SELECT {sid} AS survey_id, trim(s.interaction_id) AS interaction_id,
  TRY_CAST(round(s.employee_id) AS BIGINT) AS employee_id,
  coalesce({_sentence('s.employee_name')}, 'Maria Johnson') AS employee_name, trim(s.agent_id) AS agent_id,
  coalesce({_sentence('s.agent_name')}, d.agent_name, 'Alex Smith') AS agent_name,
  {_map('s.channel', CHANNEL, 'Portal')} AS channel, {date} AS survey_date,
  {_dec('s.csat_score', 5, 2)} AS csat_score, {_map('s.dsat_flag', DSAT, 'No')} AS dsat_flag,
  trim(s.verbatim_comment) AS verbatim_comment, {_map('s.country', SVY_COUNTRY, 'Other')} AS country,
  coalesce({_sentence('s.manager_name')}, d.manager_name, '{SURVEY_MANAGER}') AS manager_name
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(survey_id) ORDER BY {_asc(SVY_TIE)}) AS rn
        FROM survey_report WHERE employee_id IS NOT NULL AND agent_id IS NOT NULL AND csat_score IS NOT NULL
          AND csat_score <> 0) WHERE rn = 1) s
{donor_join}"""


CLEAN_SURVEYS_SQL = _survey_select("LEFT JOIN donors d ON trim(s.agent_id) = d.agent_id")
SURVEY_SCALAR_FILL_SQL = _survey_select(
    "CROSS JOIN (SELECT trim(agent_name) AS agent_name, trim(manager_name) AS manager_name FROM ci "
    "ORDER BY interaction_id LIMIT 1) d")

SCHED_BANDS = {
    "actual_hours": [(7.5, 9), (7, 8.5), (6.5, 8), (7.2, 8.8), (7, 8.5)],
    "adherence_pct": [(85, 97), (78, 92), (68, 84), (82, 95), (75, 90)],
    "shrinkage_pct": [(8, 15), (12, 20), (18, 28), (10, 18), (12, 22)],
}
SCHED_TIE = ["date", "team_name", "manager_name", "scheduled_hours", "actual_hours", "adherence_pct",
             "shrinkage_pct", "agents_scheduled", "agents_present"]


def _sk(name: str) -> str:
    return _u(name, "date", "lower(team_name)")


def _bad(c: str) -> str:
    return f"({c} IS NULL OR {c} < 0)"


_PRESENT = (f"CASE WHEN {_bad('agents_present')} THEN CASE WHEN {_band('team_name')} = 0 THEN 5 + floor({_sk('agents_present')} * 4) "
            f"WHEN {_band('team_name')} = 2 THEN 4 + floor({_sk('agents_present')} * 4) "
            f"ELSE 4 + floor({_sk('agents_present')} * 5) END ELSE TRY_CAST(round(agents_present) AS BIGINT) END")

CLEAN_SCHEDULE_SQL = f"""SELECT
  coalesce({_dates('date')}, DATE '2024-01-01' + CAST(floor({_sk('date')} * 851) AS INTEGER)) AS date,
  coalesce({_sentence('team_name')}, 'Team Eta') AS team_name,
  coalesce({_sentence('manager_name')}, '{SURVEY_MANAGER}') AS manager_name,
  CAST(CASE WHEN {_bad('scheduled_hours')} THEN 8.0 + floor({_sk('scheduled_hours')} * 3) * 0.5
       ELSE CAST({_dec('scheduled_hours')} AS DOUBLE) END AS DECIMAL(10,2)) AS scheduled_hours,
  CAST(CASE WHEN {_bad('actual_hours')} THEN {_band_value(_sk('actual_hours'), _band('team_name'), SCHED_BANDS['actual_hours'])}
       ELSE CAST({_dec('actual_hours')} AS DOUBLE) END AS DECIMAL(10,2)) AS actual_hours,
  CAST(CASE WHEN {_bad('adherence_pct')} THEN {_band_value(_sk('adherence_pct'), _band('team_name'), SCHED_BANDS['adherence_pct'])}
       ELSE CAST({_dec('CASE WHEN adherence_pct > 100 THEN 100 ELSE adherence_pct END', 5, 2)} AS DOUBLE) END AS DECIMAL(5,2)) AS adherence_pct,
  CAST(CASE WHEN {_bad('shrinkage_pct')} THEN {_band_value(_sk('shrinkage_pct'), _band('team_name'), SCHED_BANDS['shrinkage_pct'])}
       ELSE CAST({_dec('shrinkage_pct', 5, 2)} AS DOUBLE) END AS DECIMAL(5,2)) AS shrinkage_pct,
  CAST(CASE WHEN {_bad('agents_scheduled')} THEN 6 + floor({_sk('agents_scheduled')} * 5)
       ELSE TRY_CAST(round(agents_scheduled) AS BIGINT) END AS BIGINT) AS agents_scheduled,
  CAST({_PRESENT} AS BIGINT) AS agents_present
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, lower(team_name) ORDER BY {_asc(SCHED_TIE)}) AS rn
      FROM schedule_adherence) WHERE rn = 1)"""

BASE_CTES = {
    "ci": CLEAN_INTERACTIONS_SQL,
    "donors": AGENT_DONOR_SQL,
    "cs": CLEAN_SURVEYS_SQL,
    "cp": CLEAN_PERFORMANCE_SQL,
    "cw": CLEAN_SCHEDULE_SQL,
}
DEPENDS = {"ci": [], "donors": ["ci"], "cs": ["ci", "donors"], "cp": ["ci", "donors"], "cw": []}


def with_clean(body: str, *need: str, extra: dict[str, str] | None = None) -> str:
    """``body`` preceded by the clean-table CTEs it names (and their inputs)."""
    order, seen = [], set()

    def add(n):
        if n in seen:
            return
        for d in DEPENDS.get(n, []):
            add(d)
        seen.add(n)
        order.append(n)
    for n in need:
        add(n)
    ctes = [f"{n} AS ({BASE_CTES[n]})" for n in order]
    ctes += [f"{k} AS ({v})" for k, v in (extra or {}).items()]
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def _mean(c: str, scale: int = 2) -> str:
    return f"(CAST(sum(CAST({c} AS DECIMAL(28,{scale}))) AS DOUBLE) / nullif(count({c}), 0))"


def _rate(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / nullif({den}, 0) * 100)"


def _cnt_if(pred: str) -> str:
    return f"CAST(count_if({pred}) AS BIGINT)"


IXN_COLS = ("interaction_id, agent_id, agent_name, agent_location, person_id, employee_name, country, channel, "
            "interaction_date, interaction_time, handle_time_seconds, hold_time_seconds, wrap_time_seconds, "
            "call_disposition, callback_flag, manager_name, team_name, shift, domain")

ORACLE_SQL: dict[str, str] = {}


def _reg(name: str, sql: str) -> None:
    ORACLE_SQL[name] = sql


_reg("clean_interactions", with_clean(f"SELECT {IXN_COLS} FROM ci", "ci"))
_reg("stream_clean_interactions", ORACLE_SQL["clean_interactions"])
_reg("clean_interactions_resumable", ORACLE_SQL["clean_interactions"])
_reg("interaction_keep_first", INTERACTION_KEEP_FIRST_SQL)
_reg("clean_surveys", with_clean("SELECT * FROM cs", "cs"))
_reg("stream_clean_surveys", ORACLE_SQL["clean_surveys"])
_reg("survey_scalar_fill", with_clean(SURVEY_SCALAR_FILL_SQL, "ci"))
_reg("clean_performance", with_clean("SELECT * FROM cp", "cp"))
_reg("clean_schedule", with_clean("SELECT * FROM cw", "cw"))
_reg("agent_donor_lookup", with_clean("SELECT * FROM donors", "donors"))

# ---- KPIs
_IXN_HEAD = f"""SELECT CAST(count(*) AS BIGINT) AS total_interactions, {_mean('handle_time_seconds')} AS avg_aht,
  {_mean('hold_time_seconds')} AS avg_hold, {_mean('wrap_time_seconds')} AS avg_wrap,
  {_rhu(_rate("count_if(call_disposition = 'Abandoned')", 'count(*)'))} AS abandonment_rate,
  {_rhu(_rate("count_if(call_disposition = 'Escalated')", 'count(*)'))} AS escalation_rate,
  {_rhu(_rate("count_if(call_disposition = 'Resolved')", 'count(*)'))} AS resolution_rate,
  {_rhu(_rate("count_if(call_disposition = 'Transferred')", 'count(*)'))} AS transfer_rate,
  {_rhu(_rate("count_if(callback_flag = 'Yes')", 'count(*)'))} AS callback_rate
FROM ci"""
_reg("interaction_kpis", with_clean(
    f"SELECT total_interactions, avg_aht, avg_hold, avg_wrap, {_rhu('avg_aht / 60', 1)} AS avg_aht_min, "
    f"{_rhu('avg_hold / 60', 1)} AS avg_hold_min, {_rhu('avg_wrap / 60', 1)} AS avg_wrap_min FROM ih", "ci",
    extra={"ih": _IXN_HEAD}))
_reg("disposition_rates", with_clean(
    "SELECT abandonment_rate, escalation_rate, resolution_rate, transfer_rate FROM ih", "ci", extra={"ih": _IXN_HEAD}))
_reg("callback_rate", with_clean("SELECT callback_rate FROM ih", "ci", extra={"ih": _IXN_HEAD}))
_reg("channel_split", with_clean(
    f"SELECT channel, CAST(count(*) AS BIGINT) AS interactions, "
    f"{_rhu(_rate('count(*)', '(SELECT count(*) FROM ci)'))} AS share_pct FROM ci GROUP BY channel", "ci"))
_MONTHLY_IXN = f"""SELECT strftime(interaction_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS total_interactions,
  {_mean('handle_time_seconds')} AS avg_aht, {_mean('hold_time_seconds')} AS avg_hold, {_mean('wrap_time_seconds')} AS avg_wrap
FROM ci GROUP BY 1"""
_MOM = f"{_rhu('(CAST(total_interactions AS DOUBLE) / nullif(lag(total_interactions) OVER (ORDER BY month), 0) - 1) * 100')}"
_reg("monthly_interactions", with_clean(f"SELECT *, {_MOM} AS mom_growth FROM mi", "ci", extra={"mi": _MONTHLY_IXN}))
_reg("stream_monthly_interactions", ORACLE_SQL["monthly_interactions"])

_SVY_HEAD = f"""SELECT CAST(count(*) AS BIGINT) AS total_surveys, {_rhu(_mean('csat_score'))} AS avg_csat,
  {_rhu(_rate('count_if(csat_score >= 4)', 'count(*)'))} AS csat_pct,
  {_rhu(_rate("count_if(dsat_flag = 'Yes')", 'count(*)'))} AS dsat_rate, {_mean('csat_score')} AS avg_csat_raw FROM cs"""
_reg("survey_kpis", with_clean("SELECT total_surveys, avg_csat, csat_pct, dsat_rate FROM sh", "cs", extra={"sh": _SVY_HEAD}))
for _by in ("channel", "country"):
    _reg(f"csat_by_{_by}", with_clean(
        f"SELECT {_by}, {_rhu(_mean('csat_score'))} AS avg_csat, CAST(count(csat_score) AS BIGINT) AS total_surveys "
        f"FROM cs GROUP BY {_by}", "cs"))
_DSAT = (f"{_rhu(_mean('csat_score'))} AS avg_csat, CAST(count(*) AS BIGINT) AS total_surveys, "
         f"{_cnt_if(chr(39).join(['dsat_flag = ', 'Yes', '']))} AS dsat_count, "
         f"{_rhu(_rate(chr(39).join(['count_if(dsat_flag = ', 'Yes', ')']), 'count(*)'))} AS dsat_rate_pct")
_reg("csat_by_manager", with_clean(
    f"SELECT min(manager_name) AS manager_name, {_DSAT} FROM cs GROUP BY lower(manager_name)", "cs"))
_reg("monthly_csat", with_clean(
    f"SELECT strftime(survey_date, '%Y-%m') AS month, {_mean('csat_score')} AS avg_csat, CAST(count(*) AS BIGINT) AS total_surveys, "
    f"{_cnt_if(chr(39).join(['dsat_flag = ', 'Yes', '']))} AS dsat_count, "
    f"{_rhu(_rate(chr(39).join(['count_if(dsat_flag = ', 'Yes', ')']), 'count(*)'))} AS dsat_rate FROM cs GROUP BY 1", "cs"))

PERF = [("avg_adherence", "schedule_adherence_pct"), ("avg_util", "resource_utilization_pct"),
        ("avg_nice", "nice_evaluation_score"), ("avg_kc", "kc_quiz_score"), ("avg_comms", "comms_audit_score"),
        ("avg_aht", "aht_seconds"), ("avg_callback", "callback_rate_pct")]


def _perf(names) -> str:
    d = dict(PERF)
    return ", ".join(f"{_rhu(_mean(d[n]))} AS {n}" for n in names)


_ALL7 = [n for n, _ in PERF]
_reg("performance_kpis", with_clean(
    f"SELECT {_perf(_ALL7)}, {_rhu(_mean('aht_seconds') + ' / 60', 1)} AS avg_aht_min FROM cp", "cp"))
_reg("agent_performance", with_clean(
    f"SELECT employee_id, agent_name, team_name, manager_name, {_perf(_ALL7)}, "
    f"CAST(coalesce(sum(total_callbacks), 0) AS BIGINT) AS total_callbacks "
    f"FROM (SELECT * REPLACE ({_title('team_name')} AS team_name) FROM cp) GROUP BY ALL", "cp"))
_TEAM6 = _ALL7[:6]
_TEAM_PERF = (f"SELECT team_name, {_perf(_TEAM6)} FROM (SELECT * REPLACE ({_title('team_name')} AS team_name) FROM cp) "
              f"GROUP BY team_name")
_reg("team_performance", with_clean(_TEAM_PERF, "cp"))
_reg("monthly_performance", with_clean(
    f"SELECT month, {_perf(['avg_adherence', 'avg_util', 'avg_nice', 'avg_aht'])} FROM cp GROUP BY month", "cp"))
_reg("team_ranking", with_clean(
    "SELECT team_name, avg_adherence, CAST(rank() OVER (ORDER BY avg_adherence DESC) AS INTEGER) AS rank "
    "FROM tp WHERE team_name NOT IN ('Team Eta')", "cp", extra={"tp": _TEAM_PERF}))

_WR = ("SELECT *, (CAST(agents_scheduled AS DOUBLE) - CAST(agents_present AS DOUBLE)) / nullif(CAST(agents_scheduled AS DOUBLE), 0) * 100 "
       "AS absenteeism_rate, CAST(actual_hours AS DOUBLE) / nullif(CAST(scheduled_hours AS DOUBLE), 0) * 100 AS utilization_pct FROM cw")


def _sched(util: bool = True) -> str:
    s = (f"{_rhu(_mean('adherence_pct'))} AS avg_adherence, {_rhu(_mean('shrinkage_pct'))} AS avg_shrinkage, "
         f"{_rhu('avg(absenteeism_rate)')} AS avg_absenteeism")
    return s + (f", {_rhu('avg(utilization_pct)')} AS avg_utilization" if util else "")


_reg("workforce_ratios", with_clean(
    "SELECT date, team_name, agents_scheduled, agents_present, actual_hours, scheduled_hours, absenteeism_rate, "
    "utilization_pct FROM wr", "cw", extra={"wr": _WR}))
_reg("schedule_kpis", with_clean(f"SELECT {_sched()} FROM wr", "cw", extra={"wr": _WR}))
_reg("team_schedule", with_clean(f"SELECT team_name, {_sched()} FROM wr GROUP BY team_name", "cw", extra={"wr": _WR}))
_reg("monthly_schedule", with_clean(
    f"SELECT strftime(date, '%Y-%m') AS month, {_sched(False)} FROM wr GROUP BY 1", "cw", extra={"wr": _WR}))
_reg("team_schedule_check", with_clean(
    f"SELECT min(team_name) AS team_name, {_rhu(_mean('adherence_pct'))} AS avg_adherence, "
    f"{_rhu(_mean('shrinkage_pct'))} AS avg_shrinkage, {_rhu(_mean('actual_hours'))} AS avg_actual_hrs, "
    f"{_rhu(_mean('agents_present', 0))} AS avg_agents_present, CAST(count(*) AS BIGINT) AS total_records "
    f"FROM cw GROUP BY lower(team_name)", "cw"))


def _unpivot(src: str, section: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{section}' AS section, '{c}' AS kpi, CAST({c} AS DOUBLE) AS value FROM {src}"
                              for c in cols)


_reg("kpi_summary", with_clean(
    " UNION ALL ".join([
        _unpivot("ih", "interaction", ["total_interactions", "avg_aht", "avg_hold", "avg_wrap", "abandonment_rate",
                                       "escalation_rate", "resolution_rate", "transfer_rate", "callback_rate"]),
        _unpivot("sh", "survey", ["total_surveys", "avg_csat", "csat_pct", "dsat_rate"]),
        _unpivot("ph", "performance", _ALL7),
        _unpivot("wh", "schedule", ["avg_adherence", "avg_shrinkage", "avg_absenteeism", "avg_utilization"])]),
    "ci", "cs", "cp", "cw",
    extra={"ih": _IXN_HEAD, "sh": _SVY_HEAD, "ph": f"SELECT {_perf(_ALL7)} FROM cp", "wr": _WR,
           "wh": f"SELECT {_sched()} FROM wr"}))

# ---- reports
_reg("category_share", with_clean(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows, "
        f"{_rhu(_rate('count(*)', '(SELECT count(*) FROM ci)'))} AS share_pct FROM ci GROUP BY {c}"
        for c in ("channel", "call_disposition", "shift")), "ci"))
_reg("aht_by_team", with_clean(
    f"SELECT team_name, CAST(count(*) AS BIGINT) AS interactions, {_mean('handle_time_seconds')} AS avg_aht, "
    f"{_rhu(_mean('handle_time_seconds') + ' / 60', 1)} AS avg_aht_min "
    f"FROM (SELECT * REPLACE ({_title('team_name')} AS team_name) FROM ci) GROUP BY team_name", "ci"))
_reg("callback_by_channel", with_clean(
    f"SELECT channel, CAST(count(*) AS BIGINT) AS interactions, {_cnt_if(chr(39).join(['callback_flag = ', 'Yes', '']))} AS callbacks, "
    f"{_rhu(_rate(chr(39).join(['count_if(callback_flag = ', 'Yes', ')']), 'count(*)'))} AS callback_rate FROM ci GROUP BY channel", "ci"))
_reg("dsat_breakdown", with_clean(
    " UNION ALL ".join(f"SELECT '{d}' AS dimension, {d} AS value, {_DSAT} FROM cs GROUP BY {d}"
                       for d in ("country", "channel")), "cs"))
_reg("quality_trend", with_clean(
    f"SELECT month, {_rhu(_mean('kc_quiz_score'))} AS avg_kc, {_rhu(_mean('nice_evaluation_score'))} AS avg_nice, "
    f"CAST(count(*) AS BIGINT) AS rows FROM cp GROUP BY month", "cp"))
_reg("staffing_summary", with_clean(
    "SELECT team_name, CAST(sum(agents_scheduled) AS BIGINT) AS scheduled, CAST(sum(agents_present) AS BIGINT) AS present, "
    "CAST(sum(agents_scheduled) - sum(agents_present) AS BIGINT) AS gap, CAST(count(*) AS BIGINT) AS days "
    "FROM cw GROUP BY team_name", "cw"))
_reg("survey_rate", with_clean(
    f"SELECT s.n AS surveys, i.n AS interactions, {_rhu(_rate('s.n', 'i.n'))} AS survey_rate_pct "
    f"FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM cs) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM ci) i", "cs"))

_TARGETS = [("resolution_rate", 70.0, 75.0), ("csat_of_max", 75.0, None), ("dsat_rate", None, 15.0),
            ("aht_min", 6.0, 8.0), ("callback_rate", None, 10.0), ("abandonment_rate", None, 5.0),
            ("perf_adherence", 85.0, None), ("schedule_adherence", 85.0, None), ("kc", 80.0, None),
            ("shrinkage", 20.0, 35.0), ("absenteeism", 5.0, 10.0)]


def _lit(v):
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({v} AS DOUBLE)"


_TG = " UNION ALL ".join(f"SELECT '{k}' AS kpi, {_lit(lo)} AS target_low, {_lit(hi)} AS target_high" for k, lo, hi in _TARGETS)
_VALS = " UNION ALL ".join([
    "SELECT 'resolution_rate' AS kpi, CAST(resolution_rate AS DOUBLE) AS value FROM ih",
    "SELECT 'csat_of_max', avg_csat_raw / 6 * 100 FROM sh",
    "SELECT 'dsat_rate', dsat_rate FROM sh",
    "SELECT 'aht_min', avg_aht / 60 FROM ih",
    "SELECT 'callback_rate', callback_rate FROM ih",
    "SELECT 'abandonment_rate', abandonment_rate FROM ih",
    "SELECT 'perf_adherence', avg_adherence FROM ph",
    "SELECT 'schedule_adherence', avg_adherence FROM wh",
    "SELECT 'kc', avg_kc FROM ph",
    "SELECT 'shrinkage', avg_shrinkage FROM wh",
    "SELECT 'absenteeism', avg_absenteeism FROM wh"])
_reg("benchmark_scorecard", with_clean(
    "SELECT v.kpi, v.value, t.target_low, t.target_high, CASE WHEN t.target_low IS NOT NULL AND v.value < t.target_low "
    "THEN 'below' WHEN t.target_high IS NOT NULL AND v.value > t.target_high THEN 'above' ELSE 'within' END AS status "
    "FROM vals v LEFT JOIN tg t USING (kpi)", "ci", "cs", "cp", "cw",
    extra={"ih": _IXN_HEAD, "sh": _SVY_HEAD, "ph": f"SELECT {_perf(_ALL7)} FROM cp", "wr": _WR,
           "wh": f"SELECT {_sched()} FROM wr", "vals": _VALS, "tg": _TG}))

_reg("monthly_trend_board", with_clean(
    "SELECT month, mi.total_interactions, mi.avg_aht, mi.mom_growth, mc.avg_csat, mc.dsat_rate, "
    "mp.avg_adherence AS perf_adherence, ms.avg_adherence AS schedule_adherence, ms.avg_absenteeism "
    "FROM mi2 mi FULL JOIN mc USING (month) FULL JOIN mp USING (month) FULL JOIN ms USING (month)",
    "ci", "cs", "cp", "cw",
    extra={"mi": _MONTHLY_IXN, "mi2": f"SELECT *, {_MOM} AS mom_growth FROM mi",
           "mc": f"SELECT strftime(survey_date, '%Y-%m') AS month, {_mean('csat_score')} AS avg_csat, "
                 f"{_rhu(_rate(chr(39).join(['count_if(dsat_flag = ', 'Yes', ')']), 'count(*)'))} AS dsat_rate FROM cs GROUP BY 1",
           "mp": f"SELECT month, {_perf(['avg_adherence'])} FROM cp GROUP BY month",
           "wr": _WR,
           "ms": f"SELECT strftime(date, '%Y-%m') AS month, {_sched(False)} FROM wr GROUP BY 1"}))

_reg("agent_scorecard", with_clean(
    "SELECT agent_id, CAST(coalesce(i.interactions, 0) AS BIGINT) AS interactions, i.avg_aht, "
    "CAST(coalesce(s.surveys, 0) AS BIGINT) AS surveys, s.avg_csat, CAST(coalesce(p.perf_rows, 0) AS BIGINT) AS perf_rows, "
    "p.avg_adherence FROM ia i FULL JOIN sa s USING (agent_id) FULL JOIN pa p USING (agent_id)",
    "ci", "cs", "cp",
    extra={"ia": f"SELECT agent_id, count(*) AS interactions, {_mean('handle_time_seconds')} AS avg_aht FROM ci GROUP BY agent_id",
           "sa": f"SELECT agent_id, count(*) AS surveys, {_mean('csat_score')} AS avg_csat FROM cs GROUP BY agent_id",
           "pa": f"SELECT employee_id AS agent_id, count(*) AS perf_rows, {_mean('schedule_adherence_pct')} AS avg_adherence "
                 f"FROM cp GROUP BY employee_id"}))

# ---- audits
RAW_COLUMNS = {
    "interaction": [("interaction_id", "string"), ("agent_id", "string"), ("agent_first_name", "string"),
                    ("agent_last_name", "string"), ("agent_location", "string"), ("person_id", "double"),
                    ("employee_first_name", "string"), ("employee_last_name", "string"), ("country", "string"),
                    ("channel", "string"), ("interaction_date", "string"), ("interaction_time", "string"),
                    ("handle_time_seconds", "double"), ("hold_time_seconds", "double"),
                    ("wrap_time_seconds", "double"), ("call_disposition", "string"), ("callback_flag", "string"),
                    ("manager_name", "string"), ("team_name", "string"), ("shift", "string"), ("domain", "string")],
    "survey_report": [("survey_id", "string"), ("interaction_id", "string"), ("employee_id", "double"),
                      ("employee_name", "string"), ("agent_id", "string"), ("agent_name", "string"),
                      ("channel", "string"), ("survey_date", "string"), ("csat_score", "double"),
                      ("dsat_flag", "string"), ("verbatim_comment", "string"), ("country", "string"),
                      ("manager_name", "string")],
    "performance": [("employee_id", "string"), ("agent_name", "string"), ("manager_name", "string"),
                    ("team_name", "string"), ("month", "string"), ("schedule_adherence_pct", "double"),
                    ("resource_utilization_pct", "double"), ("comms_audit_score", "double"),
                    ("nice_evaluation_score", "double"), ("kc_quiz_score", "double"), ("aht_seconds", "double"),
                    ("total_callbacks", "double"), ("callback_rate_pct", "double"),
                    ("average_hold_time_seconds", "double")],
    "schedule_adherence": [("date", "string"), ("team_name", "string"), ("manager_name", "string"),
                           ("scheduled_hours", "double"), ("actual_hours", "double"), ("adherence_pct", "double"),
                           ("shrinkage_pct", "double"), ("agents_scheduled", "double"), ("agents_present", "double")],
}
CLEAN_COLUMNS = {
    "interaction_clean": ("ci", IXN_COLS.split(", ")),
    "survey_clean": ("cs", ["survey_id", "interaction_id", "employee_id", "employee_name", "agent_id", "agent_name",
                            "channel", "survey_date", "csat_score", "dsat_flag", "verbatim_comment", "country",
                            "manager_name"]),
    "performance_clean": ("cp", ["employee_id", "agent_name", "manager_name", "team_name", "month",
                                 "schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score",
                                 "nice_evaluation_score", "kc_quiz_score", "aht_seconds", "total_callbacks",
                                 "callback_rate_pct", "average_hold_time_seconds"]),
    "schedule_adherence_clean": ("cw", ["date", "team_name", "manager_name", "scheduled_hours", "actual_hours",
                                        "adherence_pct", "shrinkage_pct", "agents_scheduled", "agents_present"]),
}
CLEAN_OF = {"interaction": "ci", "survey_report": "cs", "performance": "cp", "schedule_adherence": "cw"}
ALL4 = ("ci", "cs", "cp", "cw")

_reg("row_counts", with_clean(" UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in RAW_COLUMNS]
    + [f"SELECT '{t}', 'clean', CAST(count(*) AS BIGINT) FROM {c}" for t, c in CLEAN_OF.items()]), *ALL4))
_reg("retention_report", with_clean(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS removed_rows, "
    f"{_rhu(_rate('c.n', 'r.n'))} AS retained_pct FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM {t}) r, "
    f"(SELECT CAST(count(*) AS BIGINT) AS n FROM {c}) c" for t, c in CLEAN_OF.items()), *ALL4))
_reg("table_profile", " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{ty}' AS data_type, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(cols)} AS INTEGER) AS column_count FROM {t}"
    for t, cols in RAW_COLUMNS.items() for i, (c, ty) in enumerate(cols)))
_reg("null_audit", with_clean(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count FROM {cte}"
    for t, (cte, cols) in CLEAN_COLUMNS.items() for c in cols), *ALL4))
_reg("blank_audit", " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(nullif(trim({c}), '') IS NULL) AS BIGINT) AS missing, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_only FROM interaction"
    for c in ["agent_first_name", "agent_last_name", "employee_first_name", "employee_last_name", "manager_name",
              "team_name", "domain"]))
_reg("null_density", " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) * {len(cols)} AS BIGINT) AS cells, "
    f"CAST({' + '.join(f'count_if({c} IS NULL)' for c, _ in cols)} AS BIGINT) AS null_cells, "
    f"{_rhu(_rate(' + '.join(f'count_if({c} IS NULL)' for c, _ in cols), f'count(*) * {len(cols)}'), 1)} AS null_pct "
    f"FROM {t}" for t, cols in RAW_COLUMNS.items()))
_reg("duplicate_keys",
     "SELECT 'interaction' AS table_name, interaction_id AS id, CAST(count(*) AS BIGINT) AS occurrences FROM interaction "
     "GROUP BY interaction_id HAVING count(*) >= 2 UNION ALL "
     "SELECT 'survey_report', survey_id, CAST(count(*) AS BIGINT) FROM survey_report GROUP BY survey_id HAVING count(*) >= 2")
_reg("duplicate_schedule_keys",
     "SELECT date AS raw_date, lower(team_name) AS team_key, CAST(count(*) AS BIGINT) AS occurrences, "
     "CAST(count(DISTINCT team_name) AS BIGINT) AS team_spellings FROM schedule_adherence GROUP BY 1, 2 HAVING count(*) >= 2")
_reg("distinct_values", " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, lower({c}) AS folded, CAST(count(*) AS BIGINT) AS rows, min({c}) AS spelling, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS spellings FROM interaction GROUP BY lower({c})"
    for c in ["country", "channel", "call_disposition", "callback_flag", "shift", "team_name", "agent_location", "domain"]))
_reg("distinct_combinations", with_clean(
    "SELECT country, channel, call_disposition, shift, callback_flag, CAST(count(*) AS BIGINT) AS rows FROM ci GROUP BY ALL",
    "ci"))
_reg("distinct_agents", with_clean(
    "SELECT CAST(count(DISTINCT agent_id) AS BIGINT) AS agents, CAST(count(DISTINCT person_id) AS BIGINT) AS customers, "
    "CAST(count(*) AS BIGINT) AS interactions FROM ci", "ci"))
_RANGE_COLS = {"performance": [c for c, ty in RAW_COLUMNS["performance"] if ty == "double"],
               "survey_report": ["csat_score", "employee_id"],
               "schedule_adherence": [c for c, ty in RAW_COLUMNS["schedule_adherence"] if ty == "double"]}
_reg("range_audit", " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, CAST(count({c}) AS BIGINT) AS non_null FROM {t}"
    for t, cols in _RANGE_COLS.items() for c in cols))
_DUR = ["handle_time_seconds", "hold_time_seconds", "wrap_time_seconds"]
_SM = ["scheduled_hours", "actual_hours", "adherence_pct", "shrinkage_pct", "agents_scheduled", "agents_present"]


def _neg(src, cols):
    return f"CAST(count_if({' OR '.join(f'coalesce({c} < 0, false)' for c in cols)}) AS BIGINT)"


_reg("negative_rows", with_clean(
    f"SELECT 'interaction' AS table_name, 'raw' AS stage, {_neg('interaction', _DUR)} AS negative_rows FROM interaction "
    f"UNION ALL SELECT 'interaction', 'clean', {_neg('ci', _DUR)} FROM ci "
    f"UNION ALL SELECT 'schedule_adherence', 'raw', {_neg('s', _SM)} FROM schedule_adherence "
    f"UNION ALL SELECT 'schedule_adherence', 'clean', {_neg('cw', _SM)} FROM cw", "ci", "cw"))
_reg("ghost_rows",
     "SELECT CAST(count_if(agent_id IS NULL AND person_id IS NULL AND interaction_date IS NULL) AS BIGINT) AS ghost_rows, "
     "CAST(count_if(agent_id IS NULL OR person_id IS NULL OR interaction_date IS NULL) AS BIGINT) AS any_missing "
     "FROM interaction")
_VIOL = ("CAST(count_if(agents_present > agents_scheduled) AS BIGINT) AS violations, "
         "CAST(count_if(agents_present IS NOT NULL AND agents_scheduled IS NOT NULL) AS BIGINT) AS checked")
_reg("rule_violations", with_clean(
    f"SELECT 'raw' AS stage, {_VIOL} FROM schedule_adherence UNION ALL SELECT 'clean', {_VIOL} FROM cw", "cw"))
_COV = [("interaction_clean", "ci", "interaction_date"), ("survey_clean", "cs", "survey_date"),
        ("schedule_adherence_clean", "cw", "date"), ("performance_clean", "cp", "CAST(month || '-01' AS DATE)")]
_reg("date_coverage", with_clean(" UNION ALL ".join(
    f"SELECT '{n}' AS table_name, min({d}) AS first_date, max({d}) AS last_date, "
    f"CAST(count(DISTINCT strftime({d}, '%Y-%m')) AS BIGINT) AS months FROM {c}" for n, c, d in _COV), *ALL4))


def _repeat(src, key):
    return (f"SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS failing_rows FROM "
            f"(SELECT count(*) AS n FROM {src} GROUP BY {key} HAVING count(*) > 1)")


_reg("clean_validation", with_clean(" UNION ALL ".join([
    f"SELECT 'ixn_id_unique' AS check_name, failing_rows FROM ({_repeat('ci', 'interaction_id')})",
    f"SELECT 'ixn_no_negative', {_neg('ci', _DUR)} FROM ci",
    "SELECT 'ixn_required', CAST(count_if(agent_id IS NULL OR agent_name IS NULL OR employee_name IS NULL "
    "OR interaction_date IS NULL) AS BIGINT) FROM ci",
    f"SELECT 'svy_id_unique', failing_rows FROM ({_repeat('cs', 'survey_id')})",
    "SELECT 'svy_labels', CAST(count_if(NOT coalesce(channel IN ('Call', 'Chat', 'Portal'), false) OR "
    "NOT coalesce(country IN ('United States', 'Canada', 'Other'), false) OR NOT coalesce(dsat_flag IN ('Yes', 'No'), false)) "
    "AS BIGINT) FROM cs",
    "SELECT 'perf_score_range', CAST(count_if(" + " OR ".join(
        f"coalesce({c} < 0 OR {c} > 100, false)" for c in PERF_BANDS) + ") AS BIGINT) FROM cp",
    "SELECT 'perf_required', CAST(count_if(agent_name IS NULL OR month IS NULL) AS BIGINT) FROM cp",
    "SELECT 'sched_required', CAST(count_if(date IS NULL OR team_name IS NULL OR manager_name IS NULL OR "
    "adherence_pct IS NULL OR shrinkage_pct IS NULL) AS BIGINT) FROM cw"]), *ALL4))
_reg("fault_roundtrip", "SELECT * FROM (VALUES " + ", ".join(
    f"('{c}', CAST(0 AS BIGINT))" for c in ["ixn_id_unique", "ixn_no_negative", "ixn_required", "svy_id_unique",
                                            "svy_labels", "perf_score_range", "perf_required", "sched_required"])
     + ") AS t(check_name, failing_rows)")

# ---- ordering
_reg("sorted_months", with_clean(
    "SELECT month, CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position "
    "FROM (SELECT DISTINCT month FROM cp WHERE month IS NOT NULL)", "cp"))
_reg("longest_interactions", with_clean(
    "SELECT CAST(row_number() OVER (ORDER BY handle_time_seconds DESC NULLS LAST, interaction_id) AS INTEGER) AS rank, "
    "interaction_id, agent_id, handle_time_seconds FROM ci "
    "ORDER BY handle_time_seconds DESC NULLS LAST, interaction_id LIMIT 10", "ci"))
_reg("interaction_page", with_clean(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY interaction_id) AS BIGINT) AS position, interaction_id, "
    "agent_id, interaction_date FROM ci) WHERE position > 200000 AND position <= 400000", "ci"))

# ---- rule tables
_reg("parse_dates", " UNION ALL ".join(
    f"SELECT '{t}' AS source, raw, {_dates('raw')} AS parsed FROM (SELECT DISTINCT {c} AS raw FROM {t} WHERE {c} IS NOT NULL)"
    for t, c in [("interaction", "interaction_date"), ("survey_report", "survey_date"), ("schedule_adherence", "date")]))
_reg("parse_months", f"SELECT raw, {_months('raw')} AS month FROM (SELECT DISTINCT month AS raw FROM performance "
                     "WHERE month IS NOT NULL)")
_IXN_MAPS = [("country", IXN_COUNTRY, "Other"), ("channel", CHANNEL, "Portal"),
             ("call_disposition", DISPOSITION, "Follow-Up"), ("callback_flag", CALLBACK, "Yes"),
             ("shift", SHIFT, "Evening")]
_SVY_MAPS = [("country", SVY_COUNTRY, "Other"), ("channel", CHANNEL, "Portal"), ("dsat_flag", DSAT, "No")]
_reg("map_interaction_categories", " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", raw, {_map('raw', m, o)} AS label FROM (SELECT DISTINCT {c} AS raw FROM interaction)"
    for c, m, o in _IXN_MAPS))
_reg("map_survey_categories", " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", raw, {_map('raw', m, o)} AS label FROM (SELECT DISTINCT {c} AS raw FROM survey_report)"
    for c, m, o in _SVY_MAPS))
_reg("merge_person_names", " UNION ALL ".join(
    f"SELECT '{role}' AS role, first, last, {_merge('first', 'last', fb)} AS full_name "
    f"FROM (SELECT DISTINCT {f} AS first, {l} AS last FROM interaction)"
    for role, f, l, fb in [("agent", "agent_first_name", "agent_last_name", ("Alex", "Smith", "James Carter")),
                           ("customer", "employee_first_name", "employee_last_name", ("Sam", "Brown", "Maria Johnson"))]))
_reg("sentence_case_names", " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", raw, coalesce({_sentence('raw')}, '{d}') AS clean "
    f"FROM (SELECT DISTINCT {c} AS raw FROM schedule_adherence)"
    for c, d in [("team_name", "Team Eta"), ("manager_name", SURVEY_MANAGER)]))
_reg("title_case_names", " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", raw, {_title('raw')} AS clean "
    f"FROM (SELECT DISTINCT trim({c}) AS raw FROM performance WHERE {c} IS NOT NULL)" for c in ("team_name", "manager_name")))


def _time(c: str) -> str:
    return f"trim(regexp_replace(trim({c}), '^.*days ', ''))"


_reg("normalize_time_text", f"SELECT raw, {_time('raw')} AS clean FROM (SELECT DISTINCT interaction_time AS raw "
                            "FROM interaction WHERE interaction_time IS NOT NULL)")

# ---- exploration
_PI0 = (f"SELECT * REPLACE ({_time('interaction_time')} AS interaction_time, coalesce(agent_location, 'Other') AS agent_location, "
        f"coalesce(domain, 'Unknown') AS domain) FROM ci WHERE {_time('interaction_time')} IS NOT NULL")


def _median_fill(src: str, cols: list[str]) -> str:
    meds = ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in cols)
    repl = ", ".join(f"coalesce(CAST(s.{c} AS DOUBLE), m.m_{c}) AS {c}" for c in cols)
    return f"SELECT s.* REPLACE ({repl}) FROM {src} s, (SELECT {meds} FROM {src}) m"


_PI = _median_fill("pi0", _DUR)
_PS = "SELECT * REPLACE (CASE WHEN country = 'United States' THEN 'U.S.' ELSE country END AS country) FROM cs"
_PERF_M = ["schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score", "nice_evaluation_score",
           "kc_quiz_score", "aht_seconds", "total_callbacks", "callback_rate_pct", "average_hold_time_seconds"]
_PP = (f"SELECT * REPLACE ({_title('team_name')} AS team_name, {_title('manager_name')} AS manager_name) "
       f"FROM ({_median_fill('cp', _PERF_M)})")
_PW = (f"SELECT * REPLACE ({_title('team_name')} AS team_name, {_title('manager_name')} AS manager_name) "
       f"FROM ({_median_fill('cw0', _SM)})")
PREP = {"pi0": _PI0, "pi": _PI, "ps": _PS, "pp": _PP, "cw0": "SELECT * FROM cw WHERE date IS NOT NULL", "pw": _PW}
PREP_OF = {"interaction": "pi", "survey_report": "ps", "performance": "pp", "schedule_adherence": "pw"}


def with_prep(body: str) -> str:
    return with_clean(body, *ALL4, extra=PREP)


_reg("prepare_eda_interactions", with_prep(
    "SELECT interaction_id, interaction_time, agent_location, domain, handle_time_seconds, hold_time_seconds, "
    "wrap_time_seconds FROM pi"))
_reg("prepare_eda_surveys", with_prep("SELECT survey_id, country, csat_score, dsat_flag, channel FROM ps"))
_reg("prepare_eda_performance", with_prep(
    "SELECT employee_id, month, team_name, manager_name, total_callbacks, aht_seconds FROM pp"))
_reg("prepare_eda_schedule", with_prep(
    "SELECT date, team_name, manager_name, adherence_pct, shrinkage_pct FROM pw"))
_COUNTED = {"interaction": ["channel", "country", "shift", "call_disposition", "callback_flag"],
            "survey_report": ["country", "channel", "dsat_flag"],
            "performance": ["team_name", "manager_name"], "schedule_adherence": ["team_name", "manager_name"]}
_reg("value_counts", with_prep(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {PREP_OF[t]} WHERE {c} IS NOT NULL GROUP BY {c}" for t, cols in _COUNTED.items() for c in cols)))
_reg("score_distribution", with_prep(
    f"SELECT csat_score, CAST(count(*) AS BIGINT) AS surveys, {_rhu(_rate('count(*)', '(SELECT count(*) FROM ps)'))} "
    "AS share_pct FROM ps GROUP BY csat_score"))
_DESCRIBED = {"interaction": ["handle_time_seconds"], "survey_report": ["csat_score"],
              "performance": ["schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score",
                              "nice_evaluation_score", "kc_quiz_score", "aht_seconds", "callback_rate_pct"],
              "schedule_adherence": _SM}


def _long(spec) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {PREP_OF[t]} "
        f"WHERE {c} IS NOT NULL" for t, cols in spec.items() for c in cols)


_Q3 = "quantile_cont(value, [0.25, 0.5, 0.75])"
_reg("describe_numeric", with_clean(
    f"SELECT table_name, column_name, CAST(count(value) AS BIGINT) AS count, {_mean('value', 4)} AS mean, "
    f"CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min, "
    f"{_Q3}[1] AS q25, {_Q3}[2] AS q50, {_Q3}[3] AS q75, max(value) AS max FROM lm GROUP BY table_name, column_name",
    *ALL4, extra={**PREP, "lm": _long(_DESCRIBED)}))
_FENCES = ("SELECT q[1] AS q1, q[2] AS q3, q[2] - q[1] AS iqr, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, "
           "q[2] + 1.5 * (q[2] - q[1]) AS upper_fence FROM (SELECT quantile_cont(CAST(handle_time_seconds AS DOUBLE), "
           "[0.25, 0.75]) AS q FROM pi)")
_reg("iqr_outlier_summary", with_clean(
    "SELECT q1, q3, iqr, lower_fence, upper_fence, CAST(count_if(h < lower_fence OR h > upper_fence) AS BIGINT) AS outliers, "
    f"{_rhu(_rate('count_if(h < lower_fence OR h > upper_fence)', 'count(*)'))} AS outlier_pct "
    "FROM (SELECT CAST(handle_time_seconds AS DOUBLE) AS h FROM pi), f GROUP BY ALL",
    *ALL4, extra={**PREP, "f": _FENCES}))
_reg("iqr_outliers", with_clean(
    "SELECT interaction_id, agent_id, CAST(handle_time_seconds AS DOUBLE) AS handle_time_seconds FROM pi, f "
    "WHERE CAST(handle_time_seconds AS DOUBLE) < lower_fence OR CAST(handle_time_seconds AS DOUBLE) > upper_fence",
    *ALL4, extra={**PREP, "f": _FENCES}))
_HIST = {"interaction": ["handle_time_seconds"],
         "performance": ["schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score",
                         "nice_evaluation_score", "kc_quiz_score", "callback_rate_pct"],
         "schedule_adherence": ["adherence_pct", "shrinkage_pct"]}
_BINS = " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {50 if c == 'handle_time_seconds' else 20} AS bins"
                           for t, cols in _HIST.items() for c in cols)
_HSTATS = (f"SELECT table_name, column_name, min(value) AS lo, max(value) AS hi, {_mean('value', 4)} AS column_mean, "
           "CASE WHEN min(value) = max(value) THEN 1 ELSE any_value(bins) END AS nb FROM hl JOIN hb USING (table_name, column_name) "
           "GROUP BY table_name, column_name")
_HS2 = "SELECT *, (hi - lo) / nb AS w FROM hs0"
_HCNT = ("SELECT table_name, column_name, CASE WHEN w = 0 THEN 1 "
         "ELSE len(list_filter(range(0, nb), lambda i: lo + i * w <= value)) END AS bin, count(*) AS rows FROM hl JOIN hs USING (table_name, column_name) GROUP BY ALL")
_reg("histogram", with_clean(
    "SELECT g.table_name, g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_low, "
    "CASE WHEN g.bin = g.nb THEN g.hi ELSE g.lo + g.bin * g.w END AS bin_high, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, "
    "g.column_mean FROM (SELECT *, unnest(range(1, nb + 1)) AS bin FROM hs) g "
    "LEFT JOIN hc c ON g.table_name = c.table_name AND g.column_name = c.column_name AND g.bin = c.bin",
    *ALL4, extra={**PREP, "hl": _long(_HIST), "hb": _BINS, "hs0": _HSTATS, "hs": _HS2, "hc": _HCNT}))


def _box(long_cte: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    jk = " AND ".join(f"l.{x} = q.{x}" for x in keys)
    return (f"SELECT {', '.join('q.' + x for x in keys)}, q.q1, q.median, q.q3, min(CASE WHEN l.value >= q.lo AND l.value <= q.hi THEN l.value END) "
            f"AS whisker_low, max(CASE WHEN l.value >= q.lo AND l.value <= q.hi THEN l.value END) AS whisker_high, "
            f"CAST(count_if(NOT (l.value >= q.lo AND l.value <= q.hi)) AS BIGINT) AS outliers, CAST(q.n AS BIGINT) AS n "
            f"FROM {long_cte} l JOIN (SELECT {k}, qq[1] AS q1, qq[2] AS median, qq[3] AS q3, qq[1] - 1.5 * (qq[3] - qq[1]) AS lo, "
            f"qq[3] + 1.5 * (qq[3] - qq[1]) AS hi, n FROM (SELECT {k}, quantile_cont(value, [0.25, 0.5, 0.75]) AS qq, count(*) AS n "
            f"FROM {long_cte} GROUP BY {k})) q ON {jk} GROUP BY ALL")


_BOX = [("pi", "handle_time_seconds", None), ("ps", "csat_score", "country"), ("pp", "aht_seconds", "team_name"),
        ("pp", "nice_evaluation_score", "team_name"), ("pw", "adherence_pct", "team_name"),
        ("pw", "shrinkage_pct", "manager_name")]
_BL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, {'''\'all\'''' if g is None else g} AS \"group\", CAST({m} AS DOUBLE) AS value FROM {src} "
    f"WHERE {m} IS NOT NULL" for src, m, g in _BOX)
_reg("box_stats", with_clean(_box("bl", ["measure", '"group"']), *ALL4, extra={**PREP, "bl": _BL}))
_CL = ("SELECT 'hours' AS pair, 'scheduled_hours' AS type, CAST(scheduled_hours AS DOUBLE) AS value FROM pw "
       "WHERE scheduled_hours IS NOT NULL AND actual_hours IS NOT NULL UNION ALL "
       "SELECT 'hours', 'actual_hours', CAST(actual_hours AS DOUBLE) FROM pw WHERE scheduled_hours IS NOT NULL AND actual_hours IS NOT NULL "
       "UNION ALL SELECT 'agents', 'agents_scheduled', CAST(agents_scheduled AS DOUBLE) FROM pw "
       "WHERE agents_scheduled IS NOT NULL AND agents_present IS NOT NULL UNION ALL "
       "SELECT 'agents', 'agents_present', CAST(agents_present AS DOUBLE) FROM pw "
       "WHERE agents_scheduled IS NOT NULL AND agents_present IS NOT NULL")
_reg("compare_measures", with_clean(_box("cl", ["pair", "type"]), *ALL4, extra={**PREP, "cl": _CL}))
_reg("trend_vs_target", with_prep(
    f"SELECT strftime(date, '%Y-%m') AS month, {_mean('adherence_pct', 4)} AS avg_adherence, CAST(85.0 AS DOUBLE) AS target, "
    f"{_mean('adherence_pct', 4)} - 85.0 AS gap, {_mean('adherence_pct', 4)} >= 85.0 AS meets_target FROM pw GROUP BY 1"))

# ---- writers: the rows they report
_reg("load_raw_tables", " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST({len(c)} AS INTEGER) AS column_count FROM {t}"
    for t, c in RAW_COLUMNS.items()))
_reg("export_clean_csv", with_clean(" UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM {c}" for n, (c, _) in CLEAN_COLUMNS.items()),
    *ALL4))
_reg("publish_final_tables", with_clean(" UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM {c}"
    for n, c in [("interaction_final", "ci"), ("survey_final", "cs"), ("performance_final", "cp"),
                 ("schedule_adherence_final", "cw")]), *ALL4))

_HOUR = "TRY_CAST(nullif(regexp_extract(" + _time("interaction_time") + ", '^(\\d{1,2}):', 1), '') AS INTEGER)"
_reg("hourly_contact_volume", with_clean(
    f"SELECT CASE WHEN h BETWEEN 0 AND 23 THEN h END AS hour, channel, CAST(count(*) AS BIGINT) AS contacts, "
    f"{_mean('handle_time_seconds')} AS avg_aht, "
    f"{_cnt_if(chr(39).join(['call_disposition = ', 'Abandoned', '']))} AS abandoned, "
    f"{_rhu(_rate(chr(39).join(['count_if(call_disposition = ', 'Abandoned', ')']), 'count(*)'))} AS abandonment_rate "
    f"FROM (SELECT *, {_HOUR} AS h FROM ci) GROUP BY 1, 2", "ci"))

# Repeat contacts by brute force: each contact looks for a later one of the same customer.
_REPEAT = """SELECT c.d, (c.rn < c.n OR EXISTS (SELECT 1 FROM ci s WHERE s.person_id = c.person_id
    AND s.interaction_date > c.d AND s.interaction_date <= c.d + 7)) AS rep
  FROM (SELECT person_id, interaction_date AS d,
          row_number() OVER (PARTITION BY person_id, interaction_date ORDER BY interaction_id) AS rn,
          count(*) OVER (PARTITION BY person_id, interaction_date) AS n FROM ci) c"""
_reg("repeat_contacts", with_clean(
    f"SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS contacts, "
    f"CAST(count_if(rep) AS BIGINT) AS repeat_contacts, {_rhu(_rate('count_if(rep)', 'count(*)'))} AS repeat_rate_pct "
    f"FROM rc GROUP BY 1", extra={"ci": f"SELECT * FROM ({_interaction_select(_IXN_RANKED, fill=False)}) "
                                        "WHERE interaction_date IS NOT NULL", "rc": _REPEAT}))

_BAND = "CASE WHEN h / 60 >= 30 THEN '30+ min' WHEN h / 60 >= 20 THEN '20-30 min' WHEN h / 60 >= 10 THEN '10-20 min' " \
        "WHEN h / 60 >= 5 THEN '5-10 min' WHEN h / 60 >= 0 THEN '0-5 min' ELSE 'unknown' END"
_reg("csat_by_handle_band", with_clean(
    f"SELECT {_BAND} AS band, CAST(count(*) AS BIGINT) AS total_surveys, {_rhu(_mean('csat_score'))} AS avg_csat, "
    f"{_cnt_if(chr(39).join(['dsat_flag = ', 'Yes', '']))} AS dsat_count, "
    f"{_rhu(_rate(chr(39).join(['count_if(dsat_flag = ', 'Yes', ')']), 'count(*)'))} AS dsat_rate_pct "
    f"FROM (SELECT s.*, i.handle_time_seconds AS h FROM cs s LEFT JOIN ci i ON s.interaction_id = i.interaction_id) "
    f"GROUP BY 1", "cs", "ci"))

# ---- records, links and the flow of contacts

_SURVEY_REASON = ("CASE WHEN employee_id IS NULL THEN 'no_customer' WHEN agent_id IS NULL THEN 'no_agent' "
                  "WHEN csat_score IS NULL THEN 'no_score' WHEN csat_score = 0 THEN 'zero_score' END")
REJECTED_ROWS_SQL = f"""WITH s AS (SELECT survey_id, {_SURVEY_REASON} AS reason FROM survey_report),
every AS (
  SELECT 'interaction' AS table_name, CASE WHEN agent_id IS NULL THEN 'no_agent' WHEN person_id IS NULL THEN 'no_customer'
    WHEN interaction_date IS NULL THEN 'no_date' END AS reason, 1 AS n FROM interaction
  UNION ALL SELECT 'survey_report', reason, 1 FROM s
  UNION ALL SELECT 'survey_report', 'repeated_id', count(*) - count(DISTINCT trim(survey_id)) FROM s WHERE reason IS NULL
  UNION ALL SELECT 'performance', CASE WHEN employee_id IS NULL THEN 'no_agent' WHEN agent_name IS NULL THEN 'no_name'
    WHEN {_months('month')} IS NULL THEN 'bad_month' END, 1 FROM performance
  UNION ALL SELECT 'schedule_adherence', 'repeated_key', count(*) - 1 FROM schedule_adherence GROUP BY date, lower(team_name)),
reasons(table_name, reason) AS (VALUES
  ('interaction', 'no_agent'), ('interaction', 'no_customer'), ('interaction', 'no_date'),
  ('survey_report', 'no_customer'), ('survey_report', 'no_agent'), ('survey_report', 'no_score'),
  ('survey_report', 'zero_score'), ('survey_report', 'repeated_id'), ('performance', 'no_agent'),
  ('performance', 'no_name'), ('performance', 'bad_month'), ('schedule_adherence', 'repeated_key'))
SELECT table_name, reason, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows FROM reasons LEFT JOIN every USING (table_name, reason)
GROUP BY 1, 2"""
_reg("quarantine_rejects", REJECTED_ROWS_SQL)

_DATED = {"dated": f"SELECT * FROM ({_interaction_select(_IXN_RANKED, fill=False)}) WHERE interaction_date IS NOT NULL"}

# Every contact start, and every midnight that a contact passes, is an instant at which the load may peak.
_RUNS = f"""SELECT start, start + to_milliseconds(CAST(handle_time_seconds * 1000 AS BIGINT)) AS until FROM (
  SELECT interaction_date + CAST(t AS TIME) AS start, handle_time_seconds FROM (SELECT *, {_time('interaction_time')} AS t FROM dated)
  WHERE regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND handle_time_seconds > 0)"""
_INSTANTS = """SELECT DISTINCT start AS moment FROM runs UNION SELECT DISTINCT unnest(generate_series(
  CAST(start AS DATE) + INTERVAL 1 DAY, until - INTERVAL 1 MILLISECOND, INTERVAL 1 DAY)) FROM runs"""
_LOADS = """SELECT moment, (SELECT count(*) FROM runs WHERE start <= moment AND until > moment) AS load,
  (SELECT count(*) FROM runs WHERE start = moment) AS began FROM instants"""
PEAK_LOAD_SQL = with_clean("""SELECT CAST(moment AS DATE) AS date, CAST(sum(began) AS BIGINT) AS started, max(load) AS peak,
  strftime(arg_min(moment, (-load, moment)), '%H:%M:%S') AS peak_time FROM loads GROUP BY 1""",
                           extra=_DATED | {"runs": _RUNS, "instants": _INSTANTS, "loads": _LOADS})
_reg("peak_load", PEAK_LOAD_SQL)

# A contact opens a case unless the customer was in touch in the seven days before; cases start at the latest opening.
_OPENED = """SELECT DISTINCT person_id, interaction_date AS first_date FROM dated d WHERE NOT EXISTS (SELECT 1 FROM dated b
  WHERE b.person_id = d.person_id AND b.interaction_date < d.interaction_date AND b.interaction_date >= d.interaction_date - 7)"""
_IN_CASE = """SELECT d.*, (SELECT max(first_date) FROM opened o WHERE o.person_id = d.person_id
  AND o.first_date <= d.interaction_date) AS first_date FROM dated d"""
CONTACT_CASES_SQL = with_clean("""SELECT person_id, first_date, max(interaction_date) AS last_date, count(*) AS contacts,
  count(DISTINCT agent_id) AS agents, count(DISTINCT channel) AS channels,
  count(*) FILTER (call_disposition = 'Escalated') AS escalations,
  CAST(coalesce(sum(handle_time_seconds), 0) AS DECIMAL(20, 2)) AS handle_seconds,
  max(interaction_date) IS NOT DISTINCT FROM max(interaction_date) FILTER (call_disposition = 'Resolved') AS resolved
FROM in_case GROUP BY 1, 2""", extra=_DATED | {"opened": _OPENED, "in_case": _IN_CASE})
_reg("contact_cases", CONTACT_CASES_SQL)


def _vote(c: str) -> str:
    return f"nullif({_title(c)}, '')"


def _agreed(c: str) -> str:
    return f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM src r WHERE r.agent_id = a.agent_id AND {c} IS NOT NULL " \
           f"GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS {c}"


_SOURCES = f"""SELECT {_blank('agent_id')} AS agent_id,
    {_vote(f"({_blank('agent_first_name')} || ' ' || {_blank('agent_last_name')})")} AS agent_name, {_vote('team_name')} AS team_name,
    {_vote('manager_name')} AS manager_name, {_vote('agent_location')} AS agent_location FROM interaction
  UNION ALL SELECT {_blank('agent_id')}, {_vote('agent_name')}, NULL, {_vote('manager_name')}, NULL FROM survey_report
  UNION ALL SELECT {_blank('employee_id')}, {_vote('agent_name')}, {_vote('team_name')}, {_vote('manager_name')}, NULL FROM performance"""
AGENT_DIRECTORY_SQL = f"""WITH src AS MATERIALIZED (SELECT * FROM ({_SOURCES}) WHERE agent_id IS NOT NULL)
SELECT agent_id, {', '.join(_agreed(c) for c in ('agent_name', 'team_name', 'manager_name', 'agent_location'))},
  count(DISTINCT agent_name) AS name_spellings, count(*) AS source_rows FROM src a GROUP BY agent_id"""
_reg("agent_directory", AGENT_DIRECTORY_SQL)


def _link(name: str, left: str, a: str, right: str, b: str, value: str = "nullif(trim({}), '')") -> str:
    return f"""SELECT '{name}' AS link, count(v) AS checked, count(v) FILTER (NOT found) AS broken,
  count(DISTINCT v) FILTER (NOT found) AS broken_keys, CASE WHEN count(v) > 0 THEN
    CAST(round(CAST(count(v) FILTER (NOT found) AS DECIMAL(18, 0)) * 10000 / count(v)) AS DOUBLE) / 100 END AS broken_pct
  FROM (SELECT v, v IN (SELECT {value.format(b)} FROM {right} WHERE {value.format(b)} IS NOT NULL) AS found
        FROM (SELECT {value.format(a)} AS v FROM {left}))"""


BROKEN_LINKS_SQL = " UNION ALL ".join([
    _link("survey_contact", "survey_report", "interaction_id", "interaction", "interaction_id"),
    _link("survey_agent", "survey_report", "agent_id", "interaction", "agent_id"),
    _link("survey_customer", "survey_report", "employee_id", "interaction", "person_id", "{}"),
    _link("performance_agent", "performance", "employee_id", "interaction", "agent_id"),
    _link("contact_agent", "interaction", "agent_id", "performance", "employee_id"),
    _link("contact_team", "interaction", "team_name", "schedule_adherence", "team_name", "lower(nullif(trim({}), ''))")])
_reg("broken_links", BROKEN_LINKS_SQL)

_TEAMS = " UNION ".join(f"SELECT {_title('team_name')} AS k FROM {t}" for t in ("ci", "cp", "cw"))
STAR_SCHEMA_SQL = with_clean(" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {source}" for name, source in {
        "fact_interaction": "ci", "fact_survey": "cs", "fact_performance": "cp", "fact_schedule": "cw",
        "dim_agent": "(SELECT agent_id FROM ci UNION SELECT agent_id FROM cs UNION SELECT employee_id FROM cp)",
        "dim_customer": "(SELECT person_id FROM ci UNION SELECT employee_id FROM cs)",
        "dim_team": f"({_TEAMS})",
        "dim_date": "(SELECT interaction_date AS d FROM ci UNION SELECT survey_date FROM cs UNION SELECT date FROM cw "
                    "UNION SELECT CAST(month || '-01' AS DATE) FROM cp UNION SELECT CAST(unnest(generate_series("
                    "DATE '2024-01-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE))"}.items()), *ALL4)
_reg("publish_star_schema", STAR_SCHEMA_SQL)

_WORDS = """SELECT unnest(list_distinct(list_transform(regexp_extract_all(verbatim_comment, '\\p{L}+'), lambda x: lower(x)))) AS word,
  csat_score, dsat_flag FROM cs WHERE verbatim_comment IS NOT NULL"""
_UNHAPPY = "CAST(count(*) FILTER (dsat_flag = 'Yes') AS DOUBLE) * 100 / count(*)"
COMMENT_TERMS_SQL = with_clean(f"""SELECT word, count(*) AS surveys, {_mean('csat_score')} AS avg_csat, {_UNHAPPY} AS dsat_rate,
  {_UNHAPPY} / nullif((SELECT {_UNHAPPY} FROM cs WHERE verbatim_comment IS NOT NULL), 0) AS lift FROM words GROUP BY word""",
                               "cs", extra={"words": _WORDS})
_reg("comment_terms", COMMENT_TERMS_SQL)

_LIMITS = {c: f"{c} BETWEEN 0 AND 100" for c in ("schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score",
                                                 "nice_evaluation_score", "kc_quiz_score")}
_LIMITS |= {c: f"{c} >= 0" for c in ("total_callbacks", "callback_rate_pct", "average_hold_time_seconds")}
_LIMITS["aht_seconds"] = "aht_seconds >= 0 AND aht_seconds <> 9999"
CSAT_DRIVERS_SQL = with_clean(" UNION ALL ".join(
    f"""SELECT '{c}' AS measure, count(*) AS agents, CASE WHEN min(m) < max(m) AND min(csat) < max(csat) THEN corr(m, csat) END AS correlation
  FROM (SELECT agent_id, {_mean('csat_score')} AS csat FROM cs GROUP BY 1) JOIN
    (SELECT trim(employee_id) AS agent_id, avg({c}) AS m FROM performance WHERE {good} AND trim(employee_id) <> '' GROUP BY 1)
  USING (agent_id)""" for c, good in _LIMITS.items()), "cs")
_reg("csat_drivers", CSAT_DRIVERS_SQL)

_WRITTEN = f"""SELECT trim(agent_id) AS agent_id, {_dates('interaction_date')} AS day, {_vote('team_name')} AS team,
    CASE WHEN handle_time_seconds >= 0 THEN {_dec('handle_time_seconds')} ELSE 0 END
      + CASE WHEN wrap_time_seconds >= 0 THEN {_dec('wrap_time_seconds')} ELSE 0 END AS seconds
  FROM interaction WHERE agent_id IS NOT NULL AND person_id IS NOT NULL AND {_dates('interaction_date')} IS NOT NULL"""
_TEAM_DAYS = f"""SELECT {_vote('team_name')} AS team, {_dates('date')} AS day, max(scheduled_hours) AS hours
  FROM schedule_adherence WHERE scheduled_hours >= 0 AND {_dates('date')} IS NOT NULL AND {_blank('team_name')} IS NOT NULL GROUP BY 1, 2"""
AGENT_OCCUPANCY_SQL = with_clean("""SELECT agent_id, month, team_name, contacts,
  CASE WHEN scheduled_hours IS NOT NULL THEN coalesce(seconds, 0) / 3600.0 END AS handled_hours, scheduled_hours,
  CASE WHEN scheduled_hours > 0 THEN coalesce(seconds, 0) / 3600.0 / scheduled_hours * 100 END AS occupancy_pct
FROM (SELECT m.*, (SELECT count(*) FROM w WHERE w.agent_id = m.agent_id AND strftime(w.day, '%Y-%m') = m.month) AS contacts,
    (SELECT sum(hours) FROM d WHERE d.team = m.team_name AND strftime(d.day, '%Y-%m') = m.month) AS scheduled_hours,
    (SELECT CAST(sum(seconds) AS DOUBLE) FROM w JOIN d ON w.day = d.day WHERE d.team = m.team_name AND w.agent_id = m.agent_id
       AND strftime(w.day, '%Y-%m') = m.month) AS seconds FROM m)""", extra={
    "w": _WRITTEN, "d": _TEAM_DAYS,
    "m": """SELECT agent_id, month, arg_min(team, (-n, team)) FILTER (team IS NOT NULL) AS team_name FROM (
      SELECT agent_id, strftime(day, '%Y-%m') AS month, team, count(*) AS n FROM w GROUP BY 1, 2, 3) GROUP BY 1, 2"""})
_reg("agent_occupancy", AGENT_OCCUPANCY_SQL)

ESCALATION_BY_DOMAIN_SQL = with_clean(f"""SELECT domain, team_name, interactions, escalated, transferred,
  {_rhu(_rate('escalated', 'interactions'))} AS escalation_rate, {_rhu(_rate('transferred', 'interactions'))} AS transfer_rate
FROM (SELECT domain, {_title('team_name')} AS team_name, count(*) AS interactions,
    count(*) FILTER (call_disposition = 'Escalated') AS escalated,
    count(*) FILTER (call_disposition = 'Transferred') AS transferred FROM ci GROUP BY 1, 2)""", "ci")
_reg("escalation_by_domain", ESCALATION_BY_DOMAIN_SQL)
