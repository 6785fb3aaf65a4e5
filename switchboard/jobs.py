"""Ready-to-run jobs: each takes a SparkSession and the folder holding the raw
tables (``interaction``, ``survey_report``, ``performance``,
``schedule_adherence`` as Parquet) and returns a DataFrame.

Jobs that only report build one lazy plan from the raw tables; jobs whose
purpose is to write (clean tables, exports) write under the session's shared
work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard import rules
from switchboard.functions import (
    map_category, merge_name, normalize_time, parse_dates, parse_months, sentence_case, title_case,
)
from switchboard.operators import audit, contacts, directory, kpi, reports, satisfaction, sort, staffing, stats
from switchboard.operators import faults as fi
from switchboard.plans import cleaning, eda, publish, quarantine, star, validation
from switchboard.plans.resumable import clean_interactions_in_batches
from switchboard.schemas import CLEAN_TABLE_NAMES, RAW_SCHEMAS
from switchboard.session import table_path, work_path
from switchboard.sources import read_raw

SEED = rules.DEFAULT_SEED


class Tables:
    """Raw tables of one folder and the clean tables derived from them (lazy).

    With ``stored=True`` each clean table is written once under the shared
    work folder and read back, for jobs that read a clean table several
    times (medians, box statistics): the cleaning then runs once, and a lost
    executor replays a Parquet scan instead of the whole cleaning lineage.
    """

    def __init__(self, spark: SparkSession, base: str, seed: int = SEED, stored: bool = False):
        self.spark, self.base, self.seed = spark, base, seed
        self._cache: dict[str, DataFrame] = {}
        self._store = _stored(spark, work_path(spark, "clean")) if stored else None

    def raw(self, name: str) -> DataFrame:
        key = f"raw:{name}"
        if key not in self._cache:
            self._cache[key] = read_raw(self.spark, self.base, name)
        return self._cache[key]

    @property
    def raws(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in RAW_SCHEMAS}

    def _get(self, key, build):
        if key not in self._cache:
            df = build()
            if self._store is not None and key in ("ci", "cs", "cp", "cw"):
                df = self._store(df, key)
            self._cache[key] = df
        return self._cache[key]

    @property
    def ci(self) -> DataFrame:
        return self._get("ci", lambda: cleaning.clean_interactions(self.raw("interaction"), self.seed))

    @property
    def cs(self) -> DataFrame:
        return self._get("cs", lambda: cleaning.clean_surveys(self.raw("survey_report"), self.ci, self.seed))

    @property
    def cp(self) -> DataFrame:
        return self._get("cp", lambda: cleaning.clean_performance(self.raw("performance"), self.ci, self.seed))

    @property
    def cw(self) -> DataFrame:
        return self._get("cw", lambda: cleaning.clean_schedule(self.raw("schedule_adherence"), self.seed))

    @property
    def cleans(self) -> dict[str, DataFrame]:
        return {"interaction": self.ci, "survey_report": self.cs, "performance": self.cp,
                "schedule_adherence": self.cw}

    @property
    def clean_by_table_name(self) -> dict[str, DataFrame]:
        return {CLEAN_TABLE_NAMES[k]: v for k, v in self.cleans.items()}

    @property
    def prepared(self) -> "_Prepared":
        return _Prepared(self)


class _Prepared:
    """Exploration-ready tables, each built only when first asked for."""

    BUILD = {
        "interaction": lambda t: eda.prepare_eda_interactions(t.ci),
        "survey_report": lambda t: eda.prepare_eda_surveys(t.cs),
        "performance": lambda t: eda.prepare_eda_performance(t.cp),
        "schedule_adherence": lambda t: eda.prepare_eda_schedule(t.cw),
    }

    def __init__(self, tables: Tables):
        self._t = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._t._get(f"prep:{name}", lambda: self.BUILD[name](self._t))


def _t(spark, base) -> Tables:
    return Tables(spark, base)


def _ts(spark, base) -> Tables:
    return Tables(spark, base, stored=True)


def _stored(spark: SparkSession, root: str):
    """A ``store(df, name)`` that writes ``df`` under ``root`` and reads it back.

    Jobs that read a table several times store it once, which also cuts the
    lineage a lost executor would otherwise replay.
    """
    def store(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return store


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- audits

def row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each raw table and of its clean counterpart."""
    t = _t(spark, base)
    return audit.row_counts(t.raws, t.cleans)


def retention_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows removed by cleaning and the share retained, per table."""
    t = _t(spark, base)
    return audit.retention_report(t.raws, t.cleans)


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Shape, column types and NULL counts of the raw tables as they are stored."""
    return audit.table_profile({n: spark.read.parquet(f"{base.rstrip('/')}/{n}.parquet") for n in RAW_SCHEMAS})


def null_audit(spark: SparkSession, base: str) -> DataFrame:
    """NULL count per column of the four clean tables."""
    return audit.null_audit(_t(spark, base).clean_by_table_name)


BLANK_AUDIT_COLUMNS = ["agent_first_name", "agent_last_name", "employee_first_name",
                       "employee_last_name", "manager_name", "team_name", "domain"]


def blank_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing-or-blank and NULL-only counts of raw interaction name parts."""
    return audit.blank_audit(_t(spark, base).raw("interaction"), BLANK_AUDIT_COLUMNS)


def null_density(spark: SparkSession, base: str) -> DataFrame:
    """Share of NULL cells per raw table."""
    return audit.null_density(_t(spark, base).raws)


def duplicate_keys(spark: SparkSession, base: str, min_count: int = 2) -> DataFrame:
    """Raw interaction and survey ids occurring at least ``min_count`` times."""
    t = _t(spark, base)
    i = audit.duplicate_keys(t.raw("interaction"), ["interaction_id"], min_count)
    s = audit.duplicate_keys(t.raw("survey_report"), ["survey_id"], min_count)
    return (i.select(F.lit("interaction").alias("table_name"), F.col("interaction_id").alias("id"), "occurrences")
            .unionByName(s.select(F.lit("survey_report").alias("table_name"), F.col("survey_id").alias("id"),
                                  "occurrences")))


def duplicate_schedule_keys(spark: SparkSession, base: str) -> DataFrame:
    """Raw team-day keys (team case ignored) occurring more than once."""
    w = _t(spark, base).raw("schedule_adherence")
    return (w.groupBy(F.col("date").alias("raw_date"), F.lower("team_name").alias("team_key"))
             .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("team_name").alias("team_spellings"))
             .where(F.col("occurrences") >= 2))


DISTINCT_VALUE_COLUMNS = ["country", "channel", "call_disposition", "callback_flag", "shift",
                          "team_name", "agent_location", "domain"]


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Case-insensitive domain of raw categorical interaction columns."""
    return audit.distinct_values(_t(spark, base).raw("interaction"), DISTINCT_VALUE_COLUMNS)


COMBINATION_COLUMNS = ["country", "channel", "call_disposition", "shift", "callback_flag"]


def distinct_combinations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct combinations of the five clean interaction labels."""
    return audit.distinct_combinations(_t(spark, base).ci, COMBINATION_COLUMNS)


def distinct_agents(spark: SparkSession, base: str) -> DataFrame:
    """Distinct agents and customers in the clean interactions."""
    ci = _t(spark, base).ci
    return ci.agg(F.count_distinct("agent_id").alias("agents"), F.count_distinct("person_id").alias("customers"),
                  F.count(F.lit(1)).alias("interactions"))


def range_audit(spark: SparkSession, base: str) -> DataFrame:
    """Minimum and maximum of raw numeric measures."""
    t = _t(spark, base)

    def doubles(df):
        return [f.name for f in df.schema.fields if f.dataType.simpleString() == "double"]
    return audit.range_audit({
        "performance": (t.raw("performance"), doubles(t.raw("performance"))),
        "survey_report": (t.raw("survey_report"), ["csat_score", "employee_id"]),
        "schedule_adherence": (t.raw("schedule_adherence"), doubles(t.raw("schedule_adherence"))),
    })


DURATIONS = ["handle_time_seconds", "hold_time_seconds", "wrap_time_seconds"]
SCHEDULE_MEASURES = ["scheduled_hours", "actual_hours", "adherence_pct", "shrinkage_pct",
                     "agents_scheduled", "agents_present"]


def negative_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a negative duration or schedule measure, raw and clean."""
    t = _t(spark, base)
    parts = [("interaction", "raw", t.raw("interaction"), DURATIONS),
             ("interaction", "clean", t.ci, DURATIONS),
             ("schedule_adherence", "raw", t.raw("schedule_adherence"), SCHEDULE_MEASURES),
             ("schedule_adherence", "clean", t.cw, SCHEDULE_MEASURES)]
    return _union([audit.negative_rows(df, cols).select(F.lit(n).alias("table_name"), F.lit(s).alias("stage"),
                                                        "negative_rows") for n, s, df, cols in parts])


def ghost_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw interactions with agent, customer and date all missing, and with any missing."""
    return audit.ghost_rows(_t(spark, base).raw("interaction"), ["agent_id", "person_id", "interaction_date"])


def _presence_rule():
    both = F.col("agents_present").isNotNull() & F.col("agents_scheduled").isNotNull()
    return {"present_le_scheduled": (F.col("agents_present") > F.col("agents_scheduled"), both)}


def rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Schedule rows with more agents present than scheduled, raw and clean."""
    t = _t(spark, base)
    return _union([audit.rule_violations(df, _presence_rule()).select(F.lit(s).alias("stage"), "violations",
                                                                       "checked")
                   for s, df in (("raw", t.raw("schedule_adherence")), ("clean", t.cw))])


def date_coverage(spark: SparkSession, base: str) -> DataFrame:
    """First and last date and distinct months of each clean table."""
    t = _t(spark, base)
    return audit.date_coverage({
        "interaction_clean": (t.ci, "interaction_date"),
        "survey_clean": (t.cs, "survey_date"),
        "schedule_adherence_clean": (t.cw, "date"),
        "performance_clean": (t.cp, F.to_date(F.concat(F.col("month"), F.lit("-01")))),
    })


def clean_validation(spark: SparkSession, base: str) -> DataFrame:
    """After-cleaning checks over the four clean tables; the job fails on any failure."""
    t = _ts(spark, base)
    return validation.clean_validation(t.ci, t.cs, t.cp, t.cw, fail=True)


# ---------------------------------------------------------------- ordering

def sorted_months(spark: SparkSession, base: str) -> DataFrame:
    """Distinct months of clean performance in calendar order."""
    return sort.sorted_months(_t(spark, base).cp, "month")


def longest_interactions(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The n clean interactions with the longest handle time."""
    ci = _t(spark, base).ci
    order = [F.col("handle_time_seconds").desc_nulls_last(), F.col("interaction_id").asc()]
    return sort.top_n(ci, order, n).select("rank", "interaction_id", "agent_id", "handle_time_seconds")


def interaction_page(spark: SparkSession, base: str, offset: int = 200_000, size: int = 200_000) -> DataFrame:
    """One page of clean interactions by position in interaction_id order."""
    ci = _t(spark, base).ci.select("interaction_id", "agent_id", "interaction_date")
    return sort.page(ci, [F.col("interaction_id").asc()], offset, size).select(
        "position", "interaction_id", "agent_id", "interaction_date")


# ---------------------------------------------------------------- rules

def parse_dates_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw date texts of the three dated tables, parsed."""
    t = _t(spark, base)
    parts = [("interaction", "interaction_date"), ("survey_report", "survey_date"), ("schedule_adherence", "date")]
    frames = [t.raw(n).select(F.col(c).alias("raw")).where(F.col("raw").isNotNull()).distinct()
              .select(F.lit(n).alias("source"), "raw", parse_dates("raw").alias("parsed")) for n, c in parts]
    return _union(frames)


def parse_months_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw month texts of performance, parsed to yyyy-MM."""
    p = _t(spark, base).raw("performance")
    return p.select(F.col("month").alias("raw")).where(F.col("raw").isNotNull()).distinct() \
            .select("raw", parse_months("raw").alias("month"))


def _category_rows(df: DataFrame, maps: dict[str, tuple[dict, str]]) -> DataFrame:
    frames = [df.select(F.col(c).alias("raw")).distinct().select(
        F.lit(c).alias("column"), "raw", map_category("raw", syn, other).alias("label"))
        for c, (syn, other) in maps.items()]
    return _union(frames)


INTERACTION_MAPS = {
    "country": (rules.INTERACTION_COUNTRY, rules.COUNTRY_OTHER),
    "channel": (rules.CHANNEL, rules.CHANNEL_OTHER),
    "call_disposition": (rules.DISPOSITION, rules.DISPOSITION_OTHER),
    "callback_flag": (rules.CALLBACK_FLAG, rules.CALLBACK_OTHER),
    "shift": (rules.SHIFT, rules.SHIFT_OTHER),
}
SURVEY_MAPS = {
    "country": (rules.SURVEY_COUNTRY, rules.COUNTRY_OTHER),
    "channel": (rules.CHANNEL, rules.CHANNEL_OTHER),
    "dsat_flag": (rules.DSAT_FLAG, rules.DSAT_OTHER),
}


def map_interaction_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw interaction category text and its clean label."""
    return _category_rows(_t(spark, base).raw("interaction"), INTERACTION_MAPS)


def map_survey_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw survey category text and its clean label."""
    return _category_rows(_t(spark, base).raw("survey_report"), SURVEY_MAPS)


def merge_person_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw (first, last) pairs of agents and customers and their full names."""
    r = _t(spark, base).raw("interaction")
    parts = [("agent", "agent_first_name", "agent_last_name", rules.AGENT_NAME_FALLBACK),
             ("customer", "employee_first_name", "employee_last_name", rules.CUSTOMER_NAME_FALLBACK)]
    return _union([r.select(F.col(f).alias("first"), F.col(lst).alias("last")).distinct().select(
        F.lit(role).alias("role"), "first", "last", merge_name("first", "last", fb).alias("full_name"))
        for role, f, lst, fb in parts])


def sentence_case_names(spark: SparkSession, base: str,
                        mgr_default: str = rules.SURVEY_MANAGER_DEFAULT) -> DataFrame:
    """Schedule team and manager names, first letter upper, with placeholders."""
    w = _t(spark, base).raw("schedule_adherence")
    parts = [("team_name", rules.TEAM_DEFAULT), ("manager_name", mgr_default)]
    return _union([w.select(F.col(c).alias("raw")).distinct().select(
        F.lit(c).alias("column"), "raw", sentence_case("raw", d).alias("clean")) for c, d in parts])


def title_case_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trimmed performance team and manager names, every letter run capitalised."""
    p = _t(spark, base).raw("performance")
    return _union([p.select(F.trim(c).alias("raw")).where(F.col("raw").isNotNull()).distinct().select(
        F.lit(c).alias("column"), "raw", title_case("raw").alias("clean")) for c in ("team_name", "manager_name")])


def normalize_time_text(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw interaction times reduced to HH:mm:ss."""
    r = _t(spark, base).raw("interaction")
    return r.select(F.col("interaction_time").alias("raw")).where(F.col("raw").isNotNull()).distinct() \
            .select("raw", normalize_time("raw").alias("clean"))


def agent_donor_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Per agent, the donor interaction used to fill missing names, team and manager."""
    return cleaning.agent_donor_lookup(_t(spark, base).ci)


def workforce_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Clean schedule rows with absenteeism and utilisation percentages."""
    return kpi.workforce_ratios(_t(spark, base).cw).select(
        "date", "team_name", "agents_scheduled", "agents_present", "actual_hours", "scheduled_hours",
        "absenteeism_rate", "utilization_pct")


# ---------------------------------------------------------------- cleaning jobs

def _checked_clean(spark, base, df, name, unique=None, not_null=(), ranges=None) -> DataFrame:
    """Put the table in its lasting place once its rows are written and keep their rules."""
    ready = publish.write_clean(df, work_path(spark, "ready", name))
    publish.check_table(ready, name, unique=unique, not_null=not_null, ranges=ranges)
    return publish.write_clean(ready, table_path(spark, base, name))


def clean_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Write interaction_clean (typed, replacing), check it, export it as quoted CSV."""
    t = _t(spark, base)
    out = _checked_clean(spark, base, t.ci, "interaction_clean", unique="interaction_id",
                         not_null=("agent_id", "agent_name", "employee_name", "interaction_date"))
    publish.export_clean_csv({"interaction_clean": out}, table_path(spark, base, "export"), verify=False)
    return out


def clean_performance(spark: SparkSession, base: str) -> DataFrame:
    """Write performance_clean (replacing) and check scores, names and month."""
    t = _t(spark, base)
    return _checked_clean(spark, base, t.cp, "performance_clean", not_null=("agent_name", "month"),
                          ranges={c: (0, 100) for c in rules.PERFORMANCE_SCORES})


def clean_surveys(spark: SparkSession, base: str) -> DataFrame:
    """Write survey_clean (replacing) and check ids and labels."""
    t = _t(spark, base)
    out = _checked_clean(spark, base, t.cs, "survey_clean", unique="survey_id")
    bad = out.where(~F.col("channel").isin(*rules.CHANNEL_LABELS)
                    | ~F.col("country").isin(*rules.SURVEY_COUNTRY_LABELS)
                    | ~F.col("dsat_flag").isin(*rules.FLAG_LABELS)).limit(1).count()
    if bad:
        raise publish.CheckFailed("survey_clean: label outside its set")
    return out


def clean_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Write schedule_adherence_clean (replacing) and check required columns."""
    t = _t(spark, base)
    return _checked_clean(spark, base, t.cw, "schedule_adherence_clean",
                          not_null=("date", "team_name", "manager_name", "adherence_pct", "shrinkage_pct"),
                          ranges={"adherence_pct": (0, 100)})


def interaction_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """Interaction cleaning keeping only the top copy of each id."""
    return cleaning.clean_interactions(_t(spark, base).raw("interaction"), SEED, keep="first")


def survey_scalar_fill(spark: SparkSession, base: str) -> DataFrame:
    """Survey cleaning with one interaction row filling every missing agent and manager name."""
    t = _t(spark, base)
    return cleaning.clean_surveys(t.raw("survey_report"), t.ci, SEED, donor="scalar")


def clean_interactions_resumable(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Interaction cleaning in committed batches of at most 200,000 rows.

    ``state`` is the folder of an earlier run to resume, or of a new one that may
    be resumed later; without it every call starts afresh.
    """
    t = _t(spark, base)
    return clean_interactions_in_batches(t.raw("interaction"), state or work_path(spark, "resumable"),
                                         batch_rows=200_000, seed=SEED)


def export_clean_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the four clean tables as quoted CSV and verify the round trip."""
    return publish.export_clean_csv(_ts(spark, base).clean_by_table_name, work_path(spark, "export"))


def publish_final_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write the four final dashboard tables as CSV with headers."""
    t = _ts(spark, base)
    return publish.publish_final_tables(publish.final_tables(t.ci, t.cs, t.cp, t.cw),
                                        table_path(spark, base, "final"))


def publish_to_database(spark: SparkSession, base: str, url: str | None = None,
                        properties: dict | None = None) -> DataFrame:
    """Write the four clean tables to a relational database over JDBC and read them back.

    ``url`` names the database.  Without one, a local session uses an
    in-memory embedded Derby database that lives inside this Spark process
    (no server, no port); a cluster session needs a real ``url``, since
    executors in other processes cannot see that database.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("publish_to_database needs a JDBC url on a cluster")
        url = f"jdbc:derby:memory:{work_path(spark).rsplit('/', 1)[-1].replace('-', '_')};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})}
    return publish.publish_to_database(_ts(spark, base).clean_by_table_name, url, properties)


def load_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Read the four raw files with declared schemas, normalise headers, write raw tables."""
    srcs = {n: spark.read.schema(RAW_SCHEMAS[n]).parquet(f"{base.rstrip('/')}/{n}.parquet") for n in RAW_SCHEMAS}
    return publish.load_raw_tables(spark, srcs, table_path(spark, base, "raw"))


# ---------------------------------------------------------------- KPIs

def interaction_kpis(spark, base):
    """Headline contact volume and mean times."""
    return kpi.interaction_kpis(_t(spark, base).ci)


def disposition_rates(spark, base):
    """Abandonment, escalation, resolution and transfer rates."""
    return kpi.disposition_rates(_t(spark, base).ci)


def callback_rate(spark, base):
    """Share of contacts flagged for a callback."""
    return kpi.callback_rate(_t(spark, base).ci)


def channel_split(spark, base):
    """Contacts and share per channel."""
    return kpi.channel_split(_t(spark, base).ci)


def monthly_interactions(spark, base):
    """Monthly contacts, mean times and growth."""
    return kpi.monthly_interactions(_t(spark, base).ci)


def survey_kpis(spark, base):
    """Headline survey figures."""
    return kpi.survey_kpis(_t(spark, base).cs)


def csat_by_channel(spark, base):
    """Mean CSAT per survey channel."""
    return kpi.csat_by_channel(_t(spark, base).cs)


def csat_by_country(spark, base):
    """Mean CSAT per survey country."""
    return kpi.csat_by_country(_t(spark, base).cs)


def csat_by_manager(spark, base):
    """CSAT and DSAT per manager."""
    return kpi.csat_by_manager(_t(spark, base).cs)


def monthly_csat(spark, base):
    """Monthly CSAT and DSAT."""
    return kpi.monthly_csat(_t(spark, base).cs)


def performance_kpis(spark, base):
    """Overall performance means."""
    return kpi.performance_kpis(_t(spark, base).cp)


def agent_performance(spark, base):
    """Per-agent performance means and callbacks."""
    return kpi.agent_performance(_t(spark, base).cp)


def team_performance(spark, base):
    """Per-team performance means."""
    return kpi.team_performance(_t(spark, base).cp)


def monthly_performance(spark, base):
    """Monthly performance means."""
    return kpi.monthly_performance(_t(spark, base).cp)


def schedule_kpis(spark, base):
    """Overall schedule adherence, shrinkage, absenteeism, utilisation."""
    return kpi.schedule_kpis(_t(spark, base).cw)


def team_schedule(spark, base):
    """Per-team schedule means."""
    return kpi.team_schedule(_t(spark, base).cw)


def team_schedule_check(spark, base):
    """Per-team schedule check."""
    return kpi.team_schedule_check(_t(spark, base).cw)


def monthly_schedule(spark, base):
    """Monthly schedule means."""
    return kpi.monthly_schedule(_t(spark, base).cw)


def kpi_summary(spark, base):
    """All headline KPIs as one long table."""
    t = _t(spark, base)
    return kpi.kpi_summary(t.ci, t.cs, t.cp, t.cw)


def team_ranking(spark, base, exclude=("Team Eta",)):
    """Teams ranked by mean adherence, without the placeholder team."""
    return kpi.team_ranking(kpi.team_performance(_t(spark, base).cp), exclude)


# ---------------------------------------------------------------- reports

def category_share(spark, base):
    """Count and share per channel, disposition and shift label."""
    return reports.category_share(_t(spark, base).ci)


def aht_by_team(spark, base):
    """Mean handle time per team."""
    return reports.aht_by_team(_t(spark, base).ci)


def callback_by_channel(spark, base):
    """Callback rate per channel."""
    return reports.callback_by_channel(_t(spark, base).ci)


def dsat_breakdown(spark, base):
    """CSAT and DSAT per country and channel."""
    return reports.dsat_breakdown(_t(spark, base).cs)


def quality_trend(spark, base):
    """Monthly KC and NICE means."""
    return reports.quality_trend(_t(spark, base).cp)


def staffing_summary(spark, base):
    """Agents scheduled, present and the gap per team."""
    return reports.staffing_summary(_t(spark, base).cw)


def benchmark_scorecard(spark, base):
    """Headline KPIs against their target ranges."""
    t = _t(spark, base)
    return reports.benchmark_scorecard(t.ci, t.cs, t.cp, t.cw)


def survey_rate(spark, base):
    """Surveys per hundred interactions."""
    t = _t(spark, base)
    return reports.survey_rate(t.cs, t.ci)


def monthly_trend_board(spark, base):
    """The monthly trend page in one table."""
    t = _t(spark, base)
    return reports.monthly_trend_board(t.ci, t.cs, t.cp, t.cw)


def agent_scorecard(spark, base):
    """Per-agent contacts, CSAT and adherence."""
    t = _t(spark, base)
    return reports.agent_scorecard(t.ci, t.cs, t.cp)


def approx_handle_quantiles(spark, base):
    """Approximate handle-time percentiles with rank error at most 1%."""
    probs = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    return stats.approx_quantiles(_t(spark, base).ci, "handle_time_seconds", probs, accuracy=1000)


def approx_distinct_customers(spark, base):
    """Approximate distinct customers per month."""
    ci = _t(spark, base).ci
    return (ci.groupBy(F.date_format("interaction_date", "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("interactions"),
                   F.approx_count_distinct("person_id", 0.01).cast("double").alias("customers"))
              .orderBy("month"))


# ---------------------------------------------------------------- exploration

def prepare_eda_interactions(spark, base):
    """Clean interactions prepared for exploration."""
    return _ts(spark, base).prepared["interaction"].select(
        "interaction_id", "interaction_time", "agent_location", "domain", *DURATIONS)


def prepare_eda_surveys(spark, base):
    """Clean surveys with the exploration country label."""
    return _ts(spark, base).prepared["survey_report"].select("survey_id", "country", "csat_score", "dsat_flag",
                                                            "channel")


def prepare_eda_performance(spark, base):
    """Clean performance median-filled and title-cased."""
    return _ts(spark, base).prepared["performance"].select(
        "employee_id", "month", "team_name", "manager_name",
        F.col("total_callbacks").cast("double").alias("total_callbacks"),
        F.col("aht_seconds").cast("double").alias("aht_seconds"))


def prepare_eda_schedule(spark, base):
    """Clean schedule median-filled and title-cased."""
    return _ts(spark, base).prepared["schedule_adherence"].select(
        "date", "team_name", "manager_name", F.col("adherence_pct").cast("double").alias("adherence_pct"),
        F.col("shrinkage_pct").cast("double").alias("shrinkage_pct"))


def value_counts(spark, base):
    """Frequencies of the explored categorical columns."""
    p = _ts(spark, base).prepared
    return stats.value_counts({n: (p[n], cols) for n, cols in eda.COUNTED.items()})


def score_distribution(spark, base):
    """Frequency of each CSAT score."""
    return stats.score_distribution(_ts(spark, base).prepared["survey_report"], "csat_score")


def describe_numeric(spark, base):
    """Summary statistics of every explored measure."""
    p = _ts(spark, base).prepared
    return stats.describe_numeric(stats.long_measures({n: (p[n], cols) for n, cols in eda.DESCRIBED.items()}))


def iqr_outlier_summary(spark, base, k: float = 1.5):
    """IQR fences and outlier count of prepared handle time."""
    return stats.iqr_outlier_summary(_ts(spark, base).prepared["interaction"], "handle_time_seconds", k)


def iqr_outliers(spark, base, k: float = 1.5):
    """Prepared interactions outside the handle-time fences."""
    return stats.iqr_outliers(_ts(spark, base).prepared["interaction"], "handle_time_seconds", k).select(
        "interaction_id", "agent_id", F.col("handle_time_seconds").cast("double").alias("handle_time_seconds"))


def histogram(spark, base):
    """Equal-width histograms of the explored measures."""
    p = _ts(spark, base).prepared
    tables = {}
    for (t, c) in eda.HISTOGRAM_BINS:
        tables.setdefault(t, (p[t], []))[1].append(c)
    return stats.histogram(stats.long_measures(tables), eda.HISTOGRAM_BINS)


def box_stats(spark, base):
    """Box statistics of the explored series."""
    return stats.box_stats(eda.box_long(_ts(spark, base).prepared), ["measure", "group"])


def compare_measures(spark, base):
    """Box statistics of scheduled against actual hours and agents."""
    return stats.box_stats(eda.compare_long(_ts(spark, base).prepared["schedule_adherence"]), ["pair", "type"])


def trend_vs_target(spark, base, target: float = rules.ADHERENCE_TARGET):
    """Monthly mean schedule adherence against the target."""
    return stats.trend_vs_target(_ts(spark, base).prepared["schedule_adherence"], "date", "adherence_pct", target)


# ---------------------------------------------------------------- fault injection

def inject_nulls(spark, base, seed: int = SEED, p: float = 0.065):
    """Clean interactions with cells blanked at rate p."""
    ci = _t(spark, base).ci
    return fi.inject_nulls(ci, "interaction_id", seed, p).select(
        "interaction_id", "agent_id", "agent_name", "interaction_date", "handle_time_seconds", "country")


TEXT_NOISE_COLUMNS = ["agent_name", "agent_location", "team_name", "manager_name", "channel",
                      "call_disposition", "shift", "domain"]


def inject_text_noise(spark, base, seed: int = SEED):
    """Clean interactions with case changes and padding."""
    ci = _t(spark, base).ci
    return fi.inject_text_noise(ci, "interaction_id", TEXT_NOISE_COLUMNS, seed).select(
        "interaction_id", "agent_name", "team_name", "channel", "shift", "domain")


def inject_variants(spark, base, seed: int = SEED):
    """Clean interactions with country aliases and name typos."""
    ci = _t(spark, base).ci
    return fi.inject_variants(ci, "interaction_id", seed).select("interaction_id", "country", "agent_name")


def _perf_keyed(cp):
    return fi.with_row_key(cp, ["employee_id", "month"], "row_key")


def inject_date_formats(spark, base, seed: int = SEED):
    """Clean dates and months rendered as mixed-format text."""
    t = _t(spark, base)
    i = fi.inject_date_formats(t.ci, "interaction_id", "interaction_date", seed).select(
        F.lit("interaction").alias("source"), F.col("interaction_id").alias("row_key"),
        F.col("interaction_date").alias("text"))
    p = fi.inject_date_formats(_perf_keyed(t.cp), "row_key", "month", seed, kind="month").select(
        F.lit("performance").alias("source"), "row_key", F.col("month").alias("text"))
    return i.unionByName(p)


def inject_duplicates(spark, base, seed: int = SEED, rate: float = 0.022):
    """Clean surveys plus exact copies of a share of rows."""
    cs = _t(spark, base).cs
    return fi.inject_duplicates(cs, "survey_id", seed, rate).select("survey_id", "agent_id", "csat_score")


def inject_bad_numbers(spark, base, seed: int = SEED):
    """Sentinels, sign flips and out-of-range scores planted in clean measures."""
    t = _t(spark, base)
    i = fi.inject_bad_numbers(t.ci, "interaction_id", seed,
                              sentinels={"handle_time_seconds": [(0.05, 0), (0.05, 9999)]},
                              negate={"handle_time_seconds": 0.012})
    i = i.select(F.lit("interaction").alias("source"), F.col("interaction_id").alias("row_key"),
                 F.lit("handle_time_seconds").alias("column_name"),
                 F.col("handle_time_seconds").cast("double").alias("value"))
    scores = ["comms_audit_score", "nice_evaluation_score", "kc_quiz_score"]
    p = fi.inject_bad_numbers(_perf_keyed(t.cp), "row_key", seed, bad_scores={c: 0.015 for c in scores})
    p = p.select("row_key", *[F.col(c).cast("double").alias(c) for c in scores]).unpivot(
        ["row_key"], scores, "column_name", "value").select(F.lit("performance").alias("source"), "row_key",
                                                           "column_name", "value")
    return i.unionByName(p)


def inject_orphan_keys(spark, base, seed: int = SEED, p: float = 0.20):
    """Clean surveys with a share of interaction ids pointing nowhere."""
    t = _t(spark, base)
    return fi.inject_orphan_keys(t.cs, t.ci, seed, p).select("survey_id", "interaction_id")


def fault_roundtrip(spark, base, seed: int = SEED):
    """Dirty the clean tables, clean them again, and report the checks."""
    c = _ts(spark, base).clean_by_table_name
    return validation.fault_roundtrip(c["interaction_clean"], c["survey_clean"], c["performance_clean"],
                                      c["schedule_adherence_clean"], seed,
                                      store=_stored(spark, work_path(spark, "roundtrip")))


def hourly_contact_volume(spark, base):
    """Contacts, mean handle time and abandonment per hour of day and channel."""
    return kpi.hourly_contact_volume(_t(spark, base).ci)


def repeat_contacts(spark, base, days: int = 7):
    """Monthly repeat-contact rate: customers contacting again within ``days`` days; unreadable dates are left out."""
    return kpi.repeat_contacts(contacts.dated_contacts(_contacts(spark, base)), days)


def csat_by_handle_band(spark, base):
    """CSAT and DSAT by handle-time band of the surveyed contact."""
    t = _t(spark, base)
    return kpi.csat_by_handle_band(t.cs, t.ci)


# ---------------------------------------------------------------- records, links and the flow of contacts

def quarantine_rejects(spark, base):
    """Write every raw row that cleaning drops to a quarantine table, and count them by reason."""
    t = _t(spark, base)
    return quarantine.quarantine_rejects(t.raws, t.cleans, table_path(spark, base, "quarantine"))


def publish_star_schema(spark, base):
    """Write the clean tables as facts with agent, customer, team and date dimensions."""
    t = _ts(spark, base)
    return star.publish_star_schema(t.ci, t.cs, t.cp, t.cw, table_path(spark, base, "model"))


def _contacts(spark, base) -> DataFrame:
    """Clean interactions whose unreadable dates stay NULL."""
    return cleaning.clean_interactions(_t(spark, base).raw("interaction"), SEED, fill_dates=False)


def peak_load(spark, base):
    """Each day's highest number of contacts in progress at once."""
    return contacts.peak_load(_contacts(spark, base))


def contact_cases(spark, base, gap_days: int = 7):
    """Customers' successive contacts joined into cases."""
    return contacts.contact_cases(_contacts(spark, base), gap_days)


def agent_directory(spark, base):
    """One agreed record per agent from all raw tables that name agents."""
    t = _t(spark, base)
    return directory.agent_directory(t.raw("interaction"), t.raw("survey_report"), t.raw("performance"))


def broken_links(spark, base):
    """Rows of the raw tables that point at contacts, agents, customers or teams which exist nowhere."""
    return directory.broken_links(_t(spark, base).raws)


def agent_occupancy(spark, base):
    """Share of the scheduled time that agents spent on contacts, per month."""
    t = _t(spark, base)
    raw = cleaning.required_interactions(t.raw("interaction")).withColumn("written_team", F.col("team_name"))
    rows = cleaning.interaction_columns(raw, SEED, fill_dates=False, carry=("written_team",))
    return staffing.agent_occupancy(contacts.dated_contacts(rows), t.raw("schedule_adherence"))


def contact_forecast(spark, base):
    """Monthly contacts to expect per service domain, and how the forecast did on the latest months."""
    return staffing.contact_forecast(contacts.dated_contacts(_contacts(spark, base)))


def comment_terms(spark, base):
    """Words of survey comments and how dissatisfied the customers are who use them."""
    return satisfaction.comment_terms(_t(spark, base).cs)


def csat_drivers(spark, base):
    """Correlation of agents' performance measures with their customers' satisfaction."""
    t = _t(spark, base)
    return satisfaction.csat_drivers(t.cs, t.raw("performance"))


def escalation_by_domain(spark, base):
    """Escalated and transferred contacts and their shares per service domain and team."""
    return contacts.escalation_by_domain(_t(spark, base).ci)
