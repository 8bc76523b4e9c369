"""Account preset: the type 2 account dimension and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.time import as_timestamp, instant, utc_date, utc_hour, utc_midnight
from ..operators.audit import combine, violation_check
from ..operators.history import as_of, build_scd2
from ..operators.sequence import cells_by_key, next_row, previous_row, running_sum
from ..operators.two_times import known_history
from ..sources.sinks import write_and_read
from ..sources.tables import ACCOUNT_DIMENSION, ACCOUNT_EVENTS, read_table
from ..sources.workspace import join_path, work_area

CREDIT = DecimalType(18, 2)
TRACKED = ["status", "region", "credit_limit", "risk_score"]
# Events of an account in effect order; the loader's sequence number breaks ties.
EVENT_ORDER = ["event_ts", "event_seq"]
DIMENSION_COLUMNS = ["account_id", "customer_id", "status", "region", "credit_limit", "risk_score",
                     "valid_from", "valid_to", "current_flag", "state_hash"]
STATE_AS_OF_DEFAULT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def type_account_events(events: DataFrame) -> DataFrame:
    """Parse event_ts like trade times; credit_limit to decimal(18,2), risk_score to int."""
    types = {f.name: f.dataType for f in events.schema.fields}
    return events.withColumns({
        "event_ts": as_timestamp("event_ts", types["event_ts"]),
        "credit_limit": F.col("credit_limit").try_cast(CREDIT),
        "risk_score": F.col("risk_score").try_cast("int"),
    })


def account_versions(events: DataFrame, order: Sequence[str] = EVENT_ORDER, bucket=utc_hour) -> DataFrame:
    """Versions of each account (NULL is one account), keeping the order columns.

    Whole repeated lines are identical in every order column and value, so the later copy is
    an unchanged state and adds no version. A change to customer_id alone is not a version.
    `bucket` maps event_ts to the sequence cell (the UTC hour by default; `utc_date`
    gives fewer cells).
    """
    typed = type_account_events(events)
    return build_scd2(typed, ["account_id"], "event_ts", list(order), TRACKED,
                      carried=["customer_id"], keep=list(order), bucket=bucket(F.col("event_ts")))


def dimension(versions: DataFrame) -> DataFrame:
    return versions.select(*DIMENSION_COLUMNS)


def version_order(order: Sequence[str] = EVENT_ORDER) -> list[str]:
    """Order of versions: valid_from (NULL first), then the order of their events."""
    return ["valid_from", *[c for c in order if c != "event_ts"]]


def latest_states(versions: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Each account's last kept version, which is its open one."""
    position = F.struct(*[F.col(c) for c in version_order(order)])
    state = F.struct(*[F.col(c) for c in DIMENSION_COLUMNS if c != "account_id"])
    return (versions.groupBy("account_id").agg(F.max_by(state, position).alias("s"))
            .select("account_id", "s.*"))


def version_stats(versions: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    position = F.struct(*[F.col(c) for c in version_order(order)])
    return versions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count_if(F.col("valid_from") == F.col("valid_to")).alias("zero_length_count"),
        F.min("valid_from").alias("first_valid_from"),
        F.max_by(F.when(F.col("current_flag"), F.col("status")),
                 F.when(F.col("current_flag"), position)).alias("current_status"))


def month_end_states(dim: DataFrame, first_start: datetime, last_start: datetime) -> DataFrame:
    """State of every account at each first-of-month midnight UTC t in [first_start, last_start],
    labelled month_end = t - 1 day. Each version emits the month starts it covers, so the work
    is proportional to the output, with no join between accounts and months."""
    lo, hi = instant(first_start), instant(last_start)
    start_day = utc_date("valid_from")
    start_month = F.trunc(start_day, "month")
    first_t = F.when(utc_midnight(start_month) == F.col("valid_from"), start_month
                     ).otherwise(F.add_months(start_month, 1))
    end_day = utc_date("valid_to")
    end_month = F.trunc(end_day, "month")
    last_t = F.when(F.col("valid_to").isNull(), utc_date(hi).cast("date")).otherwise(
        F.when(utc_midnight(end_month) < F.col("valid_to"), end_month).otherwise(F.add_months(end_month, -1)))
    lo_d, hi_d = utc_date(lo), utc_date(hi)
    first_c = F.greatest(first_t, lo_d)
    last_c = F.least(last_t, hi_d)
    months = F.when(first_c <= last_c, F.sequence(first_c, last_c, F.expr("INTERVAL 1 MONTH")))
    return (dim.where(F.col("valid_from").isNotNull())
            .select("*", F.explode(months).alias("__t"))
            .select(F.date_sub("__t", 1).alias("month_end"), "account_id", "customer_id", "status",
                    "region", "credit_limit", "risk_score"))


def transitions(versions: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Count status moves between consecutive versions of each account."""
    with_prev = previous_row(versions, ["account_id"], version_order(order), utc_date("valid_from"),
                             ["status"], "__prev")
    moves = with_prev.where(F.col("__prev").isNotNull()).select(
        F.col("__prev.status").alias("from_status"), F.col("status").alias("to_status"), "account_id")
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transition_count"),
        F.count_distinct(F.struct("account_id")).alias("account_count"))


def integrity_checks(versions: DataFrame, table: str, audit_ts, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Three audit rows: accounts without exactly one current version; overlapping version
    pairs; versions whose valid_to is not the next version's valid_from.

    Overlaps are counted with a sweep instead of comparing all pairs: interval starts and ends
    form one sequence per account (ends first at equal times), a running sum gives the
    intervals open just before each start, and their total is the number of overlapping pairs.
    """
    current = (versions.groupBy("account_id").agg(F.count_if("current_flag").alias("c"))
               .agg(F.count_if(F.col("c") != 1).alias("n")))
    live = versions.where(F.col("valid_from").isNotNull()
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    starts = live.select("account_id", F.col("valid_from").alias("t"), F.lit(1).alias("kind"),
                         F.lit(1).alias("delta"), "state_hash")
    ends = live.where(F.col("valid_to").isNotNull()).select(
        "account_id", F.col("valid_to").alias("t"), F.lit(0).alias("kind"), F.lit(-1).alias("delta"),
        "state_hash")
    sweep = running_sum(starts.unionByName(ends), ["account_id"], ["t", "kind", "state_hash"],
                        utc_date("t"), "delta", "open_now")
    overlap = (sweep.where(F.col("kind") == 1)
               .agg(F.coalesce(F.sum(F.col("open_now") - 1), F.lit(0)).alias("n")))
    nxt = next_row(versions, ["account_id"], version_order(order), utc_date("valid_from"),
                   ["valid_from"], "__next")
    gaps = nxt.where(F.col("__next").isNotNull()).agg(
        F.count_if(~F.col("valid_to").eqNullSafe(F.col("__next.valid_from"))).alias("n"))
    return combine([violation_check(current, "current_per_account", table, audit_ts),
                    violation_check(overlap, "interval_overlap", table, audit_ts),
                    violation_check(gaps, "interval_gap", table, audit_ts)])


# ---- jobs over the feed tables -------------------------------------------------------------

def versions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, ACCOUNT_EVENTS)
    return account_versions(events, bucket=cells_by_key(events, "account_id", utc_hour))


def account_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension(versions_from_tables(spark, tables_dir))


def account_scd2_build(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the dimension as a full rebuild and return it as stored."""
    warehouse = warehouse or work_area(spark, "account_scd2_build")
    return write_and_read(account_dimension(spark, tables_dir), join_path(warehouse, "silver", "account_scd2"))


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_states(versions_from_tables(spark, tables_dir)).select(
        "account_id", "customer_id", "status", "region", "credit_limit", "risk_score",
        "valid_from", "state_hash")


def state_as_of(spark: SparkSession, tables_dir: str, t: datetime = STATE_AS_OF_DEFAULT) -> DataFrame:
    return as_of(account_dimension(spark, tables_dir), instant(t)).select(
        "account_id", "customer_id", "status", "region", "credit_limit", "risk_score",
        "valid_from", "valid_to", "state_hash")


def account_version_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_stats(versions_from_tables(spark, tables_dir))


def account_month_end_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end states from the month after the first version start to the month after the last.

    The two bounds are one small aggregate read on the driver; all rows stay on executors.
    """
    dim = account_dimension(spark, tables_dir)
    bounds = dim.agg(F.min("valid_from").alias("lo"), F.max("valid_from").alias("hi")).select(
        utc_midnight(F.add_months(F.trunc(utc_date("lo"), "month"), 1)).alias("lo"),
        utc_midnight(F.add_months(F.trunc(utc_date("hi"), "month"), 1)).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return month_end_states(dim.limit(0), datetime(1970, 1, 1), datetime(1970, 1, 1))
    return month_end_states(dim, bounds["lo"], bounds["hi"])


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions(versions_from_tables(spark, tables_dir))


def scd2_integrity_checks(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    from .reconciliation import DEFAULT_RUN_TS

    return integrity_checks(versions_from_tables(spark, tables_dir), ACCOUNT_DIMENSION,
                            run_ts or DEFAULT_RUN_TS)


def account_history_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that the dimension ever had, with the periods in which it had it.

    For an instant K, the rows with known_from <= K < known_to (NULL: still known) are the dimension as it
    could be built at K, so a past report can be explained after late events have changed the history.
    """
    events = read_table(spark, tables_dir, ACCOUNT_EVENTS)
    cell = cells_by_key(events, "account_id", utc_hour)(F.col("event_ts"))
    states = type_account_events(events).select(
        F.col("account_id").alias("key"), F.col("event_ts").alias("at"), F.col("event_seq").alias("seq"),
        F.col("customer_id").alias("carried"), F.to_json(F.struct(*TRACKED)).alias("state"), F.col("ingestion_ts").alias("known"),
        F.coalesce(F.unix_micros(cell), F.lit(-(1 << 62))).alias("cell"))
    history = known_history(states, F.col("cell"), work_area(spark, "account_history_as_known"))
    tracked = F.from_json("state", "status string, region string, credit_limit decimal(18,2), risk_score int")
    return history.withColumn("state", tracked).select(
        F.col("key").alias("account_id"), F.col("carried").alias("customer_id"), "state.*", "valid_from", "valid_to", "known_from", "known_to")


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

def account_dimension_sql(source: str = "account_events", order: str = "event_seq") -> str:
    """The type 2 dimension over an account-event relation, in DuckDB SQL; `order` breaks ties
    after event_ts and must include event_seq."""
    return r"""
WITH ev AS (
  SELECT account_id, customer_id, status, region,
         CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit, CAST(risk_score AS INTEGER) AS risk_score,
         CASE WHEN regexp_full_match(event_ts,
                  '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\d{2}:\d{2})$') THEN event_ts
                                 ELSE event_ts || '+00:00' END AS TIMESTAMPTZ) END AS event_ts,
         event_seq, * EXCLUDE (account_id, customer_id, status, region, credit_limit, risk_score, event_ts, event_seq)
  FROM """ + source + """),
marked AS (
  SELECT *,
    lag(status) OVER w AS p_status, lag(region) OVER w AS p_region,
    lag(credit_limit) OVER w AS p_limit, lag(risk_score) OVER w AS p_risk,
    row_number() OVER w AS rn
  FROM ev WINDOW w AS (PARTITION BY account_id ORDER BY event_ts ASC NULLS FIRST, """ + order + """)),
kept AS (
  SELECT * FROM marked
  WHERE rn = 1 OR status IS DISTINCT FROM p_status OR region IS DISTINCT FROM p_region
     OR credit_limit IS DISTINCT FROM p_limit OR risk_score IS DISTINCT FROM p_risk)
SELECT account_id, customer_id, status, region, credit_limit, risk_score,
       event_ts AS valid_from, lead(event_ts) OVER w AS valid_to,
       lead(event_ts) OVER w IS NULL AS current_flag,
       sha256(concat_ws('||', coalesce(status, ''), coalesce(region, ''),
                        coalesce(CAST(credit_limit AS VARCHAR), ''),
                        coalesce(CAST(risk_score AS VARCHAR), ''))) AS state_hash,
       event_seq
FROM kept WINDOW w AS (PARTITION BY account_id ORDER BY event_ts ASC NULLS FIRST, """ + order + """)
"""

ACCOUNT_DIMENSION_SQL = account_dimension_sql()

CURRENT_STATE_SQL = f"""
SELECT account_id, customer_id, status, region, credit_limit, risk_score, valid_from, state_hash
FROM ({ACCOUNT_DIMENSION_SQL})
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY valid_from DESC NULLS LAST, event_seq DESC) = 1
"""

STATE_AS_OF_SQL = f"""
SELECT account_id, customer_id, status, region, credit_limit, risk_score, valid_from, valid_to, state_hash
FROM ({ACCOUNT_DIMENSION_SQL})
WHERE valid_from <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-01-01 00:00:00+00')
"""

ACCOUNT_VERSION_STATS_SQL = f"""
SELECT account_id, count(*) AS version_count,
       count(*) FILTER (WHERE valid_from = valid_to) AS zero_length_count,
       min(valid_from) AS first_valid_from,
       arg_max(status, (valid_from, event_seq)) FILTER (WHERE current_flag) AS current_status
FROM ({ACCOUNT_DIMENSION_SQL}) GROUP BY account_id
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transition_count,
       count(DISTINCT coalesce(account_id, '<none>')) AS account_count
FROM (
  SELECT account_id, status AS to_status,
         lag(status) OVER w AS from_status, row_number() OVER w AS rn
  FROM ({ACCOUNT_DIMENSION_SQL})
  WINDOW w AS (PARTITION BY account_id ORDER BY valid_from ASC NULLS FIRST, event_seq))
WHERE rn > 1 GROUP BY ALL
"""

ACCOUNT_MONTH_END_STATES_SQL = f"""
WITH dim AS ({ACCOUNT_DIMENSION_SQL}),
bounds AS (
  SELECT date_trunc('month', CAST(timezone('UTC', min(valid_from)) AS DATE)) + INTERVAL 1 MONTH AS lo,
         date_trunc('month', CAST(timezone('UTC', max(valid_from)) AS DATE)) + INTERVAL 1 MONTH AS hi
  FROM dim),
months AS (SELECT CAST(m AS DATE) AS m FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) g(m))
SELECT CAST(m - INTERVAL 1 DAY AS DATE) AS month_end, account_id, customer_id, status, region,
       credit_limit, risk_score
FROM months JOIN dim
  ON dim.valid_from <= timezone('UTC', CAST(m AS TIMESTAMP))
 AND (dim.valid_to IS NULL OR dim.valid_to > timezone('UTC', CAST(m AS TIMESTAMP)))
"""

# The dimension built anew for every instant at which an account's events became known.
ACCOUNT_HISTORY_AS_KNOWN_SQL = f"""
WITH instants AS (
  SELECT account_id, ingestion_ts AS k, row_number() OVER w AS nr, lead(ingestion_ts) OVER w AS next_k
  FROM (SELECT DISTINCT account_id, ingestion_ts FROM account_events) WINDOW w AS (PARTITION BY account_id ORDER BY ingestion_ts)),
known AS (
  SELECT e.* REPLACE ({{'id': e.account_id, 'nr': i.nr, 'k': i.k, 'next_k': i.next_k}} AS account_id)
  FROM account_events e JOIN instants i ON e.account_id IS NOT DISTINCT FROM i.account_id AND e.ingestion_ts <= i.k),
versions AS (
  SELECT account_id.id AS id, customer_id, status, region, credit_limit, risk_score, valid_from, valid_to,
         account_id.nr AS nr, account_id.k AS k, account_id.next_k AS next_k
  FROM ({account_dimension_sql("known")}) WHERE valid_from IS NOT NULL AND valid_from IS DISTINCT FROM valid_to),
periods AS (
  SELECT *, nr - row_number() OVER (PARTITION BY id, customer_id, status, region, credit_limit, risk_score, valid_from, valid_to
                                    ORDER BY nr) AS period FROM versions)
SELECT id AS account_id, customer_id, status, region, credit_limit, risk_score, valid_from, valid_to,
       min(k) AS known_from, arg_max({{'k': next_k}}, nr).k AS known_to
FROM periods GROUP BY id, customer_id, status, region, credit_limit, risk_score, valid_from, valid_to, period
"""
