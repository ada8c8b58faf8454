"""Jobs over a latency probe log: ``ping_log``, one row per probe round trip.

A probe client sends numbered requests (``seq``) of a run alternately to two server instances
and logs send, handle and receive times. Rows repeated with the same ``probe_id`` are copies
of one probe and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timing import endpoint, micros_between, millis_between, seconds_rounded
from tessera.operators.ordering import sequence_gaps
from tessera.operators.quantiles import approx_quantile, latency_summary
from tessera.sources.tables import read_table


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct probes with their instance label and round-trip latency (null on timeout)."""
    log = read_table(spark, data_dir, "ping_log").dropDuplicates(["probe_id"])
    return log.withColumns(
        {
            "instance": endpoint(F.col("host"), F.col("port")),
            "latency_ms": millis_between(F.col("sent_at"), F.col("received_at")),
        }
    )


_PROBES = """
p AS (SELECT DISTINCT ON (probe_id) *, host || ':' || CAST(port AS VARCHAR) AS instance,
             date_diff('microsecond', sent_at, received_at) / 1000.0 AS latency_ms
      FROM ping_log)
"""

_ROUND_UPTIME = (
    "sign(date_diff('microsecond', started_at, handled_at)) * "
    "((abs(date_diff('microsecond', started_at, handled_at)) + 5000) // 10000) / 100.0"
)


def probe_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe: probe_id, run_id, seq, instance, latency_ms and the instance's uptime_s."""
    return probes(spark, data_dir).select(
        "probe_id", "run_id", "seq", "instance", "latency_ms",
        seconds_rounded(F.col("started_at"), F.col("handled_at")).alias("uptime_s"),
    )


PROBE_TIMINGS_SQL = f"""
WITH {_PROBES}
SELECT probe_id, run_id, seq, instance, latency_ms, {_ROUND_UPTIME} AS uptime_s FROM p
"""


def _latency_summary(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return latency_summary(probes(spark, data_dir), "latency_ms", [key])


def _latency_summary_sql(key: str) -> str:
    return f"""
WITH {_PROBES},
r AS (SELECT {key}, latency_ms, row_number() OVER (PARTITION BY {key} ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY {key}) AS n FROM p WHERE latency_ms IS NOT NULL)
SELECT {key}, max(n) AS n_probes, avg(latency_ms) AS avg_ms,
       max(latency_ms) FILTER (WHERE rn = greatest(1, floor(0.95 * n))) AS p95_ms
FROM r GROUP BY {key}
"""


def run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, both targets pooled: n_probes, mean and floor-rank p95 latency."""
    return _latency_summary(spark, data_dir, "run_id")


RUN_LATENCY_SQL = _latency_summary_sql("run_id")


def instance_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance over the whole log: n_probes, mean and floor-rank p95 latency."""
    return _latency_summary(spark, data_dir, "instance")


INSTANCE_LATENCY_SQL = _latency_summary_sql("instance")


def instance_latency_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance: exact n_probes and an approximate p95 latency (rank error at most n / 10000)."""
    answered = probes(spark, data_dir).filter(F.col("latency_ms").isNotNull())
    return approx_quantile(answered, "latency_ms", 0.95, by=["instance"], name="p95_ms_approx").select(
        "instance", F.col("n").alias("n_probes"), "p95_ms_approx"
    )


def instance_lives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instance's lives: one row per distinct start time with the probes it served."""
    started = probes(spark, data_dir).filter(F.col("started_at").isNotNull())
    return started.groupBy("instance", "started_at").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


INSTANCE_LIVES_SQL = f"""
WITH {_PROBES}
SELECT instance, started_at, count(*) AS n_probes, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM p WHERE started_at IS NOT NULL GROUP BY instance, started_at
"""


def instance_latest_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance: its last handled probe, that probe's start time and the uptime it reported."""
    handled = probes(spark, data_dir).filter(F.col("handled_at").isNotNull() & F.col("started_at").isNotNull())
    last = handled.groupBy("instance").agg(F.max(F.struct("handled_at", "started_at")).alias("_last"))
    return last.select(
        "instance",
        F.col("_last.handled_at").alias("last_handled_at"),
        F.col("_last.started_at").alias("started_at"),
        seconds_rounded(F.col("_last.started_at"), F.col("_last.handled_at")).alias("uptime_s"),
    )


INSTANCE_LATEST_UPTIME_SQL = f"""
WITH {_PROBES},
r AS (SELECT instance, handled_at, started_at,
             row_number() OVER (PARTITION BY instance ORDER BY handled_at DESC, started_at DESC) AS rn
      FROM p WHERE handled_at IS NOT NULL AND started_at IS NOT NULL)
SELECT instance, handled_at AS last_handled_at, started_at, {_ROUND_UPTIME} AS uptime_s FROM r WHERE rn = 1
"""


def probe_alternation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: its two targets (instances of the first even and first odd seq) and probes off the pattern."""
    p = probes(spark, data_dir).select("run_id", "seq", "instance")
    even = F.col("seq") % 2 == 0
    targets = p.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.min(F.when(even, F.struct("seq", "instance")))["instance"].alias("first_target"),
        F.min(F.when(~even, F.struct("seq", "instance")))["instance"].alias("second_target"),
    )
    expected = F.when(even, F.col("first_target")).otherwise(F.col("second_target"))
    off = p.join(targets.select("run_id", "first_target", "second_target"), "run_id").groupBy("run_id").agg(
        F.count_if(~F.col("instance").eqNullSafe(expected)).alias("n_off")
    )
    return targets.join(off, "run_id").select("run_id", "n_probes", "first_target", "second_target", "n_off")


PROBE_ALTERNATION_AUDIT_SQL = f"""
WITH {_PROBES},
t AS (SELECT run_id, count(*) AS n_probes,
             arg_min(instance, seq) FILTER (WHERE seq % 2 = 0) AS first_target,
             arg_min(instance, seq) FILTER (WHERE seq % 2 = 1) AS second_target
      FROM p GROUP BY run_id)
SELECT t.run_id, t.n_probes, t.first_target, t.second_target,
       count(*) FILTER (WHERE p.instance IS DISTINCT FROM
                        CASE WHEN p.seq % 2 = 0 THEN t.first_target ELSE t.second_target END) AS n_off
FROM t JOIN p USING (run_id) GROUP BY ALL
"""


def lost_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ranges of sequence numbers never logged (from 0 up to the run's last), so runs
    whose statistics miss probes can be flagged: run_id, first_missing, last_missing, n_missing."""
    log = read_table(spark, data_dir, "ping_log").select("run_id", "seq")
    return sequence_gaps(log, ["run_id"], "seq", start=0)


LOST_PROBES_SQL = """
WITH p AS (SELECT DISTINCT run_id, seq FROM ping_log),
l AS (SELECT *, lag(seq) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM p)
SELECT run_id, prev + 1 AS first_missing, seq - 1 AS last_missing, seq - prev - 1 AS n_missing FROM l WHERE seq - prev > 1
UNION ALL
SELECT run_id, 0, min(seq) - 1, min(seq) FROM p GROUP BY run_id HAVING min(seq) > 0
"""


def instance_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instance restart: the previous life's start and last handled probe, the new start, and
    the downtime between them in seconds (exact microseconds / 1e6).

    The window runs over one row per life (an aggregated table), not over probes.
    """
    handled = probes(spark, data_dir).filter(F.col("started_at").isNotNull() & F.col("handled_at").isNotNull())
    lives = handled.groupBy("instance", "started_at").agg(F.max("handled_at").alias("last_handled_at"))
    w = Window.partitionBy("instance").orderBy("started_at")
    paired = lives.select(
        "instance",
        F.lag("started_at").over(w).alias("previous_started_at"),
        F.lag("last_handled_at").over(w).alias("previous_last_handled_at"),
        "started_at",
    ).filter(F.col("previous_started_at").isNotNull())
    return paired.withColumn(
        "downtime_s", micros_between(F.col("previous_last_handled_at"), F.col("started_at")) / F.lit(1_000_000.0)
    )


INSTANCE_DOWNTIME_SQL = f"""
WITH {_PROBES},
l AS (SELECT instance, started_at, max(handled_at) AS last_handled_at FROM p
      WHERE started_at IS NOT NULL AND handled_at IS NOT NULL GROUP BY instance, started_at),
w AS (SELECT instance, lag(started_at) OVER (PARTITION BY instance ORDER BY started_at) AS previous_started_at,
             lag(last_handled_at) OVER (PARTITION BY instance ORDER BY started_at) AS previous_last_handled_at,
             started_at FROM l)
SELECT instance, previous_started_at, previous_last_handled_at, started_at,
       date_diff('microsecond', previous_last_handled_at, started_at) / 1000000.0 AS downtime_s
FROM w WHERE previous_started_at IS NOT NULL
"""


def run_target_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the mean latency of each of its two targets and their difference, to spot one slow
    instance inside runs that pool both: run_id, first_target, first_avg_ms, second_target,
    second_avg_ms, gap_ms (second minus first). Targets are as in the alternation audit.
    """
    p = probes(spark, data_dir).select("run_id", "seq", "instance", "latency_ms")
    even = F.col("seq") % 2 == 0
    targets = p.groupBy("run_id").agg(
        F.min(F.when(even, F.struct("seq", "instance")))["instance"].alias("first_target"),
        F.min(F.when(~even, F.struct("seq", "instance")))["instance"].alias("second_target"),
    )
    means = p.groupBy("run_id", "instance").agg(F.avg("latency_ms").alias("avg_ms"))
    first = means.select("run_id", F.col("instance").alias("first_target"), F.col("avg_ms").alias("first_avg_ms"))
    second = means.select("run_id", F.col("instance").alias("second_target"), F.col("avg_ms").alias("second_avg_ms"))
    out = targets.join(first, ["run_id", "first_target"], "left").join(second, ["run_id", "second_target"], "left")
    return out.select(
        "run_id", "first_target", "first_avg_ms", "second_target", "second_avg_ms",
        (F.col("second_avg_ms") - F.col("first_avg_ms")).alias("gap_ms"),
    )


RUN_TARGET_LATENCY_SQL = f"""
WITH {_PROBES},
t AS (SELECT run_id, arg_min(instance, seq) FILTER (WHERE seq % 2 = 0) AS first_target,
             arg_min(instance, seq) FILTER (WHERE seq % 2 = 1) AS second_target FROM p GROUP BY run_id),
m AS (SELECT run_id, instance, avg(latency_ms) AS avg_ms FROM p GROUP BY run_id, instance)
SELECT t.run_id, t.first_target, a.avg_ms AS first_avg_ms, t.second_target, b.avg_ms AS second_avg_ms,
       b.avg_ms - a.avg_ms AS gap_ms
FROM t LEFT JOIN m a ON a.run_id = t.run_id AND a.instance = t.first_target
       LEFT JOIN m b ON b.run_id = t.run_id AND b.instance = t.second_target
"""


TIME_LIMIT_MICROS = 3_000_000


def instance_availability(spark: SparkSession, data_dir: str, limit_micros: int = TIME_LIMIT_MICROS) -> DataFrame:
    """Share of probes each instance answered within the client's time limit, per day of sending.

    Latency summaries leave failed probes out, so an instance that often fails can look fast there.
    """
    micros = micros_between(F.col("sent_at"), F.col("received_at"))
    failed = (micros.isNull() | (micros > limit_micros)).cast("long")
    days = probes(spark, data_dir).groupBy("instance", F.to_date("sent_at").alias("day"))
    counts = days.agg(F.count(F.lit(1)).alias("n_probes"), F.sum(failed).alias("n_failed"))
    return counts.withColumn("availability", (F.col("n_probes") - F.col("n_failed")) / F.col("n_probes"))


INSTANCE_AVAILABILITY_SQL = f"""
WITH {_PROBES},
d AS (SELECT instance, CAST(sent_at AS DATE) AS day, count(*) AS n_probes,
             count(*) FILTER (WHERE received_at IS NULL OR received_at > sent_at + INTERVAL 3 SECOND) AS n_failed
      FROM p GROUP BY ALL)
SELECT instance, day, n_probes, n_failed, (n_probes - n_failed) / n_probes AS availability FROM d
"""


TILE_US = 60_000_000


def instance_concurrency(spark: SparkSession, data_dir: str, limit_us: int = 3_000_000) -> DataFrame:
    """How long each instance had exactly ``n_open`` probes open at once: instance, n_open, duration_us.

    A probe is open until its answer, at most ``limit_us``. Each is cut at full minutes, so that every minute of
    an instance can be counted on its own: no task needs the whole history of a busy one.
    """
    log = read_table(spark, data_dir, "ping_log").select("probe_id", "host", "port", "sent_at", "received_at").dropDuplicates(["probe_id"])
    start = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("sent_at"))
    span = F.least(F.coalesce(micros_between(F.col("sent_at"), F.col("received_at")), F.lit(limit_us)), F.lit(limit_us))
    spans = log.select(endpoint(F.col("host"), F.col("port")).alias("instance"), start.alias("a"), (start + span).alias("b")).filter("a < b")
    minutes = F.sequence(F.floor(F.col("a") / TILE_US), F.floor((F.col("b") - 1) / TILE_US))
    pieces = spans.select("*", F.explode(minutes).alias("minute")).select(
        "instance", "minute", F.greatest("a", F.col("minute") * TILE_US).alias("a"), F.least("b", (F.col("minute") + 1) * TILE_US).alias("b")
    )
    edges = F.array(*[F.struct(F.col(at).alias("at"), F.lit(step).alias("step")) for at, step in (("a", 1), ("b", -1))])
    by_time = Window.partitionBy("instance", "minute").orderBy("at")
    counted = pieces.select("instance", "minute", F.inline(edges)).select(
        "instance", F.sum("step").over(by_time).alias("n_open"), (F.lead("at").over(by_time) - F.col("at")).alias("us")
    )
    # Of edges at one moment only the last has any time until the next.
    return counted.filter("n_open > 0 AND us > 0").groupBy("instance", "n_open").agg(F.sum("us").alias("duration_us"))


INSTANCE_CONCURRENCY_SQL = f"""
WITH {_PROBES},
s AS (SELECT instance, sent_at AS a, least(coalesce(received_at, sent_at + INTERVAL 3 SECOND), sent_at + INTERVAL 3 SECOND) AS b FROM p),
e AS (SELECT instance, a AS t, 1 AS step FROM s WHERE a < b UNION ALL SELECT instance, b, -1 FROM s WHERE a < b),
m AS (SELECT instance, t, sum(step) AS step FROM e GROUP BY instance, t),
c AS (SELECT instance, sum(step) OVER w AS n_open, date_diff('microsecond', t, lead(t) OVER w) AS us FROM m
      WINDOW w AS (PARTITION BY instance ORDER BY t))
SELECT instance, CAST(n_open AS BIGINT) AS n_open, CAST(sum(us) AS BIGINT) AS duration_us FROM c WHERE n_open > 0 GROUP BY instance, n_open
"""
