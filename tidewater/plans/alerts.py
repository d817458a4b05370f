"""All alerts on logins and sensors in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.sensor_ops import SUSTAINED_RISE_ALERTS_SQL
from tidewater.session import new_folder
from tidewater.sources.tables import follow_table
from tidewater.streaming import alerts


def alert_log(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Repeated login failures, repeated high levels and sustained rises, each alert once.

    Both logs are read as streams to their present end. ``folder`` holds the
    alert table and the streams' progress; name that of a stopped run to resume it.
    """
    folder = folder or new_folder(spark, "alerts")
    alerts.watch(follow_table(spark, base, "login_events"), follow_table(spark, base, "sensor_readings"), folder)
    alerts.close(spark, folder)
    return alerts.alerts(spark, folder)


ALERT_LOG_SQL = f"""
SELECT 'login_failures' AS detector, CAST(user_id AS VARCHAR) AS subject, seq, make_timestamp(ts * 1000000) AS alert_time
FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY seq)
QUALIFY event_type = 'fail' AND lag(event_type) OVER w = 'fail' AND abs(ts - lag(ts) OVER w) < 2
UNION ALL
SELECT 'level_breach', id, seq, make_timestamp(ts * 1000)
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq) QUALIFY vc > 10 AND lag(vc) OVER w > 10
UNION ALL
SELECT 'sustained_rise', id, NULL, make_timestamp(alert_ts * 1000) FROM ({SUSTAINED_RISE_ALERTS_SQL})
"""
