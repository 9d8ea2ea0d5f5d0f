import random
from datetime import timedelta

from skyledger.plans.hosts import host_warning_episodes
from skyledger.streaming.hosts import host_health_heartbeat, stream_missed_heartbeats
from tests.support import assert_matches_reference_sql, rows, parse_utc

START = parse_utc("2026-03-23 20:00")


def sample(host, offset_minutes, cpu=None, memory=None, disk=None):
    metrics = dict(cpu_percent=cpu, memory_percent=memory, disk_percent=disk)
    return dict(
        host=host, sampled_at=START + timedelta(minutes=offset_minutes), **metrics
    )


def test_warning_threshold_is_inclusive_and_ignores_nulls(spark, data):
    data.add(
        "host_samples",
        sample("a", 0, 85.0, 84.9, 100.0),
        sample("b", 0),
        sample("b", 0),
    )
    assert rows(host_health_heartbeat(spark, data), "host", "status", "issues") == [
        ("a", "warning", "High CPU: 85.0%, High disk: 100.0%"),
        ("b", "healthy", "none"),
        ("b", "healthy", "none"),
    ]


def test_warning_episodes_span_multiple_days(spark, data):
    rng = random.Random(2)
    random_samples = [
        sample(
            host, 30 * rng.randrange(300), rng.choice([None, 10.0, 85.0, 90.0, 99.0])
        )
        for host in "aaabbc" * 120
    ]
    data.add(
        "host_samples",
        *random_samples,
        *[sample("full", 90 * n, disk=99.0) for n in range(70)]
    )
    episodes_df = host_warning_episodes(spark, data)
    assert rows(episodes_df.filter("host = 'full'"), "beats", "ongoing") == [(70, True)]
    assert_matches_reference_sql(episodes_df, "host_warning_episodes", data)


def test_missed_heartbeat_is_reported_before_host_resumes(spark, data, output):
    def run_and_collect_alerts():
        alerts_df = stream_missed_heartbeats(spark, data, output)
        return rows(
            alerts_df, "host", "resumed_at IS NOT NULL", "silent_seconds DIV 60"
        )

    data.add(
        "host_samples", sample("quiet", 0), sample("steady", 0), sample("steady", 90)
    )
    assert run_and_collect_alerts() == []
    data.add("host_samples", sample("steady", 91))
    assert run_and_collect_alerts() == [("quiet", False, 91)]
    data.add("host_samples", sample("quiet", 150))
    assert run_and_collect_alerts() == [("quiet", True, 150)]
