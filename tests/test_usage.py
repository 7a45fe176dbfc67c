"""Tests that compare the token bucket with exact arithmetic and the sketches with exact counts."""

import bisect
import random
from fractions import Fraction
from unittest import mock

import pytest

from tenantframe.operators import rate_limits, sketches
from tenantframe.plans.usage import jobs
from tests.support import at, collect_sorted, write_export


def simulate_token_bucket_throttling(timestamps_us, quota):
    """Yield whether each request is throttled (less than one token left), given sorted times in microseconds."""
    tokens = Fraction(quota)
    last_refill_us = timestamps_us[0]
    for timestamp_us in timestamps_us:
        tokens = min(
            quota,
            tokens + Fraction(quota * (timestamp_us - last_refill_us), 60_000_000),
        )
        last_refill_us = timestamp_us
        yield tokens < 1
        tokens -= tokens >= 1


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_token_bucket_matches_exact_arithmetic(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(session)
    quotas = [1, 2, 3, 7, 60, 61] * 3
    requests, expected = [], []
    for tenant_id, quota in enumerate(quotas, 1):
        period_us, clock_us, timestamps_us = 60_000_000 // quota, 0, []
        while len(timestamps_us) < 400:
            gap_us = rng.choice(
                [
                    0,
                    1,
                    period_us // 9,
                    period_us // 2,
                    period_us - 1,
                    period_us,
                    period_us + 1,
                    3 * period_us,
                ]
            )
            timestamps_us += [
                clock_us := clock_us + gap_us
                for _ in range(rng.randint(1, 2 * quota + 2))
            ]
        for timestamp_us, limited in zip(
            timestamps_us,
            simulate_token_bucket_throttling(timestamps_us, quota),
            strict=True,
        ):
            requests.append(
                {"tenant_id": tenant_id, "requested_at": at(timestamp_us / 1e6)}
            )
            expected.append((len(requests), tenant_id, limited))
    data_dir = write_export(
        tmp_path,
        tenants=[{"minute_quota": quota} for quota in quotas],
        api_requests=requests,
    )
    assert collect_sorted(jobs.rate_limit_token_bucket(spark, data_dir)) == expected


def test_sustained_traffic_is_replayed_as_few_rows_per_minute(spark, tmp_path):
    rng, quota, minutes = random.Random(5), 700, 6
    timestamps_us = sorted(
        rng.randrange(minutes * 60_000_000) for _ in range(1000 * minutes)
    )
    requests = [
        {"tenant_id": 1, "requested_at": at(timestamp_us / 1e6)}
        for timestamp_us in timestamps_us
    ]
    data_dir = write_export(
        tmp_path, tenants=[{"minute_quota": quota}], api_requests=requests
    )
    with mock.patch.object(
        rate_limits, "replay", wraps=rate_limits.replay
    ) as replay_spy:
        results = collect_sorted(jobs.rate_limit_token_bucket(spark, data_dir))
    assert [limited for *_, limited in results] == list(
        simulate_token_bucket_throttling(timestamps_us, quota)
    )
    assert replay_spy.call_args.args[0].count() <= 2 * minutes + 2


def test_only_token_bucket_throttles_burst_across_window_boundary(spark, tmp_path):
    burst = [
        {"tenant_id": 1, "requested_at": at(second)} for second in (58, 59, 60, 61)
    ]
    data_dir = write_export(tmp_path, tenants=[{"minute_quota": 2}], api_requests=burst)
    assert jobs.rate_limit_fixed_window(spark, data_dir).filter("limited").isEmpty()
    assert collect_sorted(
        jobs.rate_limit_token_bucket(spark, data_dir).filter("limited"), "request_id"
    ) == [(3,), (4,)]


def test_working_set_estimates_are_within_five_percent(export):
    exact_rows = export.sql(
        """SELECT shard_id, coalesce(day, 'all'), count(DISTINCT row_id), count(DISTINCT session_id)
           FROM (SELECT *, requested_at::DATE::VARCHAR AS day FROM api_requests) GROUP BY shard_id, ROLLUP (day)"""
    )
    for estimated, exact in zip(
        collect_sorted(export.report(jobs.approx_working_set)), exact_rows, strict=True
    ):
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_latency_percentiles_are_observed_values_within_rank_error(export):
    exact_rows = export.sql(
        """SELECT shard_id, route, list(duration_ms ORDER BY duration_ms)
           FROM (SELECT DISTINCT * FROM api_requests) WHERE duration_ms IS NOT NULL GROUP BY ALL"""
    )
    for estimated, (*_, durations) in zip(
        collect_sorted(export.report(jobs.approx_latency_percentiles)),
        exact_rows,
        strict=True,
    ):
        for quantile, value in zip((0.5, 0.95, 0.99), estimated[3:], strict=True):
            assert value in durations
            assert (
                bisect.bisect_left(durations, value)
                <= (quantile + 0.005) * len(durations) + 1
            )
            assert (
                bisect.bisect_right(durations, value)
                >= (quantile - 0.005) * len(durations) - 1
            )


def assert_heavy_hitters_accurate(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


@pytest.mark.parametrize("column", ["tenant_id", "shard_id", "row_id"])
def test_finds_heavy_hitters_in_request_log(export, column):
    report_df = export.report(jobs.approx_heavy_keys).filter(f"key_name = '{column}'")
    exact_counts = export.sql(
        f"SELECT {column}, count(*) FROM api_requests WHERE {column} IS NOT NULL GROUP BY 1"
    )
    assert_heavy_hitters_accurate(
        dict(collect_sorted(report_df, "key_value", "estimate")), dict(exact_counts)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 400_000, 1, 6).selectExpr(
        "if(id % 3 = 0, -floor(sqrt(id % 90000)), id) AS key"
    )
    estimates = dict(
        collect_sorted(
            sketches.find_heavy_hitters(df, ["key"], 0.002), "key_value", "estimate"
        )
    )
    assert_heavy_hitters_accurate(estimates, dict(df.groupBy("key").count().collect()))
