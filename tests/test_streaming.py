"""Streaming results are independent of batch boundaries, arrival order, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.samples import make_df, report, rows
from tremorlake import schemas
from tremorlake.plans.layers import stats_table
from tremorlake.sources.datasets import Dataset
from tremorlake.streaming import monitors, runner, upserts
from tremorlake.streaming.runner import read_report_stream


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def run_interrupted(spark, data, tmp_path):
    """Run a job on a random half of the reports, simulate a crash, and restart it after adding the other half."""
    reports = pq.read_table(data.reports_path)
    shuffled_indices = random.Random(8).sample(range(len(reports)), len(reports))
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "checkpoint"
    input_dir.mkdir()

    def run(job, *args):
        pq.write_table(reports.take(shuffled_indices[::2]), input_dir / "first.parquet")
        job(read_report_stream(spark, str(input_dir)), *args).catch_up(
            str(checkpoint_dir)
        )
        delete_last_commit(checkpoint_dir)
        pq.write_table(
            reports.take(shuffled_indices[1::2]), input_dir / "second.parquet"
        )
        return job(read_report_stream(spark, str(input_dir)), *args).catch_up(
            str(checkpoint_dir)
        )

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Append reports to the stream's input directory and run a job on all available data."""

    def run(reports, job, *args):
        make_df(spark, reports, schemas.REPORTS).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        return job(read_report_stream(spark, str(tmp_path / "inbox")), *args).catch_up(
            str(tmp_path / "checkpoint")
        )

    return run


def test_late_event_at_exact_session_gap_merges_two_sessions(deliver, names):
    def make_reports(*times):
        return [
            report(report_id, date_time=f"10-03-2024 {time}")
            for report_id, time in enumerate(times)
        ]

    sessions = deliver(
        make_reports("0:00", "1:00", "2:30", "14:30", "15:00", "16:00"),
        monitors.swarm_sessions,
        names.stats,
    )
    assert rows(sessions, "event_count") == [(3,), (3,)]
    assert rows(
        deliver(make_reports("8:30", "22:01"), monitors.swarm_sessions, names.stats),
        "event_count",
    ) == [(7,)]


def test_new_event_rewrites_only_its_session_and_cleans_up_scratch_files(
    spark, deliver, names
):
    def make_reports(latitude, *days):
        times = (f"{day}-03-2024 {hour}:00" for day in days for hour in (1, 2, 3))
        return [
            report(report_id, latitude=latitude, date_time=time)
            for report_id, time in enumerate(times)
        ]

    deliver(
        [*make_reports(10.5, 1, 9), *make_reports(20.5, 1), *make_reports(30.5, 1)],
        monitors.swarm_sessions,
        names.stats,
    )
    swarms = deliver(
        [report(99, latitude=10.5, date_time="9-03-2024 4:00")],
        monitors.swarm_sessions,
        names.stats,
    )
    assert rows(swarms, "cell_row", "event_count") == [
        (10, 3),
        (10, 4),
        (20, 3),
        (30, 3),
    ]
    assert rows(spark.table(f"{names.stats}_parts").groupBy("part").count()) == [
        (1, 4),
        (2, 1),
    ]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scope-*"))


def test_long_running_stream_vacuums_old_table_versions(
    spark, deliver, names, geocoder, monkeypatch
):
    monkeypatch.setattr(runner, "RETAINED_VERSIONS", 1)
    for day in (1, 2, 3):
        stats = deliver(
            [report(day, day, tsunami=day)],
            upserts.maintain_country_stats,
            names.stats,
            geocoder,
        )
    assert rows(stats) == [("Japan", 1, 5.0, 5.0, 5.0, 3)]
    assert stats_table(spark, names.stats).log.stored_parts() == [2, 3]


def test_country_change_removes_event_from_previous_country_stats(
    deliver, names, geocoder
):
    initial_reports = [
        report(1, magnitude=8.0),
        report(2),
        report(3, magnitude=3.0, country="Gone"),
    ]
    deliver(initial_reports, upserts.maintain_country_stats, names.stats, geocoder)
    updated_reports = [
        report(4, day=2, magnitude=8.0, country="Peru"),
        report(5, day=2, magnitude=3.0, country="Peru"),
    ]
    assert rows(
        deliver(updated_reports, upserts.maintain_country_stats, names.stats, geocoder)
    ) == [
        ("Japan", 1, 5.0, 5.0, 5.0, 0),
        ("Peru", 2, 5.5, 8.0, 3.0, 0),
    ]
