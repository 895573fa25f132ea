"""Tests that streaming results match batch results across restarts, replays and late data."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.plans.warehouse import DEFAULT_AS_OF
from smeltery.ratings import activity, events, facts
from smeltery.ratings.bronze import SOURCES
from smeltery.signs import images, templates
from smeltery.sources.deltas import DeltaLog
from smeltery.streaming.arrivals import ArrivalCleaner, read_ratings_stream
from smeltery.streaming.frames import FrameSmoother, read_frames_stream
from smeltery.streaming.ratings import DailyActivity, RatingUpserter
from tests import brute_signs
from tests.odd_rows import to_epoch_seconds
from tests.support import (
    assert_model_matches,
    assert_same_rows,
    find_parquet_files,
    create_dataframe,
    collect_dicts,
    count_input_rows,
    count_parquet_rows,
    collect_sorted_tuples,
)

SCHEMA = SOURCES["ratings"].schema
JAN = to_epoch_seconds(2024, 1, 5)
FEB = to_epoch_seconds(2024, 2, 5)
OLD = to_epoch_seconds(2010, 6, 1)
INPUT_BATCHES = [
    [
        (1, 1, 3.0, JAN),
        (2, 1, 4.0, JAN),
        (3, 1, 10.0, JAN),
        (4, 1, None, JAN),
        (1, 1, 2.0, FEB),
    ],
    [(0, 1, 3.0, JAN), (None, None, None, None), (1, 1, 3.0, 2**62)],
    [
        (1, 1, 4.5, JAN),
        (1, 1, 4.5, JAN),
        (2, 1, 1.0, JAN),
        (3, 1, 4.0, JAN),
        (4, 1, 2.96, JAN),
    ],
    [(1, 1, 5.5, FEB), (1, 2, 5.0, OLD), (1, 3, 1.0, OLD + 1)],
]


def write_ratings_csv(directory: Path, name: str, rows: list[tuple]) -> None:
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_text(
        "\n".join(["user_id,movie_id,rating,timestamp_unix", *lines])
    )


def run_with_crash_and_restart(job, stream_df) -> None:
    """Fail after processing the second micro-batch but before Spark commits it, then restart."""
    original_handle = job.handle

    def handle_and_crash(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    job.handle = handle_and_crash
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.start(stream_df).awaitTermination()
    job.handle = original_handle
    job.start(stream_df).awaitTermination()


def test_cleans_each_file_independently_and_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write_ratings_csv(landing_dir, "a.csv", INPUT_BATCHES[0])
    write_ratings_csv(
        landing_dir, "nested/b.CSV", [*INPUT_BATCHES[1], (1, 1, "unreadable", JAN)]
    )
    write_ratings_csv(landing_dir, "c.csv.partial", INPUT_BATCHES[0])
    write_ratings_csv(tmp_path, "landing-elsewhere/d.csv", INPUT_BATCHES[0])
    cleaner = ArrivalCleaner(spark, str(tmp_path / "out"), DEFAULT_AS_OF)
    assert cleaner.report().isEmpty()
    run_with_crash_and_restart(
        cleaner, read_ratings_stream(spark, str(landing_dir), files_per_batch=1)
    )

    write_ratings_csv(landing_dir, "e.csv", INPUT_BATCHES[2])
    write_ratings_csv(landing_dir, "f.csv", INPUT_BATCHES[2])
    cleaner.start(read_ratings_stream(spark, str(landing_dir))).awaitTermination()
    january = datetime(2024, 1, 5)
    february = datetime(2024, 2, 5)
    assert {
        Path(file).name: counts
        for file, *counts in collect_sorted_tuples(cleaner.report())
    } == {
        "a.csv": [5, 3, 2, january, february],
        "b.CSV": [4, 0, 4, None, None],
        "e.csv": [5, 4, 1, january, january],
        "f.csv": [5, 4, 1, january, january],
    }


def test_maps_columns_by_header_and_quarantines_malformed_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    valid_lines = "".join(f"7,{user},3.5,{JAN}\r\n" for user in range(1, 201))
    header = '﻿movieId,"user_id",rating,timestamp\r\n'
    contents = {
        "swapped.csv": f"{header}{valid_lines}7,1,four,{FEB}\r\n7,2\r\n",
        "unknown.csv": f"a,b,c,d\n1,2,3.0,{JAN}\n",
    }
    (tmp_path / "landing").mkdir()
    for name, content in contents.items():
        (tmp_path / "landing" / name).write_bytes(content.encode())
    cleaner = ArrivalCleaner(spark, str(tmp_path / "out"), DEFAULT_AS_OF)
    cleaner.start(
        read_ratings_stream(spark, str(tmp_path / "landing"))
    ).awaitTermination()
    assert collect_sorted_tuples(cleaner.cleaned.read(), "user_id", "movie_id") == [
        (n, 7) for n in range(1, 201)
    ]
    assert collect_sorted_tuples(
        cleaner.rejected.read(), "unreadable_line", "user_id"
    ) == [
        (f"1,2,3.0,{JAN}", None),
        (f"7,1,four,{FEB}", 1),
        ("7,2", None),
        ("a,b,c,d", None),
    ]


def test_reads_each_row_once_to_validate_and_once_to_write(spark, tmp_path):
    rows = [(user, 1, user % 7, JAN) for user in range(1, 101)]
    write_ratings_csv(tmp_path / "landing", "a.csv", rows)
    cleaner = ArrivalCleaner(spark, str(tmp_path / "out"), DEFAULT_AS_OF)
    query = cleaner.start(read_ratings_stream(spark, str(tmp_path / "landing")))
    query.awaitTermination()
    assert count_input_rows(spark, query.runId) == 2 * len(rows) + 1
    assert collect_sorted_tuples(cleaner.report(), "rows_clean", "rows_rejected") == [
        (72, 28)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_empty_files_null_keys_duplicates_and_repeated_headers(
    spark, tmp_path, files_per_batch
):
    # Synthetic input files, most of them intentionally malformed.
    header = "user_id,movie_id,rating,timestamp_unix\n"
    line = f"1,1,3.0,{JAN}\n"
    contents = {
        "empty.csv": "",
        "bare.csv": header,
        "clean.csv": f"\n\n{header}\n{line}",
        "nulls.csv": f"{header},,,\n,,,\n,1,3.0,{JAN}\n",
        "copies.csv": f"{header}{line * 3000}{header}1,1,3.00,{JAN}\n",
    }
    (tmp_path / "landing").mkdir()
    for name, content in contents.items():
        (tmp_path / "landing" / name).write_text(content)
    cleaner = ArrivalCleaner(spark, str(tmp_path / "out"), DEFAULT_AS_OF)
    stream_df = read_ratings_stream(spark, str(tmp_path / "landing"), files_per_batch)
    cleaner.start(stream_df).awaitTermination()
    report = collect_sorted_tuples(
        cleaner.report(), "source_file", "rows_clean", "rows_rejected"
    )
    assert {Path(file).name: counts for file, *counts in report} == {
        "clean.csv": [1, 0],
        "nulls.csv": [0, 3],
        "copies.csv": [1, 3001],
    }
    rejected_df = cleaner.rejected.read()
    ranks = collect_sorted_tuples(rejected_df.filter("user_id = 1"), "duplicate_rank")
    assert ranks == [(rank,) for rank in range(2, 3002)]
    assert collect_sorted_tuples(rejected_df.select("unreadable_line").dropna()) == [
        (header.strip(),)
    ]


def test_incremental_batch_does_not_rewrite_history(spark, tmp_path):
    job = DailyActivity(spark, str(tmp_path), DEFAULT_AS_OF)
    job.handle(
        create_dataframe(
            spark, SCHEMA, [(n, 1, 3.0, JAN + 600 * n) for n in range(1, 5000)]
        ),
        0,
    )
    existing_files = find_parquet_files(tmp_path)
    job.handle(
        create_dataframe(spark, SCHEMA, [(n, 2, 4.0, JAN) for n in range(1, 11)]), 1
    )
    assert count_parquet_rows(find_parquet_files(tmp_path) - existing_files) == 10 + 1
    assert (
        job.days().filter("rating_date = '2024-01-05'").first().daily_ratings
        == 143 + 10
    )


def test_in_order_batch_reads_only_last_nine_session_frames(
    spark, tmp_path, monkeypatch
):
    def create_frames(frame_numbers: range):
        return create_dataframe(
            spark,
            images.SCHEMA,
            [(n, "camera", 0, 1, n, [0] * 784) for n in frame_numbers],
        )

    def read_and_track_files(log: DeltaLog):
        files_read.extend(find_parquet_files(log.path))
        return original_read(log)

    scorer = templates.TemplateScorer(templates.fit(create_frames(range(1))))
    smoother = FrameSmoother(spark, str(tmp_path), scorer)
    smoother.handle(create_frames(range(500)), 0)
    existing_files = find_parquet_files(tmp_path)
    files_read = []
    original_read = DeltaLog.read
    monkeypatch.setattr(DeltaLog, "read", read_and_track_files)
    smoother.handle(create_frames(range(500, 510)), 1)
    assert count_parquet_rows(files_read) == 9
    # The batch writes ten output rows plus the updated session state (the last nine frames).
    assert count_parquet_rows(find_parquet_files(tmp_path) - existing_files) == 10 + 9


@pytest.mark.parametrize("order", [(0, 2, 1, 3), (3, 2, 0, 1)])
def test_streaming_ratings_and_daily_activity_match_batch(spark, tmp_path, order):
    landing_dir = tmp_path / "landing"
    job = DailyActivity(spark, str(tmp_path / "out"), DEFAULT_AS_OF)
    for index in order[:2]:
        write_ratings_csv(landing_dir, f"{index}.csv", INPUT_BATCHES[index])
    run_with_crash_and_restart(
        job, read_ratings_stream(spark, str(landing_dir), files_per_batch=1)
    )
    for index in order[2:]:
        write_ratings_csv(landing_dir, f"{index}.csv", INPUT_BATCHES[index])
    job.start(
        read_ratings_stream(spark, str(landing_dir), files_per_batch=1)
    ).awaitTermination()

    all_rows = [row for batch in INPUT_BATCHES for row in batch]
    cleaned_df = events.clean_ratings(
        create_dataframe(spark, SCHEMA, all_rows), DEFAULT_AS_OF
    )
    assert_model_matches(job.ratings(), collect_dicts(cleaned_df))
    counts_by_key = Counter(
        (user, movie, timestamp) for user, movie, _, timestamp in all_rows
    )
    for *key, times_received in collect_sorted_tuples(
        job.ratings(), *events.RATING_KEY, "times_received"
    ):
        assert times_received == counts_by_key[tuple(key)]
    daily_df = activity.daily(facts.ratings(cleaned_df)).drop("daily_unique_movies")
    assert collect_sorted_tuples(job.days()) == collect_sorted_tuples(daily_df)


def test_replaying_older_batch_is_idempotent(spark, tmp_path):
    upserter = RatingUpserter(spark, str(tmp_path))
    for batch_id in (0, 2):
        upserter.handle(
            create_dataframe(spark, SCHEMA, INPUT_BATCHES[batch_id]), batch_id
        )
    rows_before_replay = collect_sorted_tuples(upserter.ratings())
    upserter.handle(create_dataframe(spark, SCHEMA, INPUT_BATCHES[0]), 0)
    assert collect_sorted_tuples(upserter.ratings()) == rows_before_replay


@pytest.mark.parametrize("late_share", [0.05, 1.0])
def test_streaming_smoothing_matches_batch_with_late_frames(
    spark, medium_data, tmp_path, late_share
):
    source_table = pq.read_table(Path(medium_data) / "sign_images.parquet")
    all_images = source_table.to_pylist()
    rng = random.Random(5)
    camera_images = [image for image in all_images if image["origin"] == "camera"]
    camera_images[0]["session_id"] = camera_images[1]["frame_no"] = None
    camera_images.sort(
        key=lambda image: (
            rng.randrange(90) if rng.random() < late_share else image["frame_no"] or 0
        )
    )
    (tmp_path / "landing").mkdir()
    for start in range(0, len(camera_images), 35):
        chunk = pa.Table.from_pylist(
            camera_images[start : start + 35], source_table.schema
        )
        pq.write_table(chunk, tmp_path / "landing" / f"{start}.parquet")

    templates_df = templates.fit(
        images.filter_training_images(images.read_images(spark, medium_data))
    )
    smoother = FrameSmoother(
        spark, str(tmp_path / "out"), templates.TemplateScorer(templates_df)
    )
    run_with_crash_and_restart(
        smoother,
        read_frames_stream(spark, str(tmp_path / "landing"), files_per_batch=1),
    )

    rankings = brute_signs.rank_labels(all_images)
    frames = [
        {name: image[name] for name in ("image_id", "session_id", "frame_no")}
        | dict(zip(("raw_label", "confidence"), rankings[image["image_id"]][0]))
        for image in camera_images
        if image["image_id"] in rankings
        and None not in (image["session_id"], image["frame_no"])
    ]
    expected = brute_signs.smoothed(frames)
    for row in expected:
        del row["confidence"]
    assert_same_rows(smoother.frames(), expected)
