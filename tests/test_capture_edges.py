"""Tests for edge cases in parsing career lists and API responses. All data is synthetic."""

from datetime import datetime

from smeltery.captures import career_records, social
from smeltery.captures.career_store import FIELDS, ProfileStore
from tests.support import (
    find_parquet_files,
    create_dataframe,
    count_parquet_rows,
    collect_sorted_tuples,
)

SCHEMA = (
    "capture_id bigint, kind string, target string, captured_at timestamp, http_status int, "
    f"body string, profile struct<{', '.join(f'{name}: string' for name in FIELDS)}>"
)


def create_career_captures(
    spark, field_name: str, values: list[str], first_id: int = 0
):
    captured_at = datetime(2024, 8, 1)
    rows = [
        (
            capture_id,
            "career_record",
            f"/in/{capture_id % 500}",
            captured_at,
            200,
            None,
            {field_name: value},
        )
        for capture_id, value in enumerate(values, first_id)
    ]
    return create_dataframe(spark, SCHEMA, rows)


def test_requires_single_json_array_but_tolerates_invalid_entries(spark):
    payloads = [
        '[{"school_name":"A"}] junk ]',
        '[{"school_name":"A"}][{"school_name":"B"}]',
        '[{"school_name":"A"}], ["x"]]',
        '{"school_name":"A"}',
        ' [{"school_name":"A"},"x",null,{\'school_name\':\'B\'}]\n',
    ]
    captures_df = create_career_captures(spark, "education", payloads)
    unparsable_df = career_records.find_unparsable_lists(captures_df)
    assert collect_sorted_tuples(unparsable_df, "capture_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        career_records.flatten_education(captures_df),
        "capture_id",
        "entry_no",
        "school_name",
    ) == [
        (4, 1, "A"),
        (4, 2, "N/A"),
        (4, 3, "N/A"),
        (4, 4, "B"),
    ]


def test_invalid_jobs_and_positions_do_not_shift_numbering(spark):
    payload = '[7, {"positions": "none"}, {"company_name": "C", "positions": [1, {"title": "T"}]}]'
    experience_df = career_records.flatten_experience(
        create_career_captures(spark, "experience", [payload])
    )
    assert collect_sorted_tuples(
        experience_df, "entry_no", "position_no", "company_name", "position_title"
    ) == [
        (3, 1, "C", "N/A"),
        (3, 2, "C", "T"),
    ]


def test_python_literals_parse_only_after_normalization(spark):
    school = {"school_name": "None of 'True'", "degree": None, "grade": "False"}
    payload = repr([school, {"grade": True}])
    captures_df = create_career_captures(spark, "education", [payload])
    assert career_records.flatten_education(captures_df).isEmpty()
    education_df = career_records.flatten_education(
        career_records.normalize_python_literals(captures_df)
    )
    assert collect_sorted_tuples(education_df, "school_name", "degree", "grade") == [
        ("N/A", "N/A", "true"),
        ("None of 'True'", "N/A", "False"),
    ]


def test_api_response_requires_single_json_object_but_allows_duplicate_keys(spark):
    valid_body = '{"data": {"user": {"username": "ann"}}}'
    bodies = [valid_body + suffix for suffix in ("}", ' {"x":1}', ",1]", "\n")]
    bodies.append('{"x": 1, "x": 2, ' + valid_body[1:])
    rows = [
        (capture_id, "social_api", "asked", None, 200, body)
        for capture_id, body in enumerate(bodies)
    ]
    profiles_df = social.parse_api_profiles(create_dataframe(spark, SCHEMA, rows))
    assert collect_sorted_tuples(profiles_df, "capture_id", "status", "username") == [
        (0, "Failed", "asked"),
        (1, "Failed", "asked"),
        (2, "Failed", "asked"),
        (3, "Success", "ann"),
        (4, "Success", "ann"),
    ]


def test_small_upsert_into_large_store_writes_only_batch_rows(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.upsert(create_career_captures(spark, "name", ["Ann"] * 2000))
    existing_files = find_parquet_files(tmp_path)
    store.upsert(create_career_captures(spark, "name", ["Bo"] * 10, first_id=2000))
    assert count_parquet_rows(find_parquet_files(tmp_path) - existing_files) == 2 * 10
    assert (
        collect_sorted_tuples(store.profiles().filter("attempts = 5"), "name")
        == [("Ann",)] * 10
    )
