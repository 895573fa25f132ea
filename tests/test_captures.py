"""Test the capture jobs against pure-Python references, using sample data and edge cases."""

import ast
import json
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltery.captures import career_urls, queries, social
from smeltery.captures.career_store import FIELDS, ProfileStore
from smeltery.captures.pages import read_captures
from smeltery.functions.dates import WEEKDAYS
from smeltery.sources.tables import Table
from tests import page_tree
from tests.support import (
    assert_same_rows,
    find_parquet_files,
    collect_dicts,
    collect_sorted_tuples,
)

# Synthetic pages, responses and records; several are intentionally malformed.
EDGE_CASE_PAGES = {
    "career_search": [
        '<a href="/in/a?x=1&amp;y=2"></a><a href="/IN/b"></a><a></a>',
        "",
        None,
    ],
    "career_page": [
        f'<div class="about"><span>{"a" * 20}</span><span>{"b" * 20}</span></div>'
        '<li class="job"><span>alone</span></li>'
        '<li class="job"><span></span><span> · Part-time</span></li>'
        '<li class="school"><i class="degree">unnamed</i><p class="note">Grade: A</p>'
        '<p class="note">Grade: B Activities and societies: x</p><p class="note">grade: c</p></li>'
        '<li class="school"><i class="school-name">No Degree</i></li>'
        '<li class="cert"><i class="cert-title"></i><i class="cert-issuer">Board</i></li>'
        '<li class="cert"><i class="cert-title">Unissued</i></li>',
        f'<div class="about"><span>{"a" * 40}</span></div>',
        "",
    ],
    "social_chart": [
        '<div class="chart-card"></div><div class="chart-card"><b class="handle"></b></div>'
    ],
    "social_page": [
        '<b class="followers">1,950</b><a class="threads-link" href="/x?y=@one@two"></a>'
        + '<li class="comment">👍👍👍</li>' * 5
        + '<li class="comment">the sixth</li>',
        '<b class="followers"></b><a class="threads-link" href="/@?x"></a>',
    ],
    "social_api": [
        "{}",
        "[1]",
        "null",
        '{"status": "ok"}',
        '{"data": {"user": {}}} and more',
        '{"data": []}',
        '{"data": {"user": "gone"}}',
        '{"data": {"user": {"edge_follow": 3}}}',
        '{"data": {"user": {"username": null, "biography": " \\n", "is_private": false, '
        '"full_name": " padded ", "edge_follow": {"count": 0}, "edge_followed_by": {}}}}',
    ],
    "venue_list": [
        '<div class="venue-card"><p class="venue-name">unlinked</p></div>'
        '<div class="venue-card"><a class="venue-link" href="http://odd"><i class="badge">men only'
        '</i><i class="badge">Men only</i><div class="service"></div></a></div>'
    ],
    "venue_page": [
        '<div class="hours-row"><p class="day">Friday</p><p class="hours">outdated</p></div>',
        '<div class="hours-row"><p class="day">Monday</p><p class="hours">first</p></div>'
        '<div class="hours-row"><p class="day">Monday</p><p class="hours">last</p></div>'
        '<div class="hours-row"><p class="day">Monday</p></div>',
        None,
    ],
}
EDGE_CASE_PROFILES = [
    None,
    {
        "name": "ERROR",
        "experience": '{"company_name": "lone object"}',
        "education": "[{}] and more",
    },
    {
        "name": "",
        "about": "x" * 40,
        "education": "[{}, {'degree': \"it's\", 'grade': ' '}]",
    },
    {
        "about": "x" * 41,
        "experience": '[{"company_name": "Idle"}, {"company_name": "TOYS", "positions": '
        '[{"location": "Moscow", "duration": "2 yrs"}, {"title": null}]}]',
    },
]
FAILURE_SENTINELS = (None, "", "N/A", "ERROR", "TIMEOUT_ERROR", "[]")


@pytest.fixture(scope="module")
def folder(medium_data, tmp_path_factory) -> str:
    base_table = pq.read_table(Path(medium_data) / "web_captures.parquet")
    edge_cases = [
        {"kind": kind, "body": body}
        for kind, pages in EDGE_CASE_PAGES.items()
        for body in pages
    ]
    edge_cases += [
        {"kind": "career_record", "profile": profile} for profile in EDGE_CASE_PROFILES
    ]
    edge_cases += [
        {"kind": "social_api", "target": name, "body": "{}"}
        for name in ("\tNaN ", None, " x\n")
    ]
    defaults = {
        "target": "http://odd",
        "captured_at": datetime(2024, 1, 1),
        "http_status": 200,
    }
    edge_cases = [
        {"capture_id": index - 1000, **defaults, **row}
        for index, row in enumerate(edge_cases)
    ]
    folder = tmp_path_factory.mktemp("captures")
    combined_table = pa.concat_tables(
        [base_table, pa.Table.from_pylist(edge_cases, base_table.schema)]
    )
    pq.write_table(combined_table, folder / "web_captures.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def captures(folder) -> list[dict]:
    rows = pq.read_table(Path(folder) / "web_captures.parquet").to_pylist()
    return sorted(rows, key=lambda row: (row["captured_at"], row["capture_id"]))


def parse_pages(captures, kind: str) -> list[tuple[dict, page_tree.Node]]:
    return [
        (row, page_tree.parse(row["body"]))
        for row in captures
        if row["kind"] == kind and row["http_status"] == 200 and row["body"] is not None
    ]


def get_career_records(captures) -> list[dict]:
    rows = [row for row in captures if row["kind"] == "career_record"]
    return [row | (row["profile"] or dict.fromkeys(FIELDS)) for row in rows]


def fill_missing(*values, filler: str = "N/A") -> tuple:
    return tuple(value or filler for value in values)


def pad_cells(cells: list, size: int, filler) -> list:
    return (cells + [filler] * size)[:size]


def parse_json_list(text: str | None) -> list | None:
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(text)
        except (TypeError, ValueError, SyntaxError):
            continue
        return value if isinstance(value, list) else None
    return None


def extract_positions(record: dict) -> list[tuple]:
    rows = []
    for entry_no, job in enumerate(
        parse_json_list(record["experience"]) or [], start=1
    ):
        employer = [job.get("company_name") or "", job.get("total_duration")]
        if any(marker in employer[0].lower() for marker in ("yr", "mo", "to")):
            employer.reverse()
        for position_no, position in enumerate(job.get("positions") or [], start=1):
            duration_location = [
                position.get("duration"),
                position.get("location") or "",
            ]
            if any(marker in duration_location[1].lower() for marker in ("yr", "mo")):
                duration_location = [duration_location[1], ""]
            cells = fill_missing(
                *employer,
                position.get("title"),
                *duration_location,
                position.get("description"),
            )
            rows.append((entry_no, position_no, *cells))
    return rows


def extract_schools(record: dict) -> list[tuple]:
    fields = ("school_name", "degree", "duration", "description", "activities", "grade")
    schools = enumerate(parse_json_list(record["education"]) or [], start=1)
    return [
        (entry_no, *fill_missing(*map(school.get, fields)))
        for entry_no, school in schools
    ]


def extract_first_links(captures) -> dict[str, dict]:
    links = {}
    for row, page in parse_pages(captures, "career_search"):
        for link in page.select("a"):
            if "/in/" in link.attributes.get("href", ""):
                links.setdefault(link.attributes["href"], row)
    return links


def career_page(row: dict, page: page_tree.Node) -> dict:
    spans = next((about.texts("span") for about in page.select(".about")), [])
    jobs = [
        pad_cells(job.texts("span"), 4, "")
        for job in page.select(".job")
        if job.select("span")[1:]
    ]
    certificates = [
        (c.text(".cert-title"), c.text(".cert-issuer")) for c in page.select(".cert")
    ]
    return {
        "capture_id": row["capture_id"],
        "profile_url": row["target"],
        "name": page.text("h1", ""),
        "headline": page.text(".headline", ""),
        "about": next(
            (text for text in [*spans, " ".join(spans)] if len(text) > 40), ""
        ),
        "experience": [
            {
                "role": role,
                "company": company.split("·")[0].strip(),
                "dates": dates,
                "location": location,
            }
            for role, company, dates, location in jobs
        ],
        "education": [
            f"{school.text('.school-name')} — {school.text('.degree', '')}"
            for school in page.select(".school")
            if school.text(".school-name")
        ],
        "certifications": [
            {"title": title, "organization": issuer}
            for title, issuer in certificates
            if None not in (title, issuer)
        ],
    }


def build_api_row(row: dict) -> tuple:
    def format_value(value) -> str:
        text = json.dumps(value) if isinstance(value, int) else value
        return text if text and text.strip() else "NA"

    requested_handle = (row["target"] or "").strip()
    placeholders = ["NA"] * 9
    if requested_handle.lower() in ("", "na", "nan", "none"):
        return (row["capture_id"], "NA", "Skipped", *placeholders)
    try:
        body = json.loads(row["body"])
    except (TypeError, ValueError):
        body = None
    if row["http_status"] != 200 or not body or not isinstance(body, dict):
        return (row["capture_id"], requested_handle, "Failed", *placeholders)
    try:
        user = body.get("data", {}).get("user", {})
        edges = ("edge_followed_by", "edge_follow", "edge_owner_to_timeline_media")
        counts = [user.get(edge, {}).get("count") for edge in edges]
    except AttributeError:
        return (row["capture_id"], requested_handle, "Error", *placeholders)
    profile_fields = (
        "biography",
        "is_verified",
        "is_private",
        "external_url",
        "profile_pic_url_hd",
    )
    values = [user.get("full_name"), *counts, *map(user.get, profile_fields)]
    return (
        row["capture_id"],
        format_value(user.get("username", requested_handle)),
        "Success",
        *map(format_value, values),
    )


def build_social_row(row: dict, page: page_tree.Node) -> tuple:
    (followers,) = fill_missing(page.text(".followers"))
    if re.fullmatch("[0-9]+", followers.replace(",", "")):
        count = Decimal(followers.replace(",", ""))
        followers = str(count)
        for unit, scale in (("K", 10**3), ("M", 10**6), ("B", 10**9)):
            if count >= scale:
                followers = (
                    f"{(count / scale).quantize(Decimal('0.1'), ROUND_HALF_UP)}{unit}"
                )
    href = next((link.attributes["href"] for link in page.select(".threads-link")), "")
    threads_handle = re.split("[@?]", href.partition("@")[2])[0]
    bio_parts = fill_missing(page.text(".bio"), page.text(".site-link"), threads_handle)
    comments = [
        text if len(text) > 3 else "N/A"
        for text in pad_cells(page.texts(".comment"), 5, "")
    ]
    bio = "Bio: {} | Link: {} | Threads: @{}".format(*bio_parts)
    return (row["capture_id"], row["target"], followers, bio, *comments)


def build_venue_rows(captures) -> list[dict]:
    hours_by_url = {
        row["target"]: {
            hours_row.text(".day"): hours_row.text(".hours")
            for hours_row in page.select(".hours-row")
            if hours_row.select(".hours")
        }
        for row, page in parse_pages(captures, "venue_page")
    }

    def parse_venue(link: page_tree.Node) -> dict:
        href = link.attributes["href"]
        url = href if href.startswith("http") else f"https://venues.example{href}"
        badges = [
            text for text in link.texts(".badge") if text in ("Men only", "Women only")
        ]
        return {
            "venue_url": url,
            "name": link.text(".venue-name", "N/A"),
            "address": link.text(".address", "N/A"),
            "gender": next(iter(badges), "N/A"),
            "rating": link.text(".rating", "N/A"),
            "services": [
                {
                    "service": item.text(".service-name", "N/A"),
                    "price": item.text(".price", "N/A"),
                }
                for item in link.select(".service")
            ],
            "opening_hours": [
                hours_by_url.get(url, {}).get(day, "N/A") for day in WEEKDAYS
            ],
        }

    return [
        {"capture_id": row["capture_id"], "card_no": card_no, **parse_venue(link)}
        for row, page in parse_pages(captures, "venue_list")
        for card_no, card in enumerate(page.select(".venue-card"), start=1)
        for link in card.select(".venue-link")[:1]
    ]


def get_profiles_and_retries(captures) -> tuple[list[tuple], list[tuple]]:
    attempts = {}
    for record in get_career_records(captures):
        attempts.setdefault(record["target"], []).append(record)
    profiles, retries = [], []
    for url in sorted(attempts.keys() - {None}):
        merged_values, failed_fields = [], []
        for field in FIELDS:
            values = [record[field] for record in attempts[url]]
            valid_values = [
                v
                for v in values
                if v not in FAILURE_SENTINELS and (field != "about" or len(v) > 40)
            ]
            merged_values.append(valid_values[0] if valid_values else values[-1])
            failed_fields += [] if valid_values else [field]
        profiles.append((url, *merged_values, len(attempts[url])))
        retries += [(url, failed_fields, len(attempts[url]))] if failed_fields else []
    return profiles, retries


def test_urls_are_collected_in_first_seen_order(spark, folder, captures):
    links = enumerate(extract_first_links(captures).items(), start=1)
    expected = [(url, position, row["capture_id"]) for position, (url, row) in links]
    assert collect_sorted_tuples(queries.career_url_collect(spark, folder)) == sorted(
        expected
    )


def test_collect_urls_resumes_up_to_size_limit_then_skips_writes(
    spark, folder, captures, tmp_path
):
    url_table = Table(spark, str(tmp_path / "urls"))
    captures_df = read_captures(spark, folder)
    career_urls.collect_urls(
        captures_df.filter("captured_at < '2024-07-10'"), url_table, size=100
    )
    assert 0 < url_table.read().count() < 100
    career_urls.collect_urls(captures_df, url_table, size=100)
    expected = list(enumerate(extract_first_links(captures), start=1))[:100]
    assert (
        collect_sorted_tuples(url_table.read(), "list_position", "profile_url")
        == expected
    )

    files_before = find_parquet_files(url_table.path)
    career_urls.collect_urls(captures_df, url_table, size=100)
    assert find_parquet_files(url_table.path) == files_before


def test_pending_urls(spark, folder, captures):
    records = get_career_records(captures)
    completed_urls = {
        row["target"]
        for row in records
        if row["name"] not in (None, "", "N/A", "ERROR")
    }
    attempts = Counter(row["target"] for row in records)
    assert collect_sorted_tuples(queries.career_pending_urls(spark, folder)) == sorted(
        (url, attempts[url], row["captured_at"])
        for url, row in extract_first_links(captures).items()
        if url not in completed_urls
    )


def test_profile_page_extraction(spark, folder, captures):
    expected = [career_page(*item) for item in parse_pages(captures, "career_page")]
    assert_same_rows(queries.career_page_extract(spark, folder), expected)


def test_wide_profile_sheet(spark, folder, captures, tmp_path):
    profiles = [career_page(*item) for item in parse_pages(captures, "career_page")]
    job_fields = ("company", "role", "dates", "location")
    profile_sections = [
        (
            profile["education"],
            [job[field] for job in profile["experience"] for field in job_fields],
            [cell for entry in profile["certifications"] for cell in entry.values()],
        )
        for profile in profiles
    ]
    widths = [max(map(len, column)) for column in zip(*profile_sections)]
    expected = [
        (
            profile["capture_id"],
            *fill_missing(profile["profile_url"], profile["name"], filler="null"),
            *(
                list(fill_missing(*pad_cells(cells, width, ""), filler="null"))
                for cells, width in zip(sections, widths)
            ),
        )
        for profile, sections in zip(profiles, profile_sections)
    ]
    assert collect_sorted_tuples(
        queries.career_profile_wide(spark, folder, str(tmp_path))
    ) == sorted(expected)
    columns = spark.read.parquet(str(tmp_path / "career_profile_sheet")).columns
    assert len(columns) == 5 + sum(widths)
    assert {"about", "Education 1", "Exp 2 - Role", "Cert 1 - Organization"} <= set(
        columns
    )


def test_education_notes(spark, folder, captures):
    expected = []
    for row, page in parse_pages(captures, "career_page"):
        for entry_no, school in enumerate(page.select(".school"), start=1):
            activities, grade, other_notes = "", "", []
            for note in filter(None, school.texts(".note")):
                if "Activities and societies:" in note:
                    activities = note
                elif "Grade:" in note:
                    grade = note
                else:
                    other_notes.append(note)
            name = school.text(".school-name", "")
            expected.append(
                (
                    row["capture_id"],
                    entry_no,
                    name,
                    activities,
                    grade,
                    " | ".join(other_notes),
                )
            )
    assert collect_sorted_tuples(
        queries.career_education_notes(spark, folder)
    ) == sorted(expected)


def test_career_sections_are_flattened_and_unioned(spark, folder, captures):
    jobs, schools = [], []
    for record in get_career_records(captures):
        profile_values = fill_missing(record["target"], record["name"])
        jobs += [
            (record["capture_id"], *p[:2], *profile_values, *p[2:])
            for p in extract_positions(record)
        ]
        schools += [
            (record["capture_id"], s[0], *profile_values, *s[1:])
            for s in extract_schools(record)
        ]
    experience_df = queries.career_experience_flatten(spark, folder)
    education_df = queries.career_education_flatten(spark, folder)
    assert collect_sorted_tuples(experience_df) == sorted(jobs)
    assert collect_sorted_tuples(education_df) == sorted(schools)

    union_df = queries.career_sections_stack(spark, folder)
    defaults = dict.fromkeys(union_df.columns) | {"position_no": 0}
    sections = {"Experience": experience_df, "Education": education_df}
    assert_same_rows(
        union_df,
        [
            defaults | row | {"section": name}
            for name, section_df in sections.items()
            for row in collect_dicts(section_df)
        ],
    )


def test_profile_merge_joins_sections_and_reports_unparsable_lists(
    spark, folder, captures, tmp_path
):
    expected, unparsable = [], []
    for record in get_career_records(captures):
        profile_values = fill_missing(
            record["target"], record["name"], record["headline"], record["about"]
        )
        positions = extract_positions(record) or [(0, 0, *["N/A"] * 6)]
        for job, school in product(
            positions, extract_schools(record) or [(0, *["N/A"] * 6)]
        ):
            expected.append(
                (
                    record["capture_id"],
                    *job[:2],
                    school[0],
                    *profile_values,
                    *job[2:],
                    *school[1:],
                )
            )
        for section in ("experience", "education"):
            if (
                record[section] not in FAILURE_SENTINELS
                and parse_json_list(record[section]) is None
            ):
                unparsable.append((record["capture_id"], section))
    assert collect_sorted_tuples(
        queries.career_profile_merge(spark, folder, str(tmp_path))
    ) == sorted(expected)
    report_df = spark.read.parquet(str(tmp_path / "career_unparsable_lists"))
    assert collect_sorted_tuples(report_df, "capture_id", "section") == sorted(
        unparsable
    )


def test_profile_upsert_is_independent_of_batching(spark, folder, captures, tmp_path):
    captures_df = read_captures(spark, folder)
    batch_filters = (
        "false",
        "capture_id % 2 = 0",
        "captured_at < '2024-08-15'",
        "true",
        "capture_id % 2 = 0",
    )
    for batch_filter in batch_filters:
        ProfileStore(spark, str(tmp_path)).upsert(captures_df.filter(batch_filter))
    profiles, retries = get_profiles_and_retries(captures)
    assert (
        collect_sorted_tuples(ProfileStore(spark, str(tmp_path)).profiles()) == profiles
    )
    assert (
        collect_sorted_tuples(queries.career_fields_to_retry(spark, folder)) == retries
    )


def test_handle_ranking(spark, folder, captures, tmp_path):
    names_by_handle = {}
    for _, page in parse_pages(captures, "social_chart"):
        for card in page.select(".chart-card"):
            names_by_handle.setdefault(
                card.text(".handle", "N/A"), card.text(".full-name", "N/A")
            )
    expected = [
        (rank, *entry) for rank, entry in enumerate(names_by_handle.items(), start=1)
    ][:120]
    assert (
        collect_sorted_tuples(
            queries.social_handle_ranking(spark, folder, str(tmp_path))
        )
        == expected
    )
    (csv_file,) = (tmp_path / "social_handles.csv").glob("*.csv")
    lines = csv_file.read_text().splitlines()
    assert (lines[0], len(lines)) == ("list_rank,handle,full_name", 121)


def test_api_response_parsing(spark, folder, captures):
    expected = [build_api_row(row) for row in captures if row["kind"] == "social_api"]
    assert collect_sorted_tuples(
        queries.social_profile_extract(spark, folder)
    ) == sorted(expected)
    with pytest.raises(ValueError, match="lacks target"):
        social.parse_api_profiles(read_captures(spark, folder).drop("target"))


def test_social_sheet_appends_only_new_pages(spark, folder, captures, tmp_path):
    sheet = Table(spark, str(tmp_path / "social_sheet"))
    social.append_new_profile_pages(
        read_captures(spark, folder).filter("capture_id % 2 = 0"), sheet
    )
    files_before = find_parquet_files(sheet.path)
    expected = [
        build_social_row(*item) for item in parse_pages(captures, "social_page")
    ]
    assert collect_sorted_tuples(
        queries.social_page_sheet(spark, folder, str(tmp_path))
    ) == sorted(expected)
    assert files_before < find_parquet_files(sheet.path)


def test_status_summary(spark, folder, captures):
    about_texts = [record["about"] or "N/A" for record in get_career_records(captures)]
    about_lengths = [len(text) for text in about_texts if text not in ("ERROR", "N/A")]
    statuses = {
        "career_about": [
            {"ERROR": "Error", "N/A": "Missing"}.get(text, "Found")
            for text in about_texts
        ],
        "social_api": [
            build_api_row(row)[2] for row in captures if row["kind"] == "social_api"
        ],
    }
    expected = [
        {
            "source": source,
            "status": status,
            "row_count": count,
            "share_pct": 100 * count / len(values),
            "avg_length": (
                sum(about_lengths) / len(about_lengths) if status == "Found" else None
            ),
        }
        for source, values in statuses.items()
        for status, count in Counter(values).items()
    ]
    assert_same_rows(queries.scrape_status_summary(spark, folder), expected)


def test_venue_directory(spark, folder, captures):
    assert_same_rows(
        queries.venue_directory_extract(spark, folder), build_venue_rows(captures)
    )


def test_venue_price_sheet(spark, folder, captures, tmp_path):
    venues = build_venue_rows(captures)
    max_services = max(len(venue["services"]) for venue in venues)
    expected = []
    for venue in venues:
        cells = [cell for service in venue["services"] for cell in service.values()]
        key = (venue["capture_id"], venue["card_no"])
        expected.append(
            (
                *key,
                venue["name"],
                max_services,
                pad_cells(cells, 2 * max_services, "N/A"),
            )
        )
    assert collect_sorted_tuples(
        queries.venue_service_prices(spark, folder, str(tmp_path))
    ) == sorted(expected)
    columns = spark.read.parquet(str(tmp_path / "venue_price_sheet")).columns
    assert columns[6:15] == [*WEEKDAYS, "Service_1", "Price_1"]


@pytest.mark.parametrize(
    "query", [queries.career_profile_wide, queries.venue_service_prices]
)
def test_wide_sheets_are_empty_for_empty_input(spark, folder, tmp_path, query):
    read_captures(spark, folder).limit(0).write.parquet(
        str(tmp_path / "web_captures.parquet")
    )
    assert query(spark, str(tmp_path)).isEmpty()
