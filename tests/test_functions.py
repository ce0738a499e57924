from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.functions import bits
from tallyloom.functions.bands import classify_by_threshold
from tallyloom.functions.box_score import clock_minutes
from tallyloom.functions.event_time import event_date, is_late
from tallyloom.functions.json_text import json_array, json_object, integer_json_object
from tallyloom.functions.streaks import streak_summary


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, data_type, *values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def make_january_dates(*days):
    return [date(2023, 1, day) for day in days]


def test_value_equal_to_threshold_gets_lower_class(evaluate):
    classes = evaluate(
        lambda value: classify_by_threshold(value, {"good": 7, "star": 8}),
        "DOUBLE",
        8.01,
        8.0,
        7.0,
        None,
    )
    assert classes == ["star", "good", "bad", "bad"]


def test_clock_minutes_parses_only_minutes_seconds_format(evaluate):
    time_strings = (
        "12:30",
        "1.5:30.0",
        "12",
        "12:",
        "12:30\n",
        "-1:30",
        "1e2:00",
        "",
        None,
    )
    assert evaluate(clock_minutes, "STRING", *time_strings) == [12.5, 2.0] + [None] * 7


def test_bitmask_covers_32_days_ending_on_reference_date(evaluate):
    date_lists = (
        make_january_dates(31, 30, 1),
        [date(2022, 12, 31)],
        [date(2022, 12, 30), date(2023, 2, 1)],
        [],
    )
    bitmasks = evaluate(
        lambda dates: bits.dates_to_bitmask(dates, lit(date(2023, 1, 31))),
        "ARRAY<DATE>",
        *date_lists,
    )
    assert bitmasks == [2**31 + 2**30 + 2, 1, 0, 0]
    assert evaluate(bits.digits, "BIGINT", bitmasks[0]) == ["11" + "0" * 28 + "10"]
    assert evaluate(
        lambda bitmask: bits.active_days(bitmask, range(7)), "BIGINT", 2**25, 2**24
    ) == [1, 0]


def test_longest_streak_tie_resolves_to_earliest(evaluate):
    tied, single = evaluate(
        streak_summary,
        "ARRAY<DATE>",
        make_january_dates(1, 3, 4, 9, 10, 12),
        make_january_dates(5),
    )
    assert tied == (date(2023, 1, 12), 1, 2, date(2023, 1, 3), 4)
    assert single == (date(2023, 1, 5), 1, 1, date(2023, 1, 5), 0)


def test_json_is_compact_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(-7, None, 'Zoë "Z"', date(2023, 1, 2))], "a BIGINT, b INT, c STRING, d DATE"
    )
    json_strings = df.select(
        json_object("a", "b", "c"),
        integer_json_object("a", "b"),
        json_array("a", "b", "c", "d"),
    ).first()
    assert json_strings == (
        r'{"a":-7,"b":null,"c":"Zoë \"Z\""}',
        '{"a":-7,"b":null}',
        r'[-7,null,"Zoë \"Z\"","2023-01-02"]',
    )


def test_event_date_and_is_late_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    pre_dst_event_time = datetime(2023, 3, 11, 23, 30)
    load_times = datetime(2023, 3, 12, 23, 30), datetime(2023, 3, 12, 23, 30, 0, 1)
    schema = "event_time TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    events_df = session.createDataFrame(
        [(pre_dst_event_time, loaded_at) for loaded_at in load_times], schema
    )
    assert events_df.select(event_date(), is_late()).collect() == [
        (date(2023, 3, 11), False),
        (date(2023, 3, 11), True),
    ]
