"""Test column expressions against hand-calculated results."""

import csv
import io
import math
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from marketloom.functions import csv_text, ids, labels, numbers, times
from marketloom.functions.geo import great_circle_km
from tests.awkward import INVALID_TIMES
from tests.tables import make_df


def evaluate(spark, expression, **columns) -> list:
    return make_df(spark, **columns).select(expression).toArrow()[0].to_pylist()


def test_pack_id_keeps_distinct_ids_distinct(spark):
    hex_id = "6a" * 16
    raw_ids = [
        hex_id,
        hex_id.upper(),
        f"{hex_id}\n",
        hex_id[1:],
        f"0{hex_id[1:]}",
        "j" * 16,
        "0" * 32,
        "\0",
        "",
        None,
    ]
    packed = evaluate(spark, ids.pack_id(F.col("id")), id=raw_ids)
    assert (packed[0], packed[-1]) == (bytes.fromhex(hex_id), None)
    assert len(set(packed)) == len(raw_ids)


def test_whole_days_between_floors_elapsed_time(spark):
    cases = {
        ("2018-01-02 00:00:00", "2018-01-01 23:00:00"): -1,
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00"): 0,
        ("2018-01-01", "2018-01-08 23:59:59"): 7,
        ("2018-01-01", "2018-01-09"): 8,
        ("2017-10-15", "2017-10-16"): 1,
        ("2018-02-17", "2018-02-17 23:30:00"): 0,
        ("0001-01-01", "9999-12-31 23:59:59"): 3652058,
        ("2018-01-01", None): None,
    }
    starts, ends = zip(*cases, strict=True)
    days = times.whole_days_between(times.parse_time("start"), times.parse_time("end"))
    assert evaluate(spark, days, start=starts, end=ends) == list(cases.values())


def test_parse_time_preserves_timestamp_in_dst_gap(spark):
    parsed = evaluate(
        spark, times.parse_time("text"), text=["2017-10-15 00:30:00", "2016-02-29"]
    )
    assert parsed == [datetime(2017, 10, 15, 0, 30), datetime(2016, 2, 29)]


def test_is_invalid_time_flags_out_of_range_values_and_unsupported_formats(spark):
    # Synthetic strings that resemble valid timestamps.
    invalid = [
        *INVALID_TIMES,
        "0000-01-01",
        "2018-03-05\n",
        "2018-03-05 10:00",
        "2018-03-05 23:59:60",
        "٢٠١٨-٠٣-٠٥",
    ]
    invalid_flags = evaluate(
        spark, times.is_invalid_time("text"), text=[None, "2018-03-05", *invalid]
    )
    assert invalid_flags == [False, False] + [True] * len(invalid)


def test_parse_time_handles_special_characters_in_column_name(spark):
    name = "it's `odd`.\\"
    assert evaluate(spark, times.parse_time(name), **{name: ["2018-03-05"]}) == [
        datetime(2018, 3, 5)
    ]


def test_half_up_and_half_even_rounding_differ_on_ties(spark):
    half_up = numbers.rounded_ratio(F.col("thousandths"), F.lit(1000), 2)
    half_even = numbers.round_half_even(F.col("thousandths") / 1000, 2)
    assert evaluate(spark, half_up, thousandths=[4125, 1015, -4125]) == [
        4.13,
        1.02,
        -4.13,
    ]
    assert evaluate(spark, half_even, thousandths=[4125, 1015, -4125]) == [
        4.12,
        1.01,
        -4.12,
    ]


def test_rounded_ratio_avoids_double_rounding(spark):
    rounded = numbers.rounded_ratio(F.col("amount"), F.col("n"), 2)
    just_below_half = Decimal("49999999.99")
    assert evaluate(spark, rounded, amount=[just_below_half] * 2, n=[10**10, 0]) == [
        0.0,
        None,
    ]


def test_bin_upper_edges_are_inclusive(spark):
    bins = evaluate(
        spark,
        labels.bin_number(F.col("value"), [2, 3, 5, 7]),
        value=[1, 2, 3, 4, 7, 8, None],
    )
    assert bins == [1, 1, 2, 3, 4, 5, None]


def test_delivery_buckets_use_late_days_threshold(spark):
    buckets = evaluate(
        spark,
        labels.delivery_bucket(F.col("delay"), late_days=3),
        delay=[0, 1, 3, 4, None],
    )
    assert buckets == [
        "1. On time / early",
        "2. Late 1-3 days",
        "2. Late 1-3 days",
        "3. Late 4+ days",
        None,
    ]


def test_great_circle_distances(spark):
    distance_from_origin = great_circle_km(
        F.lit(0.0), F.lit(0.0), F.col("lat"), F.col("lng")
    )
    actual = evaluate(
        spark,
        distance_from_origin,
        lat=[0.0, 90.0, 0.0, None],
        lng=[0.0, 0.0, 180.0, 0.0],
    )
    assert actual == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi, None])


def test_missing_markers_match_exactly(spark):
    non_markers = ["none", " NA", "NA ", " ", "Null"]
    actual = evaluate(
        spark,
        csv_text.missing_as_null("text"),
        text=[*csv_text.MISSING_MARKERS, *non_markers],
    )
    assert actual == [None] * len(csv_text.MISSING_MARKERS) + non_markers


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_parsing_round_trips(spark, quoting):
    # Synthetic fields containing CSV special characters, plus one very long field.
    rng = Random(3)
    records = [
        ["".join(rng.choices('a ,"\n\r\\é', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(["a", 'long "text",\n' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    fields = F.transform(
        csv_text.split_records(F.col("text")),
        lambda record: F.transform(csv_text.split_fields(record), csv_text.unquote),
    )
    assert evaluate(spark, fields, text=[buffer.getvalue()]) == [records]
