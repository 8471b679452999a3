"""Column helpers on small made-up rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from vitalis.functions.bands import band, target_status, zone_above, zone_below
from vitalis.functions.formatting import fixed, signed_fixed
from vitalis.functions.numeric import round_half_even, to_number
from vitalis.functions.text import clean_food_name, standardize_answer
from vitalis.functions.time import (
    at_clock,
    journal_day,
    localize,
    parse_day_first,
    parse_iso_date,
    parse_us_datetime,
    sleep_day,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_day_first(spark):
    got = one_col(spark, ["19/05/2024 18:47", "19-05-2024 18:47", "19-05/2024 18:47", "Device Timestamp",
                          "31/02/2024 10:00", "19/05/2024 24:00", None, "9/05/2024 18:47"], parse_day_first)
    assert got == [dt.datetime(2024, 5, 19, 18, 47), dt.datetime(2024, 5, 19, 18, 47), None, None, None, None, None, None]


def test_parse_us_datetime_and_iso_date(spark):
    assert one_col(spark, ["6/7/2024 9:41:40", "12/31/2024 23:59:59", "junk", ""], parse_us_datetime) == [
        dt.datetime(2024, 6, 7, 9, 41, 40), dt.datetime(2024, 12, 31, 23, 59, 59), None, None]
    assert one_col(spark, ["2024-06-14", "14/06/2024", "2024-6-1", "", None], parse_iso_date) == [
        dt.date(2024, 6, 14), None, None, None, None]


def test_localize_offsets_cover_both_parts(spark):
    df = spark.createDataFrame(
        [("2024-05-02T21:41:07.120Z", "-03:30"), ("2024-05-02T21:41:07Z", "Z"), ("2024-05-02T21:41:07.999Z", "+05:30"),
         ("2024-05-02T21:41:07.5Z", "+00:00")],
        "s string, o string",
    )
    got = [r[0] for r in df.select(localize(F.col("s"), F.col("o"))).collect()]
    assert got == [dt.datetime(2024, 5, 2, 18, 11, 7), dt.datetime(2024, 5, 2, 21, 41, 7),
                   dt.datetime(2024, 5, 3, 3, 11, 7), dt.datetime(2024, 5, 2, 21, 41, 7)]


def test_sleep_day_rolls_over_strictly_after_eight(spark):
    rows = [dt.datetime(2024, 5, 2, 20, 0, 0), dt.datetime(2024, 5, 2, 20, 0, 1), dt.datetime(2024, 5, 3, 0, 30)]
    assert one_col(spark, rows, sleep_day, "timestamp_ntz") == [dt.date(2024, 5, 2), dt.date(2024, 5, 3), dt.date(2024, 5, 3)]


def test_journal_day_before_noon_is_previous(spark):
    rows = [dt.datetime(2024, 5, 2, 11, 59, 59), dt.datetime(2024, 5, 2, 12, 0, 0)]
    assert one_col(spark, rows, journal_day, "timestamp_ntz") == [dt.date(2024, 5, 1), dt.date(2024, 5, 2)]


def test_at_clock(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 12), "07:26"), (dt.date(2024, 8, 12), "07:26:14"),
                                (dt.date(2024, 8, 12), "7:26"), (dt.date(2024, 8, 12), "25:00")], "d date, t string")
    got = [r[0] for r in df.select(at_clock(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 8, 12, 7, 26), dt.datetime(2024, 8, 12, 7, 26, 14), None, None]


def test_standardize_answer(spark):
    values = ["Yes", "yes, 2", "TRUE", "true", "No ", "none", "not sure", "FALSE", "Sí", "maybe", "", None, " yes"]
    assert one_col(spark, values, standardize_answer) == [
        "Yes", "Yes", "Yes", "Yes", "No", "No", "No", "No", "", "", "", "", ""]


def test_clean_food_name(spark):
    values = ["Acme - greek YOGURT, 150 g", "a - b - c", " banana", "Piña colada 🍹", "ÁRROZ, 1 cup", "x - ", "Brown rice"]
    assert one_col(spark, values, clean_food_name) == [
        "Greek yogurt", "B", " banana", "Piña colada ", "Árroz", "", "Brown rice"]


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [2.5, 3.5, -2.5, 0.125, 2.675, 1.005, 0.145, 7.64258, 12.35, 99.995]
    for d in (0, 1, 2):
        got = one_col(spark, values + [None], lambda c: round_half_even(c, d), "double")
        assert got == [float(np.round(v, d)) for v in values] + [None]


def test_to_number(spark):
    assert one_col(spark, ["169.5", "", "NaN", "--", " 70.1", None], to_number) == [169.5, None, None, None, 70.1, None]


def test_formatting_matches_python(spark):
    values = [2.5, 3.5, -0.3, 0.3, 12.25, None]
    got = one_col(spark, values, lambda c: fixed(c, 0), "double")
    assert got[:5] == [f"{v:.0f}" for v in values[:5]]
    got = one_col(spark, values, lambda c: signed_fixed(c, 0), "double")
    assert got[:5] == [("+" if v > 0 else "") + f"{v:.0f}" for v in values[:5]]
    tricky = [12.25, 0.05, 2.675, 0.125, 1e-7, -0.05]
    for d in (1, 2, 4):
        assert one_col(spark, tricky, lambda c: fixed(c, d), "double") == [f"{v:.{d}f}" for v in tricky]


def test_band_edges(spark):
    bands = [(0, 30, "red"), (30, 50, "yellow")]
    got = one_col(spark, [-1.0, 0.0, 29.99, 30.0, 50.0, None], lambda c: band(c, bands, "green"), "double")
    assert got == ["green", "red", "red", "yellow", "green", None]
    open_low = [(None, -20, "red"), (-20, -5, "green"), (-5, 10, "yellow")]
    assert one_col(spark, [-25.0, -20.0, -5.0, 10.0], lambda c: band(c, open_low, "red"), "double") == [
        "red", "green", "yellow", "red"]


def test_status_and_zones(spark):
    assert one_col(spark, [80.0, 79.9, 60.0, 59.0, None], lambda c: target_status(c, True, 80, 60), "double") == [
        "success", "warning", "warning", "danger", None]
    assert one_col(spark, [90.0, 90.1, 100.0, 100.1], lambda c: target_status(c, False, 90, 100), "double") == [
        "success", "warning", "warning", "danger"]
    assert one_col(spark, [66.1, 66.0, 33.0, None], lambda c: zone_above(c, 66, 33), "double") == ["green", "yellow", "red", None]
    assert one_col(spark, [-1.0, 0.0, 150.0, 150.5], lambda c: zone_below(c, 0, 150), "double") == ["green", "yellow", "yellow", "red"]
