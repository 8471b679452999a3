"""Habit journal: device answers widened per day, and ragged habit-form sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import journal_day, parse_iso_date, parse_local, parse_us_datetime, yes_no_text
from ..operators.dedup import dealt_out, latest_by
from ..rules import DEVICE_QUESTIONS, FORM_DAY_HEADER, FORM_QUESTIONS, FORM_TIMESTAMP_HEADER, JOURNAL_COLUMNS

FORM_COLUMNS = ["subject_id", "date", "submitted"] + [c for _, c in FORM_QUESTIONS]


def _question_column(questions) -> Column:
    expr = None
    for text, col in questions:
        cond = F.col("question_text") == F.lit(text)
        expr = F.when(cond, F.lit(col)) if expr is None else expr.when(cond, F.lit(col))
    return expr


def device_answers(answers: DataFrame) -> DataFrame:
    """Tracked answers with their journal day, column and Yes/No text; NULL answers dropped."""
    return answers.select(
        "subject_id",
        "seq",
        journal_day(parse_local(F.col("cycle_start"))).alias("date"),
        _question_column(DEVICE_QUESTIONS).alias("column"),
        yes_no_text(F.col("answered_yes")).alias("answer"),
    ).filter(F.col("column").isNotNull() & F.col("answer").isNotNull() & F.col("date").isNotNull())


def widen_answers(tracked: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per person and day; repeated answers to one question concatenate in ``seq`` order.

    Answers are dealt out by day first: lists built where a file is read would hold all
    of its days at once.  A day's few answers make one list, from which each column takes its own.
    """
    answer = F.struct("seq", "answer", "column")
    days = dealt_out(tracked, ["subject_id", "date"], tasks).groupBy("subject_id", "date").agg(F.array_sort(F.collect_list(answer)).alias("answers"))

    def text(col: str) -> Column:
        own = F.filter("answers", lambda a: a.getField("column") == F.lit(col))
        return F.nullif(F.array_join(F.transform(own, lambda a: a.getField("answer")), ""), F.lit(""))

    return days.select("subject_id", "date", *[text(col).alias(col) for col in JOURNAL_COLUMNS])


def device_journal_days(answers: DataFrame, tasks: int | None = None) -> DataFrame:
    """Device journal widened to eight Yes/No habit columns per person and journal day."""
    return widen_answers(device_answers(answers), tasks)


def form_answers(rows: DataFrame) -> DataFrame:
    """Ragged form-sheet rows to dated answers under the journal's column names.

    Row 0 of each person's sheet is the header; a data cell sits under the
    header cell of the same position and missing trailing cells are empty
    strings.  The stated day wins when it is ``yyyy-MM-dd``, else the day before
    submission.  The latest submission per day wins (then the later sheet row).
    """
    header = rows.filter(F.col("sheet_row") == 0).select("subject_id", F.col("cells").alias("header"))
    data = rows.filter(F.col("sheet_row") > 0)
    joined = data.join(header, "subject_id", "inner")

    def cell(title: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(title)).cast("int")
        return F.when(idx > 0, F.coalesce(F.try_element_at(F.col("cells"), idx), F.lit("")))

    submitted = parse_us_datetime(cell(FORM_TIMESTAMP_HEADER))
    stated = parse_iso_date(cell(FORM_DAY_HEADER))
    shaped = joined.select(
        "subject_id",
        "sheet_row",
        F.coalesce(stated, F.date_sub(F.to_date(submitted), 1)).alias("date"),
        submitted.alias("submitted"),
        *[cell(q).alias(c) for q, c in FORM_QUESTIONS],
    ).filter(F.col("date").isNotNull())
    return latest_by(shaped, ["subject_id", "date"], ["submitted", "sheet_row"]).select(*FORM_COLUMNS)


def cutover_union(device: DataFrame, form: DataFrame) -> DataFrame:
    """All device days, plus form days after the person's last device day (all if none).

    Columns align by name; form rows have no ``injury`` answer.
    """
    last = device.groupBy("subject_id").agg(F.max("date").alias("_last"))
    extra = (
        form.join(last, "subject_id", "left")
        .filter(F.col("_last").isNull() | (F.col("date") > F.col("_last")))
        .drop("_last", "submitted")
    )
    return device.unionByName(extra, allowMissingColumns=True).select("subject_id", "date", *JOURNAL_COLUMNS)
