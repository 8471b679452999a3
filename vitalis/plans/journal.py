"""Habit journal and body measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.body import body_daily
from ..sources.journal import cutover_union, device_journal_days, form_answers
from ..sources.landed import Landed


def build_journal(answers: DataFrame, form_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Device journal days, topped up by form answers dated after each person's last device day."""
    return cutover_union(device_journal_days(answers, tasks), form_answers(form_rows))


def device_journal_days_job(spark: SparkSession, root: str) -> DataFrame:
    return device_journal_days(Landed(spark, root).journal_answers)


def form_answers_job(spark: SparkSession, root: str) -> DataFrame:
    return form_answers(Landed(spark, root).form_rows)


def journal_daily_job(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return build_journal(land.journal_answers, land.form_rows)


def body_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return body_daily(Landed(spark, root).body_pulls)
