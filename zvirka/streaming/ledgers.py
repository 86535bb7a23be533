"""Streaming jobs for the payment and donation ledgers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zvirka.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from zvirka.functions.text import has_text
from zvirka.operators.buckets import BucketedTable, store_bucketed
from zvirka.operators.columns import union_tables
from zvirka.operators.linkage import fuzzy_link
from zvirka.operators.lookup import LookupTable
from zvirka.operators.near_pairs import FuzzyIndex
from zvirka.operators.skew import skew_join
from zvirka.plans.payroll import MAX_DISTANCE, clean_ledger, salaries
from zvirka.scratch import materialize
from zvirka.sources.batches import BatchTable, KeyedTable
from zvirka.sources.sinks import resolve_output_dir
from zvirka.sources.tables import read_stream, read_table
from zvirka.streaming.runner import FILES_PER_BATCH, drain, get_history_table
from zvirka.streaming.state import deduplicate_stream
from zvirka.streaming.static_side import StaticSide

ALERTS_SCHEMA = (
    "donation_id bigint, donor_name string, salary_name string, distance int"
)
MONTHLY_TOTALS_SCHEMA = f"month_start date, n_donations bigint, given {MONEY_TOTAL_TYPE}, n_staff bigint, given_by_staff {MONEY_TOTAL_TYPE}"
ENTRIES_SCHEMA = "ledger string, id bigint, name string, day int, period bigint"
PAIRS_SCHEMA = "payment_id bigint, donation_id bigint, name string, days_after int"
PERIOD_DAYS = 31


def _read_payroll_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned ``name`` values of all salary recipients."""
    raw_names = (
        salaries(read_table(spark, data_dir, "expenses")).select("name").distinct()
    )
    # The explode blocks predicate pushdown, which would evaluate the cleaning expression again for every row.
    names = clean_ledger(raw_names).select(F.explode(F.array("name")).alias("name"))
    return names.filter(has_text(F.col("name"))).distinct()


def stream_ledger_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each payment to the ``ledger`` table exactly once, regardless of duplicate or late deliveries."""
    payments = read_stream(spark, data_dir, "expenses", files_per_batch).drop(
        "received_at"
    )
    folder = resolve_output_dir(spark, out_dir)
    ledger = BatchTable(spark, f"{folder}/ledger", payments.schema.toDDL())
    drain(
        deduplicate_stream(payments),
        folder,
        lambda batch_df, batch_id: ledger.write(batch_id, batch_df),
    )
    return ledger.read()


def stream_donation_screening(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append donations to the ``alerts`` table when the donor name is an exact or fuzzy match for a payroll name.

    Alerts are backfilled for names added to the payroll and deleted for names removed from it.
    """
    donations = clean_ledger(read_stream(spark, data_dir, "donations", files_per_batch))
    unique_donations = deduplicate_stream(
        donations.selectExpr("donation_id", "name AS donor_name")
    )
    payroll_names = _read_payroll_names(spark, data_dir).toDF("salary_name")
    folder = resolve_output_dir(spark, out_dir)
    alerts = KeyedTable(spark, f"{folder}/alerts", ALERTS_SCHEMA, ["salary_name"])
    history = get_history_table(unique_donations, folder)
    has_donor_name = has_text(F.col("donor_name"))

    def process_batch(
        payroll_index: FuzzyIndex, batch_df: DataFrame, step: int
    ) -> None:
        named_donations = batch_df.filter(has_donor_name)
        matches = materialize(
            payroll_index.search(
                materialize(named_donations.select("donor_name").distinct()),
                "donor_name",
            )
        )
        alerts.merge(step, skew_join(named_donations, matches, "donor_name"))

    def apply_payroll_changes(changes: DataFrame, step: int) -> None:
        added_names = changes.filter("sign > 0")
        named_donations = history.read().filter(has_donor_name)
        linkage = fuzzy_link(
            added_names, named_donations, "salary_name", "donor_name", MAX_DISTANCE
        )
        alerts.merge(
            step, linkage.join_right(linkage.pairs), withdraw=changes.filter("sign < 0")
        )

    open_index = partial(
        FuzzyIndex, payroll_names, "salary_name", max_distance=MAX_DISTANCE
    )
    StaticSide(spark, data_dir, "expenses", folder, open_index).drain(
        unique_donations, alerts, process_batch, apply_payroll_changes, history
    )
    return alerts.read()


def stream_monthly_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``monthly_overlap``: donation counts and totals by payment month, overall and for donors on the payroll.

    When a name is added to or removed from the payroll, the staff totals are adjusted for its earlier donations.
    """
    donations = deduplicate_stream(
        read_stream(spark, data_dir, "donations", files_per_batch).drop("received_at")
    )
    staff = _read_payroll_names(spark, data_dir).withColumn("is_staff", F.lit(True))
    folder = resolve_output_dir(spark, out_dir)
    monthly_totals = BatchTable(
        spark, f"{folder}/monthly_overlap", MONTHLY_TOTALS_SCHEMA
    )
    history = get_history_table(donations, folder)

    def update_totals(deltas: DataFrame, step: int) -> None:
        aggregates = [
            F.sum(name).alias(name)
            for name in ("n_donations", "given", "n_staff", "given_by_staff")
        ]
        updated_totals = (
            monthly_totals.latest(before=step)
            .union(deltas)
            .groupBy("month_start")
            .agg(*aggregates)
        )
        monthly_totals.write(step, updated_totals.fillna(0))

    def process_batch(
        payroll_index: BucketedTable, batch_df: DataFrame, step: int
    ) -> None:
        aggregates = F.count("*").alias("n"), sum_money(F.col("amount")).alias("given")
        donor_totals = materialize(
            clean_ledger(batch_df).groupBy("name", _month_start()).agg(*aggregates)
        )
        deltas = donor_totals.join(
            payroll_index.matching(donor_totals), "name", "left"
        ).selectExpr(
            "month_start",
            "n",
            "given",
            "if(is_staff, n, 0)",
            "if(is_staff, given, NULL)",
        )
        update_totals(deltas, step)

    def apply_payroll_changes(changes: DataFrame, step: int) -> None:
        affected_donations = LookupTable(changes, "name").join(
            clean_ledger(history.read()), "inner"
        )
        signed_amount = F.expr("if(sign > 0, amount, -amount)")
        update_totals(
            affected_donations.select(
                _month_start(), F.lit(0), F.lit(None), "sign", signed_amount
            ),
            step,
        )

    static_side = StaticSide(
        spark, data_dir, "expenses", folder, partial(store_bucketed, staff, ["name"])
    )
    static_side.drain(
        donations, monthly_totals, process_batch, apply_payroll_changes, history
    )
    return monthly_totals.latest()


def stream_salary_then_donation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    within_days: int = 30,
) -> DataFrame:
    """Append to ``salary_then_donation`` each donation made up to ``within_days`` after a salary to the same name.

    Either side may arrive first and arbitrarily late, so both are stored in the ``entries`` table. It is keyed by
    ledger, name and period, so a new entry reads only its candidate matches rather than the name's full history.
    A stream-stream join would buffer them in state instead, with all rows of a hot key in one task.
    """
    expenses, donations = (
        read_stream(spark, data_dir, table, files_per_batch)
        for table in ("expenses", "donations")
    )
    entry_streams = {
        "salary": _select_dated_entries(salaries(expenses), "payment_id"),
        "donation": _select_dated_entries(donations, "donation_id"),
    }
    folder = resolve_output_dir(spark, out_dir)
    entries = BatchTable(
        spark,
        f"{folder}/entries",
        ENTRIES_SCHEMA,
        ["ledger", "name", "period"],
        probed=True,
    )
    pairs = BatchTable(
        spark,
        f"{folder}/salary_then_donation",
        PAIRS_SCHEMA,
        ["payment_id", "donation_id"],
        probed=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = entries.write(
            batch_id,
            batch_df.filter(has_text(F.col("name"))).withColumn(
                "period", F.expr(_period_sql("day"))
            ),
        )
        lookup_keys = new_entries.selectExpr(
            "if(ledger = 'salary', 'donation', 'salary') AS ledger",
            "name",
            _explode_periods_sql(
                f"if(ledger = 'salary', day, day - {within_days})", within_days
            ),
        )
        old_entries = entries.read(before=batch_id, matching=lookup_keys)
        matches = _join_donations_after_payments(
            new_entries, new_entries.union(old_entries), within_days
        ).union(_join_donations_after_payments(old_entries, new_entries, within_days))
        matches = materialize(matches.distinct())
        pairs.write(
            batch_id,
            matches.join(
                pairs.read(before=batch_id, matching=matches), matches.columns, "anti"
            ),
        )

    drain(
        deduplicate_stream(union_tables(entry_streams, "ledger")), folder, process_batch
    )
    return pairs.read()


def _month_start() -> Column:
    return F.trunc("paid_on", "month").alias("month_start")


def _period_sql(day: str) -> str:
    return f"floor(({day}) / {PERIOD_DAYS})"


def _explode_periods_sql(day: str, within_days: int) -> str:
    return f"explode(sequence({_period_sql(day)}, {_period_sql(f'{day} + {within_days}')})) AS period"


def _join_donations_after_payments(
    payment_entries: DataFrame, donation_entries: DataFrame, within_days: int
) -> DataFrame:
    """Range join salaries to donations by name, binned by period so that only overlapping periods are compared."""
    payments = payment_entries.filter("ledger = 'salary'").selectExpr(
        "id AS payment_id",
        "name",
        "day AS pay_day",
        _explode_periods_sql("day", within_days),
    )
    donations = donation_entries.filter("ledger = 'donation'").selectExpr(
        "id AS donation_id", "name", "day", "period"
    )
    return (
        skew_join(payments, donations, ["name", "period"])
        .selectExpr("payment_id", "donation_id", "name", "day - pay_day AS days_after")
        .filter(F.col("days_after").between(0, within_days))
    )


def _select_dated_entries(ledger: DataFrame, id_column: str) -> DataFrame:
    dated_entries = clean_ledger(ledger.filter("paid_on IS NOT NULL"))
    return dated_entries.selectExpr(
        f"{id_column} AS id", "name", "unix_date(paid_on) AS day"
    )
