"""The README lists every job the command-line runner can start."""

from __future__ import annotations

from pathlib import Path

from quipu.__main__ import list_jobs

README = Path(__file__).resolve().parents[1] / "README.md"

# Building blocks of other jobs, not documented as jobs of their own.
HELPERS = {
    "credit.credit_rows",
    "credit_history.history_rows",
    "credit_model.scored_rows",
    "reports.run_report",
    "sales.sales_lines",
    "sales.sales_rows",
    "store.store_sales",
    "loans.loan_seed",
    "loan_streams.loan_stream_schema",
    "loan_streams.arriving_loans",
    "loan_streams.writer_streams",
    "loan_streams.seed_and_fan_in",
    "orders.orders_with_revenue",
}


def test_every_job_is_in_the_readme():
    text = README.read_text(encoding="utf-8")
    missing = [job for job, _ in list_jobs() if job not in HELPERS and f"`{job}`" not in text]
    assert not missing, missing
