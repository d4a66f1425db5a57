"""Logical plans of the daily job: calendar, silver, gold, reports and runs."""
