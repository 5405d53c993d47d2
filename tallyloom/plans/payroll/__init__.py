"""Payroll: work logs, project bonuses, hourly rates with their history, and salaries."""
