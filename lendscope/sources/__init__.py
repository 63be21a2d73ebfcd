"""Readers and writers: input tables, staged tables, reports and KPI records."""
