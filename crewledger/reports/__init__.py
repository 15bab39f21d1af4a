"""Reporting jobs for staff, absence and pay."""
