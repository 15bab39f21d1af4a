"""Reusable DataFrame operators shared by the loads, reports and streams."""
