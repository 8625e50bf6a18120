"""Dimension tables and data marts used by dashboards."""
