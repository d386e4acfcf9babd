"""Spark pipelines that turn raw weather API responses into alerts, tables and dashboards."""

__version__ = "0.1.0"
