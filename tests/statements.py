"""DuckDB reference SQL statements for the queries that define one."""

from importlib import import_module
from importlib.util import find_spec

from skyledger.plans.catalog import QUERIES


def _find_sql_statement(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _find_sql_statement(name))
}

# Queries whose output row order is significant.
ORDERED_QUERIES = {
    "current_conditions",
    "city_list",
    "display_table",
    "history_range",
    "recent_alerts",
    "chart_series",
    "alert_feed",
}
