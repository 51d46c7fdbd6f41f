"""Reference SQL kept beside the reports, used to test them on another engine.

Each ``<NAME>_SQL`` constant of :mod:`courierbook.plans.ledger_reports_sql`
states in plain SQL (DuckDB dialect) what the report ``name`` returns, over
the stored tables registered as views under their table names.
"""

from __future__ import annotations

from courierbook.plans import ledger_reports_sql


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    return {name[:-len("_SQL")].lower(): text for name, text in vars(ledger_reports_sql).items()
            if name.endswith("_SQL") and not name.startswith("_")}
