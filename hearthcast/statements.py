"""Reference SQL statements, stored next to the reports, that independently define each report's output."""

from pathlib import Path


def load_sql_statements() -> dict[str, str]:
    """Load the SQL statements, keyed by report name. They run on DuckDB with the tables registered as views."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }
