"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each statement runs over views named after the tables (survey_2020 ...
survey_2024, districts, prediction_requests); `merged_survey` is the merge of
the yearly extracts, defined in sql/merged_survey.sql.  Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def merged_survey_sql() -> str:
    return (SQL_DIR / "merged_survey.sql").read_text()


def _with_merged(body: str) -> str:
    """Prefix body with merged_survey as a common table expression."""
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    head = "WITH merged_survey AS (\n" + merged_survey_sql() + ")"
    if rest[:4].upper() == "WITH":
        return "\n".join(comments) + "\n" + head + ",\n" + rest[4:].lstrip()
    return "\n".join(comments) + "\n" + head + "\n" + rest


def statements() -> dict[str, str]:
    """Query name to the SQL body (which may refer to merged_survey)."""
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem != "merged_survey":
            out[p.stem] = p.read_text()
    return out


def reference_sql() -> dict[str, str]:
    return {name: _with_merged(body) if "merged_survey" in body else body
            for name, body in statements().items()}
