"""What each exact query returns, stated independently in DuckDB SQL, one file per result.

The SQL is written to be obviously right, not to scale; the tests compare the queries with it.
A file reads other results by naming them in a line ``-- uses: a, b``. It may also write
``{{name}}`` to compute that result afresh from the table names in scope at that place.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def _collect_steps(
    name: str, steps: dict[str, str], text: str | None = None
) -> dict[str, str]:
    if name not in steps:
        text = text or (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        for used in re.findall(r"^-- uses: (.+)$", text, flags=re.MULTILINE):
            for other in used.split(", "):
                _collect_steps(other, steps)
        steps[name] = re.sub(
            r"\{\{(\w+)\}\}", lambda nested: build_definition_sql(nested[1]), text
        )
    return steps


def build_definition_sql(name: str, text: str | None = None) -> str:
    """One statement that computes the named result from views of the source tables.

    ``text`` states a result of one's own, which may use those in the files.
    """
    steps = [
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in _collect_steps(name, {}, text).items()
    ]
    return f"WITH {', '.join(steps)}\nSELECT * FROM {name}"
