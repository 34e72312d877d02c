"""Reference SQL for queries whose result SQL can state exactly.

Each ``NAME.sql`` file computes the result of the query of that name over
the input tables registered as views under their own names (DuckDB
dialect). The tests compare every such query's Spark result with it.
"""

from __future__ import annotations

from importlib import resources


# Streams whose final result, once the whole table has arrived, is their batch form's result.
STREAM_FORMS = {
}


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file in this folder, plus stream forms."""
    folder = resources.files(__name__)
    sql = {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
           if p.name.endswith(".sql")}
    sql.update({stream: sql[batch] for stream, batch in STREAM_FORMS.items()})
    return sql
