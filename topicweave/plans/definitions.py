"""Reference queries in DuckDB SQL, used to validate job results.

Each query is stored next to its job's module as `<job name>.sql`. It reads the input tables and may
use the views in `messages.sql`. Jobs with random or approximate results have no reference query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def has_definition(job: Callable) -> bool:
    """Return whether the job has a reference query."""
    return _sql_path(job).exists()


def definition_sql(job: Callable) -> str:
    """Return a self-contained query for the job's expected result with default arguments."""
    return with_message_views(_sql_path(job).read_text(encoding="utf-8"))


def with_message_views(query: str) -> str:
    """Prepend the decoded message views as CTEs if the query references any of them."""
    views_sql = Path(__file__).with_name("messages.sql").read_text(encoding="utf-8")
    if not any(name in query for name in re.findall(r"(\w+) AS \(", views_sql)):
        return query
    return f"{views_sql}SELECT * FROM (\n{query}\n)"


def _sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
