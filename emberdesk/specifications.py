"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

A job's query is in ``sql/<job>.sql`` next to its module. An ``-- include: <path>`` directive
inlines another file, resolved relative to the including file.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)


def _read(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: _read(path.parent / match[1]), sql)


def sql_for(job: Callable) -> str | None:
    """Return the job's reference SQL, or ``None`` if it has none.

    The query reads the source tables and assumes the job's default parameters.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _read(path) if path.exists() else None
