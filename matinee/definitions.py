"""Reference SQL definitions for the jobs.

Each job has an adjacent ``.sql`` file that expresses its result as simply as possible, without
optimising for scale. The tests run these queries in DuckDB and compare them with the job output.
A ``$name`` placeholder expands to the definition of that name as a subquery.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def definition(name: str, *extra_dirs: Path) -> str:
    """Return the fully expanded SQL for ``name``. The query reads from views named after the raw tables."""
    sql_files = {
        path.stem: path
        for directory in (PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }

    def expand(stem: str) -> str:
        template = Template(sql_files[stem].read_text(encoding="utf-8"))
        return template.substitute(
            {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        )

    return expand(name)
