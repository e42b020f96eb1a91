"""DuckDB SQL that states what each query returns, read from the ``sql`` folders.

Each plan package keeps one ``<query>.sql`` file per query beside its code.
Files in a folder that also holds ``_tables.sql`` are preceded by it: it
defines, as common table expressions, the derived tables those queries
read (for instance the days and priced tables of the listing analyses).
The SQL reads the raw tables as views named after them.
"""

from __future__ import annotations

from importlib import resources

# Packages whose sql folders hold query SQL, and the shared prefix they use.
SQL_PACKAGES = {
    "quarry.plans.listings": "quarry.plans.listings",
    "quarry.plans.calendar": "quarry.plans.listings",
    "quarry.plans.messages": "quarry.plans.messages",
    "quarry.plans.classifier": "quarry.plans.messages",
    "quarry.streaming": "quarry.plans.listings",
}


def _read(package: str, name: str) -> str | None:
    path = resources.files(package).joinpath("sql", name)
    return path.read_text() if path.is_file() else None


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _compose(prefix: str | None, body: str) -> str:
    body = _strip_comments(body).strip().rstrip(";")
    if not prefix:
        return body
    prefix = _strip_comments(prefix).strip()
    if body.upper().startswith("WITH "):
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body


def query_sql(name: str) -> str | None:
    """The DuckDB SQL of query ``name``, or None when it has none."""
    for package, prefix_package in SQL_PACKAGES.items():
        body = _read(package, f"{name}.sql")
        if body is not None:
            return _compose(_read(prefix_package, "_tables.sql"), body)
    return None


def all_sql() -> dict[str, str]:
    """Every query that has SQL, by name."""
    out: dict[str, str] = {}
    for package, prefix_package in SQL_PACKAGES.items():
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        prefix = _read(prefix_package, "_tables.sql")
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql") and not entry.name.startswith("_"):
                out[entry.name[:-4]] = _compose(prefix, entry.read_text())
    return out
