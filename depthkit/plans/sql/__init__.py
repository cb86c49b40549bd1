"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each file is written from the definition of its result, independently of the
Spark plan. A file may start with `-- include: <name>` lines; the named
fragments are prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    includes, body = [], []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            includes.append((_DIR / f"{line.removeprefix('-- include: ').strip()}.cte")
                            .read_text().strip())
        elif not line.startswith("--"):
            body.append(line)
    body_text = "\n".join(body).strip()
    if not includes:
        return body_text
    if body_text.upper().startswith("WITH "):
        return "WITH " + ",\n".join(includes) + ",\n" + body_text[5:]
    return "WITH " + ",\n".join(includes) + "\n" + body_text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
