"""Reference SQL of the jobs, for checking them against an independent engine (DuckDB).

Each ``<name>.sql`` file beside the operators states what one job returns, over views named
after the input tables. A file may start with ``-- uses: a, b`` to build on other files;
those are prepended as common table expressions, dependencies first.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
# Reference SQL lives beside the code it states: batch jobs here, streaming jobs beside them.
FOLDERS = (HERE, HERE.parent / "streaming")


def _read(name: str) -> str:
    for folder in FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(f"no reference SQL named {name!r}")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_read(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The self-contained SQL text of job ``name``."""
    deps = _order(name, [])
    body = _body(_read(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_read(d))}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for folder in FOLDERS for p in folder.glob("*.sql"))
