"""Expected-result SQL of the shop model, for checking the Spark jobs against another engine.

Each ``sql/<name>.sql`` file states what one query returns, in plain SQL over the
landed tables. A file may read other files' results by name; its first line
``-- uses: a, b`` lists them, and ``expected_sql`` inlines them as common table
expressions so the returned text is one self-contained statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:") :].split(",") if n.strip()]
    return []


def expected_sql(name: str) -> str:
    """The statement for ``name`` with every table it uses inlined as a CTE."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    deps = _uses(text)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{(SQL_DIR / f'{d}.sql').read_text().strip()}\n)" for d in deps)
    lines = [ln for ln in text.strip().splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
