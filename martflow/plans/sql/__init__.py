"""DuckDB SQL that states what each dataset and report must contain.

These are independent, plain statements of the rules (window functions,
correlated lookups) used to check the Spark jobs on the same tables.
A line ``--@include name`` pulls in the common table expressions of
``name.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    out = []
    for line in (_HERE / f"{name}.sql").read_text().splitlines():
        if line.strip().startswith("--@include "):
            out.append(load(line.strip().split()[1]))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def statements() -> dict[str, str]:
    return {n: load(n) for n in available()}
