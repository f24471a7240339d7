"""Load a reference SQL text by the name of what it computes."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text; ``{{readings}}`` and ``{{session_features}}`` stand for those queries."""
    text = (_HERE / f"{name}.sql").read_text()
    for part in ("readings", "session_features"):
        marker = "{{" + part + "}}"
        if marker in text:
            text = text.replace(marker, load(part))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
