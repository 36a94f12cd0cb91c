"""Reference DuckDB SQL for validating query results.

Each statement is a ``.sql`` file next to the query's code and can include another as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements(*folders: Path) -> dict[str, str]:
    """Load all ``.sql`` files under ``folders`` (default: this package), keyed by name, with references expanded."""
    files = [
        path
        for folder in folders or [Path(__file__).parent]
        for path in folder.rglob("*.sql")
    ]
    templates = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
