"""DuckDB SQL stating what some queries return.

Each ``<query>.sql`` file beside the operator modules reads views named like
the stored tables; tests compare the Spark job's result with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.parent.rglob("*.sql"))}
