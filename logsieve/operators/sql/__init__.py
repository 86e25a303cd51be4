"""Plain SQL statements of the offset and ledger queries, for DuckDB or any SQL engine.

They state what the Spark operators compute over the tables ``ods_base_log``,
``offset_ledger`` and ``consumer_groups`` and serve as an independent check of
them.  ``{name}`` inside a statement stands for another statement of this
folder, inlined as a subquery.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def statement(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return re.sub(r"\{(\w+)\}", lambda m: statement(m.group(1)), text)
