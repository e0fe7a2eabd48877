"""Jobs over a folder of stored tables: each ``job(spark, root)`` returns a lazy DataFrame.

Some jobs have a ``<job>.sql`` file beside their module: plain SQL over the
stored tables (registered as views under their own names) that states what
the job returns, used to cross-check it on another engine.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for fname in sorted(os.listdir(HERE)):
        if fname.endswith(".sql"):
            with open(os.path.join(HERE, fname), encoding="utf-8") as fh:
                out[fname[:-4]] = fh.read()
    return out
