"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task. A row of the zone
# dimension is well under 1 KiB, so this bounds the broadcast at a few hundred MiB.
MAX_BROADCAST_ROWS = 200_000
# Salts used when a dimension is too large to broadcast: each key of the fact side is
# spread over this many tasks, and the dimension is replicated this many times.
JOIN_SALTS = 16


def size_checked_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    dim_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salts: int = JOIN_SALTS,
) -> DataFrame:
    """Join a fact table to a dimension on equal key columns, shuffling the facts as little as possible.

    ``dim_rows`` is an upper bound on the dimension's rows if the caller knows one (for
    example the row count of the file it was built from); otherwise the dimension is
    counted. Under ``max_broadcast_rows`` the dimension is broadcast and the facts are not
    shuffled at all. Beyond it the join is salted: every fact row gets a salt in
    ``[0, salts)`` from its own values, so a repeated task salts alike, every dimension row is repeated once per salt, and the join runs on key
    and salt, so a hot key (one zone may hold a third of all trips) is spread over
    ``salts`` tasks. Each fact row meets exactly one copy of each matching dimension row,
    so inner, left, semi and anti joins return the same rows as the plain join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    rows = dim.count() if dim_rows is None else dim_rows
    if rows <= max_broadcast_rows:
        return facts.join(F.broadcast(dim), keys, how)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(salted_dim, [*keys, "_salt"], how).drop("_salt")
