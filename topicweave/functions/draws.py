"""Pseudorandom values that are deterministic across task retries and topic replays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def deterministic_randint(
    salt: str, max_value: int, key_columns: Sequence[str]
) -> Column:
    """Return a uniform integer in [1, `max_value`] by hashing the row's key columns.

    `salt` must be an identifier, such as the field name. Different salts give independent values.
    """
    if max_value < 1 or not salt.isidentifier():
        raise ValueError(f"cannot draw {salt!r} from 1..{max_value}")
    columns_sql = ", ".join(f"`{name}`" for name in key_columns)
    return expr(f"int(pmod(xxhash64('{salt}', {columns_sql}), {max_value}) + 1)")
