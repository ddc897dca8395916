"""Class data for people outside the service, without identities."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.values import is_decimal_text
from cohortscope.session import shared_dir

_BLOCK = 64  # bytes in a block of SHA-256


def keyed_hash(secret: str, text: Column) -> Column:
    """HMAC-SHA-256 of a text as 64 hex digits.

    Unlike a plain hash of an id, it can't be found by hashing all ids, as long
    as the secret is kept.  Query plans and event logs hold values derived from
    the secret, so keep them inside too.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(k ^ pad for k in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def research_release(log_rows: DataFrame, secret: str, min_clients: int = 5) -> DataFrame:
    """Numeric log rows with a pseudonym for each enrolment and class days
    instead of dates.

    A client has another pseudonym in every class, so classes can't be linked.
    Metrics that fewer than ``min_clients`` people of a programme have are left
    out, since a rare metric can give its owner away.
    """
    shared_dir(log_rows.sparkSession)
    numeric = log_rows.filter(is_decimal_text("value")).select(
        "class_id", "client_id", "program_id", "which_day", "key", "value"
    )
    numeric = numeric.checkpoint(eager=True)
    common = (
        numeric.groupBy("program_id", "key", "client_id").agg(F.lit(1))
        .groupBy("program_id", "key").agg(F.count(F.lit(1)).alias("clients"))
        .filter(F.col("clients") >= min_clients)
    )
    return numeric.join(common, ["program_id", "key"], "left_semi").select(
        keyed_hash(secret, F.concat_ws(":", "class_id", "client_id")).alias("participant"),
        "program_id", "which_day", "key", "value",
    )
