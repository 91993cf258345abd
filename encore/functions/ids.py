"""User ids and play keys.

Logs carry the user id as text: empty when nobody is logged in, sometimes with
spaces around it, and rarely as junk such as ``abc`` or ``39.0``. The typed
profiles store it as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_user_id(c: str | Column) -> Column:
    """The user id text with surrounding spaces removed."""
    return F.trim(_col(c))


def user_id(c: str | Column) -> Column:
    """Integer user id: the trimmed text when it is all digits, else NULL."""
    t = trimmed_user_id(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def is_bad_user_id(c: str | Column) -> Column:
    """True when the trimmed id is neither empty nor an all-digit integer.

    Such rows are load rejects in the typed profiles. NULL and empty ids are
    fine: they mean that no user is logged in.
    """
    t = trimmed_user_id(c)
    return F.coalesce((t != F.lit("")) & user_id(c).isNull(), F.lit(False))


def play_key_text(session_id: str | Column, start: str | Column) -> Column:
    """Session number in decimal followed by ``YYYY-MM-DD HH:MM:SS``, NULL-propagating."""
    return F.concat(_col(session_id).cast("string"), _col(start).cast("string"))


def play_key(session_id: str | Column, start: str | Column) -> Column:
    """The hourly profile's play key: lower-case hex MD5 of :func:`play_key_text`."""
    return F.md5(play_key_text(session_id, start))
