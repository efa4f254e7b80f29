"""Bearer-token extraction from a request's header and query string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BEARER_PREFIX = "Bearer "


def bearer_token(auth_header: Column, query_token: Column) -> Column:
    """The token the service authenticates a request with.

    A header starting with exactly ``Bearer `` (capital B, one space) supplies
    the second piece of the header split on single spaces, so ``Bearer  x``
    gives an empty piece and ``Bearer x y`` gives ``x``.  Any other header,
    or none, defers to the ``token`` query parameter.  An empty token counts
    as missing (NULL); an empty header piece does not fall back to the query.
    """
    from_header = F.get(F.split(auth_header, " ", -1), 1)
    token = F.when(auth_header.startswith(BEARER_PREFIX), from_header).otherwise(query_token)
    return F.nullif(token, F.lit(""))
