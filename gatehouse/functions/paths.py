"""Request paths: route prefixes and percent-decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASHBOARD_ROUTE = "/api/dashboard/view/"


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes as UTF-8, leaving ``+`` alone (a path is not a form).
    A ``%`` that no two hexadecimal digits follow stands for itself."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))), text)


def route_remainder(path: Column, prefix: str) -> Column:
    """The part of ``path`` after ``prefix``; NULL for paths outside it."""
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))


def dashboard_name(path: Column) -> Column:
    """Dashboard name a ``/api/dashboard/view/{name}`` request asks for."""
    return percent_decode(route_remainder(path, DASHBOARD_ROUTE))
