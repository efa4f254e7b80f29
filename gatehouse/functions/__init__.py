"""Column expressions shared by the jobs; all run inside the JVM."""

from gatehouse.functions.email import email_syntax_ok, lower_domain
from gatehouse.functions.json import (json_integer, json_object, json_string,
                                      json_string_list, json_type)
from gatehouse.functions.paths import dashboard_name, percent_decode, route_remainder
from gatehouse.functions.text import fold_key, is_blank, strip_accents
from gatehouse.functions.timefn import epoch_seconds, utc_day, utc_hour_start
from gatehouse.functions.tokens import bearer_token

__all__ = [
    "bearer_token", "dashboard_name", "email_syntax_ok", "epoch_seconds", "fold_key",
    "is_blank", "json_integer", "json_object", "json_string", "json_string_list",
    "json_type", "lower_domain", "percent_decode", "route_remainder", "strip_accents",
    "utc_day", "utc_hour_start",
]
