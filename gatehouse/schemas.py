"""Declared schemas of every table the service keeps or receives.

Readers always apply these schemas instead of inferring them, so a file with a
missing or retyped column fails loudly and column pruning reaches the scan.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Stored state: the four tables of the service.
ROLES = _struct(("id", _I), ("name", _S), ("description", _S))
PERMISSIONS = _struct(("id", _I), ("name", _S), ("description", _S))
USERS = _struct(
    ("id", _L), ("full_name", _S), ("email", _S), ("password_hash", _S),
    ("role_id", _I), ("status", _S), ("must_change_password", _B),
    ("created_at", _TS))
GRANTS = _struct(("user_id", _L), ("permission_id", _I))

# Dashboard catalogue and the listing of the dashboard folders.
DASHBOARDS = _struct(("ord", _I), ("dashboard", _S))
DASHBOARD_FILES = _struct(("dashboard", _S), ("file_name", _S), ("size_bytes", _L))

# Request streams.
REGISTRATIONS = _struct(("seq", _L), ("ts", _TS), ("body", _S))
ACCOUNT_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("actor_email", _S), ("action", _S),
    ("target_id", _L), ("body", _S))
LOGIN_ATTEMPTS = _struct(("seq", _L), ("ts", _TS), ("username", _S), ("password_ok", _B))
TOKENS = _struct(("token", _S), ("claims", _S), ("signature_ok", _B))
HTTP_REQUESTS = _struct(
    ("seq", _L), ("ts", _TS), ("method", _S), ("path", _S),
    ("auth_header", _S), ("query_token", _S))

# File names of the tables in a table folder, with their schemas.
TABLES: dict[str, T.StructType] = {
    "access_roles": ROLES,
    "permissions": PERMISSIONS,
    "portal_users": USERS,
    "user_permissions": GRANTS,
    "dashboards": DASHBOARDS,
    "dashboard_files": DASHBOARD_FILES,
    "registrations": REGISTRATIONS,
    "account_requests": ACCOUNT_REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "tokens": TOKENS,
    "http_requests": HTTP_REQUESTS,
}

# Column limits of the stored tables (characters, counted as code points).
MAX_NAME_CHARS = 100
MAX_EMAIL_CHARS = 100
MAX_HASH_CHARS = 255
MAX_ROLE_NAME_CHARS = 50
MAX_DESCRIPTION_CHARS = 255

# Account states a user row may hold.
USER_STATUSES = ("pending", "active", "rejected")
