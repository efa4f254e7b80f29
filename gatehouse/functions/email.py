"""Email address checks used when accounts are created or edited."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.text import WHITESPACE_CLASS

# One @, no white space, a non-empty local part and a domain of at least two
# non-empty dot-separated labels.
EMAIL_PATTERN = (rf"^[^@{WHITESPACE_CLASS}]+@[^@.{WHITESPACE_CLASS}]+"
                 rf"(?:\.[^@.{WHITESPACE_CLASS}]+)+\z")


def email_syntax_ok(email: Column) -> Column:
    return email.rlike(EMAIL_PATTERN)


def lower_domain(email: Column) -> Column:
    """The address with the part after its last ``@`` lower-cased; the local
    part is kept as written.  Text without ``@`` is returned unchanged."""
    local = F.regexp_extract(email, r"(?s)^(.*)@[^@]*$", 1)
    domain = F.regexp_extract(email, r"(?s)@([^@]*)$", 1)
    return F.when(email.contains("@"), F.concat(local, F.lit("@"), F.lower(domain))).otherwise(email)
