"""Session audits over the HTTP request log and the issued tokens.

The service authenticates each request from its bearer token: it reads the
token from the header or the query string, checks the signature, decodes the
claims, refuses expired tokens and looks the subject's email up.  These jobs
replay those checks over a whole request log, one verdict per request.

A kiosk token may be in a large share of the requests; the token lookups
split such hot tokens off into a broadcast join (see
:func:`gatehouse.operators.joins.split_hot_join`).

Every request log may carry repeated deliveries of a request (same ``seq``);
those are exact copies, so each job counts a request once by keeping the
distinct rows of the few columns it projects: a hash aggregation on keys
alone, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatehouse.functions.json import json_integer, json_object, json_string, json_type
from gatehouse.functions.text import fold_key
from gatehouse.functions.timefn import epoch_seconds
from gatehouse.functions.tokens import bearer_token
from gatehouse.operators.joins import hot_keys, split_hot_join


def hot_tokens(requests: DataFrame) -> list:
    """Tokens presented by a large share of the requests (a kiosk, a script),
    from a sample of the raw log: a narrow scan, no shuffle."""
    return hot_keys(requests.select(bearer_token(F.col("auth_header"), F.col("query_token"))))


def hot_subjects(tokens: DataFrame, hot: list) -> list:
    """Folded subject emails of the hot tokens ``hot``: the accounts behind a
    large share of the requests.  Reads only those tokens' claims."""
    if not hot:
        return []
    claims = token_claims(tokens.where(F.col("token").isin(hot)))
    subjects = claims.where(F.col("sub").isNotNull()).select(fold_key(F.col("sub")).alias("k"))
    return sorted({row["k"] for row in subjects.distinct().collect()})


def extract_tokens(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request ``seq`` with the token it presented (NULL when
    missing).  ``keep`` names further request columns to carry along."""
    token = bearer_token(F.col("auth_header"), F.col("query_token")).alias("token")
    return requests.select("seq", *keep, token).distinct()


def token_claims(tokens: DataFrame) -> DataFrame:
    """Decode every issued token once.

    Columns: ``token``; ``trusted`` (signature verified and the claims a JSON
    object whose ``sub``, if present, is a string and whose ``exp``, if
    present, is an integer or a string of digits); ``sub`` (the subject
    string, NULL when absent); ``exp`` (decimal(38,0), NULL when absent or
    unusable).
    """
    obj = F.col("_obj")
    sub_type = json_type(obj, "sub")
    exp_type = json_type(obj, "exp")
    exp = json_integer(obj, "exp", F.col("claims"))
    trusted = (F.coalesce(F.col("signature_ok"), F.lit(False))
               & obj.isNotNull()
               & (sub_type.isNull() | (sub_type == "STRING"))
               & (exp_type.isNull() | exp.isNotNull()))
    return (tokens.select("token", "signature_ok", "claims", json_object(F.col("claims")).alias("_obj"))
            .select("token", trusted.alias("trusted"),
                    json_string(obj, "sub").alias("sub"), exp.alias("exp")))


def check_claims(requests: DataFrame, tokens: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Verdict on each request's token: ``missing``, ``invalid``,
    ``no_subject`` or ``ok`` (first match), with the subject for ``ok``.

    ``invalid`` covers an unknown token, an unverified signature, claims that
    are not a JSON object, a non-string ``sub``, an unusable ``exp`` and an
    ``exp`` before the request's whole epoch second.  A token without ``exp``
    never expires.  ``keep`` names further request columns to carry along
    (they must be the same in every copy of a request).
    """
    presented = extract_tokens(requests, keep=("ts",) + tuple(c for c in keep if c != "ts"))
    joined = split_hot_join(presented, token_claims(tokens), "token", "left", hot_tokens(requests))
    expired = F.col("exp") < epoch_seconds(F.col("ts"))
    verdict = (F.when(F.col("token").isNull(), "missing")
                .when(~F.coalesce(F.col("trusted"), F.lit(False))
                      | F.coalesce(expired, F.lit(False)), "invalid")
                .when(F.col("sub").isNull() | (F.col("sub") == ""), "no_subject")
                .otherwise("ok"))
    return (joined.withColumn("verdict", verdict)
            .select("seq", *keep, F.when(F.col("verdict") == "ok", F.col("sub")).alias("sub"),
                    "verdict"))


def expired_token_use(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Tokens with a verified signature presented after their ``exp``.

    One row per token: its ``exp``, how many requests presented it late and
    the largest lateness in seconds.  Only tokens whose claims are a JSON
    object with a usable ``exp`` take part.  An ``exp`` or lateness beyond the
    range of a bigint is NULL.
    """
    signed = (tokens.where(F.col("signature_ok"))
              .select("token", "claims", json_object(F.col("claims")).alias("_obj"))
              .select("token", json_integer(F.col("_obj"), "exp", F.col("claims")).alias("exp"))
              .where(F.col("exp").isNotNull()))
    presented = extract_tokens(requests, keep=("ts",)).where(F.col("token").isNotNull())
    late_s = epoch_seconds(F.col("ts")) - F.col("exp")
    return (split_hot_join(presented, signed, "token", "inner", hot_tokens(requests))
            .where(late_s > 0)
            .groupBy("token")
            .agg(F.first("exp").try_cast("bigint").alias("exp"),
                 F.count(F.lit(1)).alias("requests"),
                 F.max(late_s).try_cast("bigint").alias("max_late_s")))


def top_request_tokens(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tokens presented by the most requests, known or not.

    Ranked by request count, ties by token in binary order.  The count is a
    partial aggregation, so a kiosk token in a large share of the log never
    gathers its requests in one task.
    """
    counts = (extract_tokens(requests).where(F.col("token").isNotNull())
              .groupBy("token").agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), F.col("token").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("token").asc()))
    return top.select(rank.cast("int").alias("rank"), "token", "requests")
