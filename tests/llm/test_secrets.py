import hashlib
import re

from gatehouse.llm.secrets import mask_secrets, scan_secrets, secret_digest
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents

# Made-up credentials.
KEY = "AKIA" + "ABCDEFGH12345678"
HEX = "0123456789abcdef01234567"
OPAQUE = "Zx9-kQ2vLm8Rt4Yp7Wn3Bc6D"
TEXTS = [
    f'né Token : "{HEX}" and password=abc, PASSWD=abcdef.',
    f"{KEY} {KEY}0 AKIA12 {HEX}g {HEX[:-1]}",
    f"see {OPAQUE} here", f"see {OPAQUE} here", f"api_key={OPAQUE}",
    None, "", "tokentoken=" + "a" * 70_000, "plain words only",
]


def scan(docs):
    return scan_secrets(docs, F.col("source"), F.col("source"))


def expected_base(text):
    """The named patterns, spelled out."""
    text = text or ""
    spans = []
    for m in re.finditer(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                         r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            spans.append((m.start(), 0, "assign", m.end()))
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_named_patterns_match_a_plain_search(spark):
    rows = {r.doc_id: r for r in secret_digest(scan(clashing(documents(spark, TEXTS)))).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        base = expected_base(text)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), i
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [
            sum(kind == k for k, *_ in base) for kind in ("assign", "access", "hex")]
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("opaque")] == [
            s for s in listed.split(",") if s]


def test_an_opaque_string_counts_until_many_owners_carry_it(spark):
    def opaque(sources):
        docs = documents(spark, [f"see {OPAQUE} here"] * 4 + [f"password={OPAQUE}"], sources)
        return [[s.kind for s in r.found] for r in scan(docs).orderBy("doc_id").collect()]

    assert opaque(["a", "a", "b", "b", "a"]) == [["opaque"]] * 4 + [["assign"]]
    assert opaque(["a", "b", "c", "d", "a"]) == [[]] * 4 + [["assign"]]


def test_masking_leaves_everything_else(spark):
    docs = clashing(documents(spark, TEXTS))
    masked = {r.doc_id: r.text for r in mask_secrets(docs, scan(docs)).collect()}
    assert masked[0] == "né [secret]\" and password=abc, [secret]"
    assert masked[2] == "see [secret] here"
    assert masked[5] is None and masked[8] == "plain words only"
    assert mask_secrets(docs, scan(docs)).columns == docs.columns


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, TEXTS[:3]).withColumn("doc_id", F.lit(None).cast("long")).withColumn(
        "source", F.lit(None).cast("string"))
    assert scan(docs).count() == 3
    assert mask_secrets(docs, scan(docs)).where(F.contains("text", F.lit(OPAQUE))).count() == 0
    assert secret_digest(scan(docs.limit(0))).count() == 0
