import json
import tempfile
from pathlib import Path

from gatehouse.__main__ import main
from tests.support import table_folder


def test_runner_writes_parquet_and_json(spark):
    out = Path(tempfile.mkdtemp(prefix="gatehouse-cli-"))
    main(["directory.pending_users", table_folder("sf0.001"), "--out", str(out / "pending")])
    assert spark.read.parquet(str(out / "pending")).count() == \
        spark.read.parquet(table_folder("sf0.001") + "/portal_users.parquet").where("status = 'pending'").count()
    main(["sessions.top_request_tokens", table_folder("sf0.001"), "--out", str(out / "top"),
          "--format", "json"])
    lines = [json.loads(line) for f in (out / "top").glob("part-*") for line in f.read_text().splitlines()]
    assert sorted(r["rank"] for r in lines) == list(range(1, len(lines) + 1))
