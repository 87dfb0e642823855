"""A task that fails after landing files is retried without leaving copies behind."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent('''
    import datetime as dt, json, os, sys
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from feedstatus.sinks.landing import land_attachments

    out = sys.argv[2]
    spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
             .config("spark.checkpoint.dir", os.path.join(out, "work")).getOrCreate())
    # Attachment bytes and names are made up for the test.
    rows = [(f"m{i}", i % 3, f"f{i}.xlsx", dt.datetime(2024, 6, 14), bytes([i]) * (i + 1)) for i in range(40)]
    files = spark.createDataFrame(rows, "message_id string, part_pos int, filename string, "
                                        "received_at timestamp_ntz, content binary").repartition(4)

    def fail_first_attempt(batches):
        ctx = TaskContext.get()
        for pdf in batches:
            yield pdf
        if ctx.attemptNumber() == 0 and ctx.partitionId() == 1:
            open(os.path.join(out, "failed_once"), "w").close()
            raise RuntimeError("simulated loss after the files were written")

    def manifest(landing, flaky):
        landed = land_attachments(files, landing)
        if flaky:
            landed = landed.mapInPandas(fail_first_attempt, landed.schema)
        return sorted((r.message_id, r.part_pos, r.size, r.sha256) for r in landed.collect())

    clean = manifest(os.path.join(out, "clean"), False)
    retried = manifest(os.path.join(out, "retried"), True)
    count = lambda d: sum(len(f) for _, _, f in os.walk(d))
    print(json.dumps({"same": clean == retried, "rows": len(retried),
                      "failed_once": os.path.exists(os.path.join(out, "failed_once")),
                      "files": [count(os.path.join(out, "clean")), count(os.path.join(out, "retried"))]}))
''')


def test_landing_survives_a_retried_task(scratch_dir):
    script = Path(scratch_dir) / "retry.py"
    script.write_text(SCRIPT)
    env = {**os.environ, "PYTHONPATH": str(REPO)}
    done = subprocess.run([sys.executable, str(script), str(REPO), scratch_dir], capture_output=True, text=True,
                          timeout=600, env=env)
    assert done.returncode == 0, done.stderr[-2000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result["failed_once"] and result["same"] and result["rows"] == 40
    assert result["files"][0] == result["files"][1] == 40
