"""A plain local session without any preset configuration."""

import os
import subprocess
import sys

SCRIPT = """
from loomkit.session import local_session, scratch_path
spark = local_session(1, 1)
path = scratch_path(spark, "rows")
spark.range(3).write.parquet(path)
print("rows", spark.range(3).checkpoint().count() + spark.read.parquet(path).count())
"""


def test_session_finds_a_checkpoint_folder(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert "rows 6" in done.stdout, done.stderr[-2000:]
