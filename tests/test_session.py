import os
import subprocess
import sys

SCRIPT = """
from fieldwork.session import build_session, checkpoint_root, cut_lineage
spark = build_session("local[2]")
assert cut_lineage(spark, spark.range(9)).count() == 9
assert checkpoint_root(spark) == checkpoint_root(spark)
print("checkpoint below", checkpoint_root(spark))
"""


def test_jobs_run_on_an_installation_without_settings(tmp_path):
    (tmp_path / "conf").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "TMPDIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True)
    assert f"checkpoint below {tmp_path}" in done.stdout, done.stderr[-2000:]
