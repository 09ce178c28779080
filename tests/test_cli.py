"""The command-line runners, each in its own process."""

import os
import shutil
import subprocess
import sys

from tablewise.streaming.words import read_word_count

from .conftest import rows

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run([sys.executable, "-m", *args, "--master", "local[2]"], cwd=ROOT,
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_stream_runner_resumes(spark, data_dir, workdir):
    source = os.path.join(data_dir, "sf0.001", "text_lines.parquet")
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    args = ["tablewise.streaming.jobs", "word_count", "--landing", landing,
            "--output", f"{workdir}/out", "--checkpoint", f"{workdir}/chk"]
    shutil.copy(source, f"{landing}/a.parquet")
    _run(*args)
    shutil.copy(source, f"{landing}/b.parquet")
    _run(*args)
    got = dict(rows(read_word_count(spark, f"{workdir}/out")))
    from tablewise.operators.words import word_count
    once = dict(rows(word_count(spark.read.parquet(source))))
    assert got == {w: 2 * c for w, c in once.items()}


def test_batch_runner(data_dir, workdir):
    printed = _run("tablewise.plans.jobs", "overspenders", "--input",
                   os.path.join(data_dir, "sf0.001"), "--output", workdir)
    assert "totalExpense" in printed and os.path.isdir(f"{workdir}/overspenders")
