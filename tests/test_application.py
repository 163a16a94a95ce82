"""Tests for application startup dependencies and cleanup on exit. Each runs in a subprocess."""

import subprocess
import sys
from pathlib import Path
from textwrap import dedent


def run_script(script, *args):
    """Run a Python script in a subprocess and return its stdout.

    Reading to EOF also waits for the JVM to exit, because it shares the pipe.
    """
    command = [sys.executable, "-c", dedent(script), *map(str, args)]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()
    return result.stdout.decode().strip()


def test_application_deletes_only_its_own_scratch_files_on_exit(tmp_path):
    (tmp_path / "scratch-of-another-run").mkdir()
    script = """
        import os, sys
        from doorstep.session import build_session, materialise_wide, new_folder

        settings = {"spark.master": "local[1]", "spark.checkpoint.dir": sys.argv[1]}
        spark = build_session(settings=settings)
        os.mkdir(new_folder(spark, "report"))
        print(*materialise_wide(spark.range(3)).inputFiles())
    """
    assert f"{tmp_path}/scratch-" in run_script(script, tmp_path)
    assert [path.name for path in tmp_path.glob("scratch-*")] == [
        "scratch-of-another-run"
    ]
    assert len(list(tmp_path.glob("report-*"))) == 1


def test_requests_is_required_only_for_http_downloads():
    script = """
        import sys

        sys.modules["requests"] = None
        from doorstep import cli

        try:
            cli.WebHost()
        except ImportError as error:
            print(error)
    """
    assert "doorstep[web]" in run_script(script)
