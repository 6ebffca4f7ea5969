"""Code that tasks receive works where the package is not installed."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark import cloudpickle

from matchlens.llm import tokens

WORKER = """
import pickle, sys
count = pickle.load(open(sys.argv[1], 'rb'))
assert count('two words') == count('two words') > 0
try:
    import matchlens
except ModuleNotFoundError:
    print('alone')
"""


def test_encoder_runs_without_the_package(tmp_path):
    path = tokens.tokenizer_file()
    code = tmp_path / "task.pickle"
    code.write_bytes(cloudpickle.dumps(lambda text: len(tokens.WordEncoder(path)(text))))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", WORKER, str(code)], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.stdout.strip() == "alone", done.stderr
