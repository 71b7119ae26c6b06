import os
from pathlib import Path

# Python workers import the package by its path, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])
