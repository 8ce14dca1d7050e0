"""Lets Spark's Python workers import the library from any working folder."""

import os
from pathlib import Path

_REPO = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (_REPO, os.environ.get("PYTHONPATH")) if p)
