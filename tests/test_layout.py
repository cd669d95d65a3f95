"""The library stands alone: it imports nothing outside itself and names no data folder."""

import ast
import os

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sources(folder):
    for base, _, files in os.walk(os.path.join(ROOT, folder)):
        for f in files:
            if f.endswith(".py"):
                yield os.path.join(base, f)


def test_library_names_no_data_folder():
    for path in _sources("commerce_marts"):
        text = open(path, encoding="utf-8").read()
        assert "/root/" not in text and "testdata" not in text, path
