"""The README's job table lists every job in ``paddock.jobs``."""

from __future__ import annotations

import inspect
import pathlib

from paddock import jobs


def test_readme_lists_every_job():
    readme = (pathlib.Path(__file__).resolve().parent.parent / "README.md").read_text()
    names = [
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == "paddock.jobs" and not name.startswith("_") and name != "model"
    ]
    missing = [n for n in names if f"| `{n}` |" not in readme]
    assert not missing, missing
    assert all(inspect.getdoc(getattr(jobs, n)) for n in names)
